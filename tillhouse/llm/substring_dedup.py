"""Substring deduplication across a corpus using relative Lempel-Ziv (RLZ) parsing.

The corpus is its own reference. Each document is split into short overlapping blocks, one per run of windows with
the same anchor (minimizer): the minimum hash of a window's n-grams of `anchor_words` words. Identical windows have
the same anchor, so grouping by anchor finds every earlier block that could share a window with a given block.

Each block is factorized greedily against those reference blocks (Kuruppu, Puglisi and Zobel, SPIRE 2010). Greedy
parsing skips matches that start inside a factor and end beyond it, so windows spanning each factor's end are also
looked up. Factors of at least one window in length then cover exactly the words in duplicate windows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import documents
from tillhouse.llm.arrays import (
    to_list_array,
    intervals_to_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    mask_to_intervals,
    window_hashes,
)
from tillhouse.llm.documents import KEY, KEY_SCHEMA, Columns
from tillhouse.llm.groups import followers, filter_duplicate_keys
from tillhouse.llm.words import WHITESPACE, TokenizedTexts
from tillhouse.operators.dedupe import union_by_name
from tillhouse.run import in_parallel
from tillhouse.sources.scratch import materialize

# Cap the windows per block, since the anchor never changes in text that repeats a single phrase.
MAX_BLOCK_WINDOWS = 64
_ROWS_PER_BATCH = 10_000
_BLOCK_SCHEMA = f"{KEY_SCHEMA}, start int, length int, anchor long, content long"
_MATCH_COLUMNS = (*KEY, "start", "length", "source_doc", "source_start")
_MATCH_SCHEMA = (
    f"{KEY_SCHEMA}, start int, length int, source_doc long, source_start int"
)
_WINDOW_SCHEMA = f"{KEY_SCHEMA}, start int, length int, words string"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))

Block = tuple[str, ...]


def dedupe_substrings(
    docs: DataFrame, window: int = 20, anchor_words: int = 8, max_references: int = 256
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also starts at an earlier position.

    Windows are matched against the original input, including earlier positions in the same document. Adds `n_words`
    (input word count), `n_removed` and `removed_spans` (zero-based word offsets, end exclusive). Each word is removed
    with its trailing whitespace; the rest of the text is unchanged. `anchor_words` and `max_references` (the
    approximate maximum number of blocks a task holds at once) only affect performance.

    Null text is returned as an empty string with zero words. Texts are never truncated. Ties, null ids, duplicate rows,
    column name collisions and empty tables follow the conventions in `tillhouse.llm`.
    """
    factors = find_long_matches(docs, window, anchor_words, max_references)
    factors_by_doc = materialize(
        factors.groupBy(*KEY).agg(
            F.collect_set(F.struct("start", "length")).alias("factors")
        )
    )
    remove_spans_udf = documents.make_batched_udf(
        docs.sparkSession, _remove_matched_spans, _RESULT_SCHEMA
    )
    return documents.join_results(
        docs,
        factors_by_doc,
        lambda result: remove_spans_udf(documents.text(), result["factors"]),
    )


def find_long_matches(
    docs: DataFrame, window: int = 20, anchor_words: int = 8, max_references: int = 256
) -> DataFrame:
    """Return factors of at least `window` words, where `length` words at `start` in `doc` duplicate the source span."""
    if window < 1 or anchor_words < 1:
        raise ValueError("window and anchor_words must be positive")
    texts = documents.select_keyed_texts(docs)
    split_blocks = partial(
        _split_into_blocks, window=window, anchor_words=min(anchor_words, window)
    )
    index = materialize(documents.map_sub_batches(texts, split_blocks, _BLOCK_SCHEMA))
    # Both large joins are against materialized tables with one narrow row per key. A shuffle hash join avoids sorting
    # the blocks, and Spark can still split a skewed anchor.
    duplicate_anchors = materialize(
        index.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    candidates = _pack_position(
        materialize(
            index.join(duplicate_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        )
    )
    # An exact duplicate of an earlier block is a single factor. Only the first occurrence is parsed or referenced.
    dedupe_keys = ["anchor", "content", "length"]
    first_occurrences = materialize(
        candidates.groupBy(*dedupe_keys).agg(F.min("place").alias("place"))
    )
    duplicates = candidates.join(
        first_occurrences.toDF(*dedupe_keys, "earliest").hint("shuffle_hash"),
        dedupe_keys,
    ).filter("earliest < place")
    references = materialize(
        _join_block_words(
            texts, filter_duplicate_keys(first_occurrences.drop("content"), "anchor")
        )
    )
    # Salt skewed anchors into shards that are parsed independently. This can only miss a window's first occurrence in
    # each shard, so only those are compared across shards. A window shared by near-duplicates is emitted once per shard.
    is_skewed = F.col("group_size") > max_references
    shard_id = F.pmod(
        F.xxhash64(*KEY, "start"), F.ceil(F.col("group_size") / max(max_references, 1))
    )
    sharded = references.withColumn("share", shard_id)
    shard_results = (
        _map_anchor_shards(
            sharded, partial(_match_earlier_blocks, window=window), _MATCH_SCHEMA
        ),
        _map_anchor_shards(
            sharded.filter(is_skewed),
            partial(_iter_unseen_windows, window=window),
            _WINDOW_SCHEMA,
        ),
    )
    shard_matches, unseen_windows = in_parallel(
        docs.sparkSession, materialize, shard_results
    )
    return union_by_name(
        [
            _duplicates_to_matches(duplicates),
            shard_matches,
            _duplicates_to_matches(
                followers(_pack_position(unseen_windows), ["words"])
            ),
        ]
    )


class ReferenceIndex:
    """An index of reference blocks, keyed by each window they contain."""

    def __init__(self, window: int):
        self._window = window
        self._index: dict[Block, dict[Block, tuple[int, int]]] = {}

    def add(self, block: Block, doc: int, start: int) -> None:
        for offset in range(len(block) - self._window + 1):
            end = offset + self._window
            self._index.setdefault(block[offset:end], {}).setdefault(
                block[end:], (doc, start + offset)
            )

    def factors(self, block: Block) -> Iterator[tuple[int, int, int, int]]:
        """Yield a block's long factors from left to right as (offset, length, source document, source start)."""
        offset = 0
        while offset + self._window <= len(block):
            factor = self._longest(block, offset)
            offset = offset + 1
            while factor:
                yield factor
                offset = factor[0] + factor[1]
                factor = self._across(block, offset)

    def _longest(self, block: Block, offset: int) -> tuple[int, int, int, int] | None:
        end = offset + self._window
        if not (suffixes := self._index.get(block[offset:end])):
            return None
        remaining = block[end:]
        best_suffix = max(
            suffixes, key=lambda suffix: _common_prefix_length(suffix, remaining)
        )
        return (
            offset,
            self._window + _common_prefix_length(best_suffix, remaining),
            *suffixes[best_suffix],
        )

    def _across(self, block: Block, boundary: int) -> tuple[int, int, int, int] | None:
        """Return the latest-starting match that spans a factor's end. No earlier match extends further."""
        starts = range(
            min(boundary - 1, len(block) - self._window), boundary - self._window, -1
        )
        return next(
            filter(None, (self._longest(block, offset) for offset in starts)), None
        )


def _common_prefix_length(first: Block, second: Block) -> int:
    mismatches = (
        i for i, (left, right) in enumerate(zip(first, second)) if left != right
    )
    return next(mismatches, min(len(first), len(second)))


def _split_into_blocks(lot: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return the position, anchor and content hash of each block. Every window belongs to exactly one block."""
    words = TokenizedTexts.of(lot["text"])
    word_hashes = words.hashes()
    ngram_hashes = window_hashes(word_hashes, anchor_words)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, window - anchor_words + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    starts = words.window_starts(window)
    anchors = min_hashes[starts]
    rows, word_indices = words.locate(starts)
    fingerprints = window_hashes(word_hashes, window)[starts]
    # Windows already seen in the same text go into separate blocks, so a block never needs to reference itself.
    is_duplicate = (
        pd.Series(fingerprints + rows.view(np.uint64)).duplicated().to_numpy()
    )
    is_run_start = (
        (anchors != np.roll(anchors, 1))
        | (is_duplicate != np.roll(is_duplicate, 1))
        | (word_indices == 0)
    )
    position_in_run = starts - np.maximum.accumulate(np.where(is_run_start, starts, 0))
    block_starts = np.flatnonzero(position_in_run % MAX_BLOCK_WINDOWS == 0)
    offsets = np.append(block_starts, len(starts))
    return {
        **{name: lot[name].take(rows[block_starts]) for name in KEY},
        "start": word_indices[block_starts],
        "length": np.diff(offsets) + window - 1,
        "anchor": anchors[block_starts].view(np.int64),
        "content": segment_sums(
            fingerprints * (2 * _positions_in_segment(offsets) + 1), offsets
        ).view(np.int64),
    }


def _positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment."""
    return (np.arange(offsets[-1]) - offsets[offsets_to_segment_ids(offsets)]).astype(
        np.uint64
    )


def _pack_position(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("place", F.struct(*KEY, "start")).drop(*KEY, "start")


def _duplicates_to_matches(duplicates: DataFrame) -> DataFrame:
    return duplicates.select(
        "place.*", "length", "earliest.doc", "earliest.start"
    ).toDF(*_MATCH_COLUMNS)


def _join_block_words(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join blocks to their texts and extract each block's `words` as a space-separated string."""

    def extract_words(lot: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(lot["text"])
        rows = offsets_to_segment_ids(lengths_to_offsets(lot["blocks"].value_lengths()))
        flat_blocks = pa.RecordBatch.from_struct_array(lot["blocks"].flatten())
        return {
            **{name: lot[name].take(rows) for name in KEY},
            **{name: flat_blocks[name] for name in ("start", "anchor", "group_size")},
            "words": words.phrases(
                words.offsets[rows] + flat_blocks["start"].to_numpy(),
                flat_blocks["length"].to_numpy(),
            ),
        }

    block = F.struct("start", "length", "anchor", "group_size")
    blocks_by_doc = (
        blocks.select("place.*", "*")
        .groupBy(*KEY)
        .agg(F.collect_list(block).alias("blocks"))
    )
    schema = f"{KEY_SCHEMA}, start int, anchor long, group_size long, words string"
    return documents.map_sub_batches(
        texts.join(blocks_by_doc, list(KEY)), extract_words, schema
    ).distinct()


def _map_anchor_shards(
    blocks: DataFrame,
    process_shard: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `process_shard` to the blocks of each anchor shard, earliest first, and return the rows it yields."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shards = groupby(
            (row for batch in batches for row in zip(*batch.to_pydict().values())),
            key=itemgetter(0, 1),
        )
        output_rows = (
            row
            for _, shard in shards
            for row in process_shard(block[2:] for block in shard)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield dict(zip(column_names, zip(*chunk)))

    sort_keys = ["anchor", "share", *KEY, "start"]
    sorted_blocks = (
        blocks.select(*sort_keys, "words")
        .repartition("anchor", "share")
        .sortWithinPartitions(*sort_keys)
    )
    return documents.map_batches(sorted_blocks, process_partition, schema)


def _match_earlier_blocks(blocks: Iterable[tuple], window: int) -> Iterator[tuple]:
    """Factorize each block against the preceding blocks."""
    reference = ReferenceIndex(window)
    for doc, version, start, words in blocks:
        block = tuple(words.split(" "))
        for offset, *match in reference.factors(block):
            yield doc, version, start + offset, *match
        reference.add(block, doc, start)


def _iter_unseen_windows(blocks: Iterable[tuple], window: int) -> Iterator[tuple]:
    """Yield the windows of each block that do not appear in any preceding block."""
    seen = set()
    for doc, version, start, words in blocks:
        block = words.split(" ")
        phrases = [
            " ".join(block[offset : offset + window])
            for offset in range(len(block) - window + 1)
        ]
        for offset, phrase in enumerate(phrases):
            if phrase not in seen:
                yield doc, version, start + offset, window, phrase
        seen.update(phrases)


def _remove_matched_spans(texts: pa.Array, factors: pa.ListArray) -> Columns:
    """Merge each text's factors into spans and remove the corresponding bytes."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    word_starts, _ = mask_to_intervals(_IS_WORD_BYTE.take(data))
    # Each text has one slot per word plus an end sentinel. No factor covers the sentinel, so spans never cross texts.
    slots = np.sort(np.concatenate((word_starts, text_offsets[1:] - 1)))
    slot_offsets = np.searchsorted(slots, text_offsets)
    factor_starts, factor_lengths = (
        field.to_numpy() for field in factors.flatten().flatten()
    )
    factor_starts = factor_starts + np.repeat(
        slot_offsets[:-1], factors.value_lengths().fill_null(0)
    )
    is_removed = intervals_to_mask(
        factor_starts, factor_starts + factor_lengths, len(slots)
    )
    starts, ends = mask_to_intervals(is_removed)
    span_offsets = np.searchsorted(starts, slot_offsets)
    rows = offsets_to_segment_ids(span_offsets)
    for row in np.unique(rows):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        retained_ranges = zip(
            [text_offsets[row], *slots[ends[row_spans]]],
            [*slots[starts[row_spans]], text_offsets[row + 1] - 1],
        )
        encoded[row] = b"".join(data[start:end] for start, end in retained_ranges)
    spans = pa.StructArray.from_arrays(
        [starts - slot_offsets[rows], ends - slot_offsets[rows]], ["start", "end"]
    )
    return {
        "text": encoded,
        "n_words": np.diff(slot_offsets) - 1,
        "n_removed": segment_sums(is_removed, slot_offsets),
        "removed_spans": to_list_array(spans, span_offsets),
    }
