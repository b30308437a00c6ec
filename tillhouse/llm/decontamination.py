"""Detect benchmark contamination in training documents, allowing for token substitutions.

A spaced seed hashes a window of tokens through a mask that ignores some positions (Ma, Tromp and Li, 2002). Positions
are assigned round-robin to `substitutions + 2` classes, and each mask keeps two classes. Substituted tokens affect
at most `substitutions` classes, so at least one seed of a matching window is unchanged and no match is missed.

Document and benchmark windows are joined on seed, and each candidate pair is then verified token by token. A
Bloom filter of the benchmark seeds drops nearly all non-matching seeds before the join.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import documents
from tillhouse.llm.arrays import to_list_array, mix64, lengths_to_offsets
from tillhouse.llm.documents import KEY, KEY_SCHEMA, NULL_ID_SENTINEL, Columns
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

_SEEDS_SCHEMA = f"{KEY_SCHEMA}, start int, end int, is_whole_text boolean, tokens string, seeds array<long>"


@dataclass(frozen=True)
class SeedBloomFilter:
    """A blocked Bloom filter in which each seed sets four bits of one 64-bit word."""

    words: np.ndarray

    # Sized at 16 words per seed, capped at 64 MB. Hitting the cap only lets more false positives reach the join.
    MAX_WORDS = 2**23
    SHIFTS = (40, 46, 52, 58)

    @classmethod
    def of(cls, seeds: DataFrame) -> Self:
        size = min(1 << (16 * seeds.count()).bit_length(), cls.MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in cls.SHIFTS
        )
        nonzero_words = (
            seeds.groupBy(F.expr(f"seed & {size - 1}"))
            .agg(F.expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        words = self.words.take(seeds & len(self.words) - 1)
        indices = np.flatnonzero(words)
        for shift in self.SHIFTS:
            indices = indices[words[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
        return indices


def seed_masks(window: int, substitutions: int) -> list[list[int]]:
    """Return the token positions included in each spaced-seed mask."""
    num_classes = substitutions + 2
    return [
        [pos for pos in range(window) if pos % num_classes in pair]
        for pair in combinations(range(num_classes), 2)
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    min_tokens: int = 8,
) -> DataFrame:
    """Flag documents that match a benchmark item on `window` consecutive tokens with up to `substitutions` mismatches.

    `benchmark` has an integer `item_id` and a `text`. Tokens are words, ignoring case and punctuation. Adds
    `contaminated`, `overlaps` (zero-based, end-exclusive token spans), `n_overlap_tokens`, and `item_ids`
    (the first item containing each matched window).

    Items shorter than a window must match exactly and in full. Items with fewer than `min_tokens` tokens are ignored
    because they would match by chance. Null and empty texts never match, and texts are never truncated. An item with
    a null id flags documents but is not listed. Null ids, duplicate rows, column name collisions and empty tables
    follow the rules of `tillhouse.llm`.
    """

    def build_result(match: Column) -> Column:
        return F.struct(
            match.isNotNull().alias("contaminated"),
            F.coalesce(match["n_overlap_tokens"], F.lit(0)).alias("n_overlap_tokens"),
            *(
                F.coalesce(match[name], F.array()).alias(name)
                for name in ("overlaps", "item_ids")
            ),
        )

    return documents.join_results(
        docs,
        _find_overlaps(docs, benchmark, window, substitutions, min_tokens),
        build_result,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    min_tokens: int = 8,
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, unchanged."""
    is_clean_col = documents.make_unique_column_name(docs, "clean")
    overlaps = _find_overlaps(docs, benchmark, window, substitutions, min_tokens)
    flagged = documents.join_results(
        docs, overlaps, lambda match: F.struct(match.isNull().alias(is_clean_col))
    )
    return flagged.filter(is_clean_col).drop(is_clean_col)


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    substitutions: int,
    min_tokens: int,
) -> DataFrame:
    """Return one row per contaminated document, with its benchmark overlaps."""
    if not 0 <= substitutions <= window - 2 or min_tokens < 1:
        raise ValueError(
            "substitutions must lie between 0 and window - 2, and min_tokens must be positive"
        )
    masks = {length: [list(range(length))] for length in range(min_tokens, window)}
    masks[window] = seed_masks(window, substitutions)
    items = _extract_seed_windows(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"),
        masks,
        _select_all_seeds,
    )
    items = items.filter(f"is_whole_text OR end - start = {window}")
    grouped_items = items.groupBy(
        "seed", F.col("tokens").alias("item_tokens"), F.expr("end - start AS length")
    )
    items = materialize(
        grouped_items.agg(
            F.nullif(F.min("doc"), F.lit(NULL_ID_SENTINEL)).alias("item_id")
        )
    )

    bloom = docs.sparkSession.sparkContext.broadcast(SeedBloomFilter.of(items))
    active_masks = {
        length: masks[length]
        for (length,) in items.select("length").distinct().collect()
    }
    hits = lookup(
        _extract_seed_windows(
            docs, active_masks, lambda seeds: bloom.value.passing(seeds)
        ),
        items,
        ["seed"],
    )
    mismatches = F.zip_with(
        F.split("tokens", " "),
        F.split("item_tokens", " "),
        lambda left, right: left != right,
    )
    is_fuzzy_match = (F.col("length") == window) & (
        F.size(F.array_remove(mismatches, False)) <= substitutions
    )
    return materialize(
        _merge_matches(
            hits.filter((F.col("tokens") == F.col("item_tokens")) | is_fuzzy_match)
        )
    )


def _select_all_seeds(seeds: np.ndarray) -> np.ndarray:
    return np.arange(len(seeds))


def _extract_seed_windows(
    docs: DataFrame,
    masks: Mapping[int, list[list[int]]],
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per selected `seed`, with the position and `tokens` of its window.

    `masks` is keyed by window length, and `select_seeds` returns the indices of the seeds to keep.
    """

    def hash_windows(
        batch: pa.RecordBatch, words: TokenizedTexts, length: int
    ) -> Columns:
        starts = words.window_starts(length)
        hashes = np.pad(words.hashes(), (0, length))
        terms = [
            factor * hashes[pos : pos - length]
            for pos, factor in enumerate(mix64(np.arange(1, length + 1)) | 1)
        ]
        seeds = np.column_stack(
            [mix64(sum(terms[pos] for pos in mask))[starts] for mask in masks[length]]
        ).view(np.int64)
        seed_indices = select_seeds(seeds.ravel())
        window_indices, counts = np.unique(
            seed_indices // len(masks[length]), return_counts=True
        )
        rows, token_positions = words.locate(starts[window_indices])
        return {
            **{name: batch[name].take(rows) for name in KEY},
            "start": token_positions,
            "end": token_positions + length,
            "is_whole_text": words.counts[rows] == length,
            "tokens": words.phrases(
                starts[window_indices], np.full(len(window_indices), length)
            ),
            "seeds": to_list_array(
                seeds.take(seed_indices), lengths_to_offsets(counts)
            ),
        }

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in documents.iter_text_sub_batches(batches):
            words = TokenizedTexts.of(batch["text"]).folded()
            yield from (hash_windows(batch, words, length) for length in masks)

    seed_windows = documents.map_batches(
        documents.select_keyed_texts(docs), generate_seeds, _SEEDS_SCHEMA
    )
    return seed_windows.withColumn("seed", F.explode("seeds")).drop("seeds")


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matched windows into spans."""
    matches = matches.select(*KEY, "start", "end", "item_id").distinct()
    doc_window = Window.partitionBy(*KEY).orderBy("start")
    is_span_start = F.col("start") > F.lag("end", default=-1).over(doc_window)
    numbered = matches.withColumn("opens", is_span_start).withColumn(
        "number", F.count_if("opens").over(doc_window)
    )
    overlaps = numbered.groupBy(*KEY, "number").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.collect_set("item_id").alias("item_ids"),
    )
    return overlaps.groupBy(*KEY).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_overlap_tokens"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("overlaps"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
