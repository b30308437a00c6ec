"""Near-duplicate grouping with SimHash fingerprints, joined on the anchors of a covering code.

Each distinct fingerprint is bucketed by its nearest anchor and probes every anchor within the covering radius plus the
maximum distance (Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).
Comparing an anchor's probes (`visitor`) with its bucket (`residents`) therefore finds every matching pair. A pair
would be found at both fingerprints' nearest anchors, so only the probe to the higher anchor is emitted.

Tables with one row per document or fingerprint use sort-merge joins. Spark would otherwise broadcast them based on
their small on-disk size, which takes over ten times as much driver memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import documents
from tillhouse.llm.covering_code import find_anchors_in_radius, find_nearest_anchors
from tillhouse.llm.documents import KEY, NULL_ID_SENTINEL, Columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

SEED = 42
# Skewed anchor buckets are split into lists of about this many fingerprints.
RESIDENTS_PER_LIST = 512
# Two blocks give 2**24 anchors. Above 32 fingerprints per anchor, a third block's probes cost less than the comparisons.
TWO_BLOCK_FINGERPRINTS = 2**29
_SHINGLE_BATCH_SIZE = 65_535
_PROBE_BATCH_SIZE = 1_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    blocks: int | None = None,
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each row.

    Fingerprints within Hamming distance `max_distance` share an edge, and each group is a connected component. The
    covering code has `4096**blocks` anchors, which affects only performance: a fingerprint probes about 150 anchors
    with two blocks. Three need a few times as many probes, and are the default above `TWO_BLOCK_FINGERPRINTS` distinct
    fingerprints.

    A text shorter than a shingle is treated as one shingle. Null and empty texts have fingerprint 0, which is matched
    like any other. Long texts are never truncated. A group with only null ids has a null `component_id`. Duplicate
    rows and empty tables follow the conventions in `tillhouse.llm`, and other columns are ignored.
    """
    doc_id, component_id = (
        F.nullif(F.col(name), F.lit(NULL_ID_SENTINEL)) for name in ("doc", "leader.doc")
    )
    members = _members(docs, shingle_words, max_distance, blocks)
    return members.select(
        doc_id.alias("doc_id"), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    blocks: int | None = None,
) -> DataFrame:
    """Keep the earliest document in each of the `near_duplicate_groups`, unchanged and with no duplicate rows."""
    members = _members(docs, shingle_words, max_distance, blocks)
    key_cols = [documents.make_unique_column_name(docs, name) for name in KEY]
    canonical_keys = (
        members.filter(F.col("leader") == F.struct(*KEY)).select(*KEY).toDF(*key_cols)
    )
    keyed = docs.withColumns(dict(zip(key_cols, documents.key())))
    return first_per_key(
        keyed.join(canonical_keys.hint("merge"), key_cols, "left_semi"),
        key_cols,
        key_cols,
    ).drop(*key_cols)


def _members(
    docs: DataFrame, shingle_words: int, max_distance: int, blocks: int | None
) -> DataFrame:
    """Return each row's key and `fingerprint`, plus the key of its group's earliest document as `leader`."""
    if shingle_words < 1 or max_distance < 0 or blocks not in (None, 1, 2, 3):
        raise ValueError(
            "shingle_words must be positive, max_distance not negative, and blocks 1, 2 or 3"
        )
    hash_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = documents.with_text_results(
        docs.select(*documents.key(), "text"), hash_batch, "fingerprint long"
    )
    fingerprints = materialize(fingerprints.drop("text"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(F.struct(*KEY)).alias("first"))
    )
    blocks = blocks or (2 if distinct.count() <= TWO_BLOCK_FINGERPRINTS else 3)
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, blocks)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    matched = materialize(distinct.hint("merge").join(components, "fingerprint"))
    canonical_keys = lookup(
        matched,
        matched.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    assignments = distinct.join(
        canonical_keys.select("fingerprint", "leader").hint("merge"),
        "fingerprint",
        "left",
    )
    assignments = assignments.select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return lookup(fingerprints, assignments.hint("merge"), ["fingerprint"])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 hashes of the ASCII-lowercased shingles."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "big", signed=True
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, blocks: int
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints that span each component without listing every pair."""

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _iter_probe_batches(batches):
            yield {"anchor": find_nearest_anchors(batch, blocks), "resident": batch}

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _iter_probe_batches(batches):
            indices, anchors = find_anchors_in_radius(batch, blocks, max_distance)
            should_probe = anchors >= find_nearest_anchors(batch, blocks)[indices]
            yield {
                "anchor": anchors[should_probe],
                "visitor": batch[indices[should_probe]],
            }

    def is_close(candidate: Column) -> Column:
        return F.bit_count(candidate.bitwiseXOR(F.col("visitor"))).between(
            1, max_distance
        )

    buckets = _group_by_anchor(
        documents.map_batches(
            fingerprints, assign_anchors, "anchor long, resident long"
        )
    )
    # Spark sizes partitions by their input, which does not account for the probe fan-out.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.repartition(n_partitions, "fingerprint")
    probes = documents.map_batches(
        repartitioned, generate_probes, "anchor long, visitor long"
    )
    # Spark also estimates the probes to be as small as the fingerprints, and would broadcast them without the hint.
    matches = lookup(probes, buckets.hint("merge"), ["anchor"]).filter(
        F.exists("residents", is_close)
    )
    adjacency = matches.select(
        "visitor", F.filter("residents", is_close).alias("close")
    )
    return documents.map_batches(
        adjacency, partial(map, _to_star_edges), "a long, b long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    return {
        "fingerprint": [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    }


def _iter_probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _PROBE_BATCH_SIZE):
            yield batch["fingerprint"][start : start + _PROBE_BATCH_SIZE].to_numpy()


def _group_by_anchor(assignments: DataFrame) -> DataFrame:
    """Collect each anchor's fingerprints into `residents` lists, salting the key to bound the list size."""
    list_counts = (
        assignments.groupBy("anchor")
        .agg(F.ceil(F.count("*") / RESIDENTS_PER_LIST).alias("lists"))
        .hint("merge")
    )
    salted = lookup(assignments, list_counts, ["anchor"]).groupBy(
        "anchor", F.pmod(F.xxhash64("resident"), F.col("lists"))
    )
    return salted.agg(F.collect_list("resident").alias("residents")).select(
        "anchor", "residents"
    )


def _to_star_edges(batch: pa.RecordBatch) -> Columns:
    """Replace a batch's edges with one edge from each fingerprint to the smallest in its batch-local component."""
    probes = np.repeat(batch["visitor"].to_numpy(), batch["close"].value_lengths())
    nodes, edges = np.unique(
        np.stack((probes, batch["close"].flatten().to_numpy())), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (edges := parent[edges[:, parent[edges[0]] != parent[edges[1]]]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    is_child = parent != np.arange(len(nodes))
    return {"a": nodes[parent[is_child]], "b": nodes[is_child]}
