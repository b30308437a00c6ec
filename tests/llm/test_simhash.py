import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_prose,
    words_of,
)
from tests.support import get_executed_plan, settings
from tillhouse.llm import covering_code, simhash
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

MASK = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in words_of(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_component_labels(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels[labels == max_label] = min_label
    return labels.tolist()


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) & MASK).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "two_block_fingerprints",
    [simhash.TWO_BLOCK_FINGERPRINTS, 10],
    ids=["small", "outgrown"],
)
def test_groups_match_brute_force_comparison(
    spark, monkeypatch, two_block_fingerprints
):
    monkeypatch.setattr(simhash, "TWO_BLOCK_FINGERPRINTS", two_block_fingerprints)
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "oNE", "É two", "é two"]
    for _ in range(12):
        words = generate_prose(rng, 300).split()
        texts += [
            " ".join(apply_random_edits(rng, words, ["X", "y"], rng.randrange(8)))
            for _ in range(8)
        ]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = compute_component_labels(
        len(texts), find_near_duplicate_pairs(fingerprints, 3)
    )
    assert 20 < len(set(groups)) < len(set(fingerprints))
    actual = collect_by_id(
        simhash.near_duplicate_groups(make_corpus(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert [(fingerprint & MASK, group) for fingerprint, group in actual] == list(
        zip(fingerprints, groups)
    )


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_probes_include_nearest_anchor_of_every_neighbour_within_radius(blocks):
    rng = np.random.default_rng(blocks)
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    neighbours = fingerprints ^ np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (3, len(fingerprints)))
    )
    indices, anchors = covering_code.find_anchors_in_radius(fingerprints, blocks, 3)
    matched_indices = indices[
        anchors == covering_code.find_nearest_anchors(neighbours, blocks)[indices]
    ]
    assert matched_indices.tolist() == list(range(len(fingerprints)))


def test_connects_dense_cluster_without_enumerating_all_edges(spark, monkeypatch):
    monkeypatch.setattr(simhash, "RESIDENTS_PER_LIST", 16)
    rng = random.Random(3)
    cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randrange(5)))
        for _ in range(2500)
    }
    fingerprints = sorted(cluster | {rng.getrandbits(63) for _ in range(50)})
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = [
        tuple(map(fingerprints.index, edge))
        for edge in simhash.find_spanning_edges(fingerprints_df, 3, 2).collect()
    ]
    all_edges = find_near_duplicate_pairs(fingerprints, 3)
    assert compute_component_labels(
        len(fingerprints), edges
    ) == compute_component_labels(len(fingerprints), all_edges)
    assert len(edges) < len(all_edges) / 5


def test_bit_counts_do_not_overflow_with_many_shingles():
    assert simhash.fingerprint(b"a " * 200_000, 3) & MASK == xxhash.xxh64_intdigest(
        b"a a a", 42
    )


def test_probes_are_not_broadcast_despite_small_size_estimate(spark):
    fingerprints_df = materialize(
        spark.range(200).selectExpr("xxhash64(id) AS fingerprint")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_executed_plan(
            simhash.find_spanning_edges(fingerprints_df, max_distance=3, blocks=2)
        )
    (probe_join,) = (
        line for line in plan.splitlines() if "Join" in line and "visitor" in line
    )
    assert "SortMergeJoin" in probe_join


def test_per_document_tables_are_not_broadcast(spark):
    docs_df = materialize(
        make_corpus(spark, [f"text number {i % 40}" for i in range(60)])
    )
    fingerprints_df = materialize(
        spark.range(200).selectExpr("xxhash64(id) AS fingerprint")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        deduped_df = simhash.drop_near_duplicates(docs_df)
        plans = get_executed_plan(deduped_df) + get_executed_plan(
            simhash.find_spanning_edges(fingerprints_df, max_distance=3, blocks=2)
        )
    assert collect_by_id(deduped_df, "text") == [f"text number {i}" for i in range(40)]
    assert [
        line
        for line in plans.splitlines()
        if "BroadcastHashJoin" in line and "component" not in line
    ] == []
