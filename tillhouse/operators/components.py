"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_lookup
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, given integer edges (`a`, `b`).

    Each iteration labels every node with its lowest-hash neighbour, itself included, and merges nodes that share
    a label. The graph shrinks by a constant factor regardless of shape, so a chain of n nodes takes about log n
    iterations, and the total cost is a small multiple of the first. High-degree nodes cause no skew: neighbours
    are aggregated rather than collected, and joins are salted. Each iteration is materialized to truncate lineage.
    """
    edges = materialize(edges.select("a", "b"))
    label_maps = []
    for seed in count():
        label_map = materialize(_find_min_neighbours(edges, seed))
        label_maps.append(label_map)
        edges = materialize(_contract_edges(edges, label_map))
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    while label_maps:
        final_labels = labels.select(
            F.col("node").alias("name"), F.col("name").alias("final")
        )
        labels = salted_lookup(label_maps.pop(), final_labels, ["name"], "left").select(
            "node", F.coalesce("final", "name").alias("name")
        )
    return labels.withColumnRenamed("name", "component")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, itself included.

    The first iteration ranks by ID instead of hash, which contracts a star centred on its smallest node in one step.
    """
    rank_a, rank_b = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("name"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("name", "rank").alias("name"))


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = salted_lookup(
            relabelled,
            label_map.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            counted=edges,
        )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
