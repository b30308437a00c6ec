"""Group-level filters for skewed data, where a single key may hold a third of a table.

Each uses an aggregation, which Spark partially computes before the shuffle, and a join, whose skewed partitions
Spark splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once, adding a `group_size` column."""
    group_sizes = rows.groupBy(key).agg(F.count("*").alias("group_size"))
    return lookup(rows, group_sizes.filter("group_size > 1"), [key])


def followers(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `place` exceeds the minimum for their keys, adding that minimum as `earliest`."""
    bounds = rows.groupBy(*keys).agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    return lookup(rows, bounds.filter("earliest < latest").drop("latest"), keys).filter(
        "earliest < place"
    )
