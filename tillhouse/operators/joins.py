"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.functions.names import quoted

MAX_BROADCAST_BYTES = 64 * 1024**2
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Number of narrow rows that a single task can comfortably sort or aggregate.
ROWS_PER_TASK = 1_000_000
# Salting the 100 most frequent keys is enough: every other key holds less than 1% of the rows.
_SALTED_KEYS, _LEAST_ROWS_PER_SALT = 100, 500
# Hash buckets per partition for counting keys. This limits salt replication to about 1/16 of the lookup table.
_BUCKETS_PER_PARTITION = 64
_KEY_HASH, _SALT = "_key_hash", "_salt"


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a `table` with few rows per key. Null keys never match.

    No join hints are used: Spark broadcasts `table` if it is small, and otherwise AQE splits the skewed partitions
    of `rows`. AQE only does so when both shuffles are exclusive to the join, and an earlier deduplication or a
    later aggregation on the same key would share them. Adding the key hash to the join keys gives the join
    dedicated shuffles without changing the result.
    """
    left, right = (
        df.withColumn(_KEY_HASH, _key_hash(df, keys)) for df in (rows, table)
    )
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a salted `lookup`, for narrow rows whose hot keys compress too well for AQE to detect the skew.

    A first pass finds the hot keys; pass `counted` to scan a cheaper DataFrame with the same keys. Hot rows are
    salted by row hash into groups of a quarter partition, and the matching `table` rows are replicated per salt.
    `dealt_by` limits that hash to columns with enough cardinality, so no others are read just to compute the salt.

    The first pass counts hash buckets rather than keys, so task memory and shuffle size do not grow with key
    cardinality. The few keys that share a bucket with a hot key are also salted.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)

    def hash_bucket(df: DataFrame) -> Column:
        return F.pmod(
            _key_hash(df, keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
        )

    buckets = (
        (rows if counted is None else counted)
        .select(hash_bucket(rows).alias(_KEY_HASH))
        .rollup(_KEY_HASH)
    )
    top_counts = dict(
        buckets.count().orderBy(F.desc("count"), _KEY_HASH).take(_SALTED_KEYS + 1)
    )
    rows_per_salt = max(
        top_counts.pop(None, 0) // (4 * num_partitions), _LEAST_ROWS_PER_SALT
    )
    hot_cases = [
        f"WHEN {bucket} THEN {n // rows_per_salt}"
        for bucket, n in top_counts.items()
        if n >= 2 * rows_per_salt
    ]
    if not hot_cases:
        return lookup(rows, table, keys, how)
    num_salts = F.expr(f"CASE {_KEY_HASH} {' '.join(hot_cases)} ELSE 1 END")
    left, right = (df.withColumn(_KEY_HASH, hash_bucket(df)) for df in (rows, table))
    left = left.withColumn(
        _SALT,
        F.pmod(F.xxhash64(*map(quoted, dealt_by or rows.columns)), num_salts).cast(
            "int"
        ),
    )
    right = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        left.drop(_KEY_HASH)
        .join(right.drop(_KEY_HASH), [*keys, _SALT], how)
        .drop(_SALT)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks from the row count, since compressed size can understate the work.

    This triggers a count, so `rows` should be materialized.
    """
    return rows.count() // ROWS_PER_TASK + 1


def estimate_total_bytes() -> Column:
    """Return an aggregate expression that slightly overestimates the total size of the rows in bytes."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16), F.lit(0))


def can_broadcast(size: int) -> bool:
    return size <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough, to avoid shuffling the other side of a join.

    Estimating the size triggers a scan, so `rows` should be cached or materialized.
    """
    return (
        F.broadcast(rows)
        if can_broadcast(rows.agg(estimate_total_bytes()).first()[0])
        else rows
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, widening integers so that equal int and bigint values get the same hash."""
    types = {field.name: field.dataType for field in rows.schema}
    widened = (
        (
            f"bigint({quoted(key)})"
            if isinstance(types[key], IntegralType)
            else quoted(key)
        )
        for key in keys
    )
    return F.expr(f"hash({', '.join(widened)})")
