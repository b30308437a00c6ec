"""Compute and apply changes between two snapshots of a keyed table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import column
from tillhouse.operators.joins import estimate_total_bytes
from tillhouse.operators.key_filter import can_broadcast_keys, with_keys

DELETED = "_deleted"


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys whose rows differ, with `old` and `new` structs that are null for a missing row."""
    value_cols = [name for name in new.columns if name not in keys]
    before = old.select(*keys, F.struct(*value_cols).alias("old"))
    after = new.select(*keys, F.struct(*value_cols).alias("new"))
    return before.join(after, list(keys), "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def compute_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per insert, update or delete needed to turn `old` into `new`. Deletes carry the old values."""
    return diff_to_changes(diff_by_key(old, new, keys), keys)


def diff_to_changes(diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the output of `diff_by_key` to the format returned by `compute_changes`."""
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changes = diff.select(
        change_type.alias("change_type"), *keys, F.coalesce("new", "old").alias("row")
    )
    return changes.select("change_type", *keys, "row.*")


def as_change_set(changes: DataFrame) -> DataFrame:
    """Convert the output of `compute_changes` to the format expected by `Table.merge`."""
    return changes.withColumn(DELETED, F.col("change_type") == "delete").drop(
        "change_type"
    )


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `target` rows whose key occurs in `batch`, using null-safe equality. `batch` is read twice.

    The batch's min and max of the leading key are pushed down to the scan. When IDs increase over time, as order
    numbers do, this skips a large table's older data. For a large batch, only likely matches in range are shuffled.
    """
    leading_key = column(keys[0])
    batch_keys = batch.select(*map(column, keys))
    min_key, max_key, key_bytes = batch_keys.agg(
        F.min(leading_key), F.max(leading_key), estimate_total_bytes()
    ).first()
    in_range = target.filter(
        leading_key.between(min_key, max_key) | leading_key.isNull()
    )
    return with_keys(in_range, batch_keys, can_broadcast_keys(key_bytes))


def filter_after_watermark(
    df: DataFrame, time_col: str, watermark: datetime | None
) -> DataFrame:
    """Return rows strictly after the watermark. With no watermark, return all rows, including null timestamps."""
    return df if watermark is None else df.filter(F.col(time_col) > F.lit(watermark))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to literal values in the rows that match `condition`."""
    return df.withColumns(
        {
            name: F.when(condition, F.lit(value)).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
