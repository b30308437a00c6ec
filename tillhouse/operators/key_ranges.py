"""Range partitioning by key. Each range is identified by its lower bound and ends just before the next bound."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from tillhouse.functions.names import column

RANGE_COLUMN = "_keys_from"
MIN_BOUND = -(2**63)


def assign_key_range(df: DataFrame, key: str, bounds: Sequence[int]) -> DataFrame:
    """Add `RANGE_COLUMN` with the largest bound at or below the row's key, by binary search of the sorted `bounds`."""
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    df = df.withColumn(RANGE_COLUMN, F.lit(0))
    for bit in reversed(range((len(bounds) - 1).bit_length())):
        next_index = F.col(RANGE_COLUMN) + (1 << bit)
        should_advance = F.get(bounds_array, next_index) <= _range_key(df, key)
        df = df.withColumn(
            RANGE_COLUMN,
            F.when(should_advance, next_index).otherwise(F.col(RANGE_COLUMN)),
        )
    return df.withColumn(RANGE_COLUMN, F.get(bounds_array, RANGE_COLUMN))


def find_affected_ranges(df: DataFrame, key: str, bounds: Sequence[int]) -> list[int]:
    """Return the sorted lower bounds of the ranges that the rows of `df` fall into."""
    if len(bounds) == 1:
        return list(bounds)
    return sorted(
        bound
        for (bound,) in assign_key_range(df, key, bounds)
        .select(RANGE_COLUMN)
        .distinct()
        .collect()
    )


def compute_split_points(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return approximate key quantiles that split `df` into `num_ranges` ranges of similar size."""
    quantiles = F.split(
        F.lit(",".join(str(i / num_ranges) for i in range(1, num_ranges))), ","
    ).cast("array<double>")
    return (
        df.agg(
            F.percentile_approx(_range_key(df, key), quantiles, 20 * num_ranges)
        ).first()[0]
        or []
    )


def _range_key(df: DataFrame, key: str) -> Column:
    """Map the key to a bigint. Integers and dates keep their order so recent keys share a range; others are hashed."""
    converters = {
        IntegralType: lambda value: value.cast("bigint"),
        DateType: F.unix_date,
    }
    convert = next(
        (
            func
            for dtype, func in converters.items()
            if isinstance(df.schema[key].dataType, dtype)
        ),
        F.xxhash64,
    )
    return F.coalesce(convert(column(key)), F.lit(MIN_BOUND))
