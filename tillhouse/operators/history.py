"""Type-2 slowly changing dimensions (SCD2).

A version is valid from `effective_start` (inclusive) to `effective_end` (exclusive); a null end means open-ended.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import first_midnight_from
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import changes_only, with_previous

START = "effective_start"
END = "effective_end"
CURRENT = "is_current"


@dataclass(frozen=True)
class Dimension:
    """A dimension's integer `key` and `attributes`. Only changes to `tracked` attributes create a new version."""

    key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter(CURRENT)


def as_versions(
    df: DataFrame, dimension: Dimension, start: Column, end: Column | None = None
) -> DataFrame:
    """Convert rows to the dimension's SCD2 schema. Versions without an `end` are open-ended and current."""
    end = F.lit(None).cast("timestamp") if end is None else end
    return df.select(
        F.col(dimension.key).cast("bigint"),
        *dimension.attributes,
        start.alias(START),
        end.alias(END),
        end.isNull().alias(CURRENT),
    )


def pending_updates(
    history: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return updates with a non-null key that match no current version. Tracked attributes are compared null-safely."""
    state = F.struct(*dimension.tracked)
    current_states = (
        current_versions(history)
        .select(dimension.key, state.alias("_state"))
        .distinct()
    )
    valid_updates = updates.filter(F.col(dimension.key).isNotNull()).withColumn(
        "_state", state
    )
    return valid_updates.join(
        current_states, [dimension.key, "_state"], "left_anti"
    ).drop("_state")


def merge_updates(
    history: DataFrame, updates: DataFrame, dimension: Dimension, effective_at: datetime
) -> DataFrame:
    """Merge `updates` (one row per key) as of `effective_at` and return the full history.

    Current versions that differ from their update are expired, and pending updates are inserted as new versions.
    All other rows, including invalid ones, are left unchanged, so the merge is idempotent.
    """
    state = F.struct(*dimension.tracked)
    new_states = updates.select(dimension.key, state.alias("_wanted"))
    is_outdated = F.col("_wanted").isNotNull() & ~state.eqNullSafe(F.col("_wanted"))
    existing = lookup(
        current_versions(history), new_states, [dimension.key], "left"
    ).withColumns(
        {
            END: F.when(is_outdated, F.lit(effective_at)).otherwise(F.col(END)),
            CURRENT: ~is_outdated,
        }
    )
    new_versions = as_versions(
        pending_updates(history, updates, dimension), dimension, F.lit(effective_at)
    )
    return (
        history.filter(~F.col(CURRENT))
        .unionByName(existing.drop("_wanted"))
        .unionByName(new_versions)
    )


def build_history(records: DataFrame, dimension: Dimension, time_col: str) -> DataFrame:
    """Build a gapless history from timestamped records, which must be unique by key and `time_col`."""
    changes = changes_only(
        records.select(dimension.key, *dimension.attributes, time_col),
        [dimension.key],
        time_col,
        dimension.tracked,
        END,
    )
    return as_versions(changes, dimension, F.col(time_col), F.col(END))


def repair_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild an inconsistent history from the start time of each version.

    Versions with a null key or an empty validity interval are dropped. Among versions with the same start, the
    longest is kept. Each version then ends where the next change starts, and the last is marked current.
    """
    valid = history.filter(
        F.col(dimension.key).isNotNull()
        & (F.col(END).isNull() | (F.col(END) > F.col(START)))
    )
    deduplicated = first_per_key(
        valid, [dimension.key, START], [F.desc_nulls_first(END), *dimension.attributes]
    )
    return build_history(deduplicated, dimension, START)


def attributes_as_of(
    history: DataFrame, dates: DataFrame, dimension: Dimension, date_col: str
) -> DataFrame:
    """Look up the tracked attributes in effect at 00:00 UTC for each distinct key and date in `dates`.

    Pairs with no matching version are omitted. Overlaps resolve to the latest start, then the smallest attributes.
    Both sides are first reduced to daily grain, so the number of days bounds the join size even for a hot key.
    """
    key = dimension.key
    priority = [F.desc(START), *dimension.tracked]
    start_day = F.col("_first")
    end_day = F.col("_stop")
    intervals = history.select(
        key,
        START,
        *dimension.tracked,
        F.unix_date(first_midnight_from(START)).alias("_first"),
        F.coalesce(F.unix_date(first_midnight_from(END)), F.lit(2**31 - 1)).alias(
            "_stop"
        ),
    ).filter(F.col(key).isNotNull() & (start_day < end_day))
    higher_priority = (
        Window.partitionBy(key, start_day)
        .orderBy(*priority)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        first_per_key(intervals, [key, start_day, end_day], priority)
        .withColumn(
            "_shadowed_until",
            F.coalesce(F.max(end_day).over(higher_priority), start_day),
        )
        .filter(end_day > F.col("_shadowed_until"))
    )
    matches = lookup(dates.select(key, date_col).distinct(), candidates, [key]).filter(
        (start_day <= F.unix_date(date_col)) & (F.unix_date(date_col) < end_day)
    )
    return first_per_key(matches, [key, date_col], priority).select(
        key, date_col, *dimension.tracked
    )


def find_invalid_histories(history: DataFrame, key: str) -> DataFrame:
    """Return the keys that have overlaps, gaps or invalid versions, or do not have exactly one current version.

    Versions are ordered by start and end, and each is compared with the previous one.
    """
    start = F.col(START)
    end = F.col(END)
    row_count = F.col("copies")
    is_invalid = (end <= start) | (F.col(CURRENT) == end.isNotNull())
    intervals = history.groupBy(key, START, END).agg(
        F.count("*").alias("copies"),
        F.count_if(CURRENT).alias("current"),
        F.count_if(is_invalid).alias("bad"),
    )
    ordered = with_previous(
        intervals, [key], START, [end.asc_nulls_last()], F.struct(END), "before"
    )

    def count_violations(predicate) -> Column:
        """Count rows where `predicate` holds for the previous end. For duplicates, that is the interval's own end."""
        first_violates = F.col("before").isNotNull() & predicate(F.col("before")[END])
        return F.sum(
            F.when(first_violates, 1).otherwise(0)
            + F.when(predicate(end), row_count - 1).otherwise(0)
        )

    return (
        ordered.groupBy(key)
        .agg(
            F.sum(row_count).alias("version_count"),
            F.sum("current").alias("current_count"),
            count_violations(
                lambda prev_end: prev_end.isNull() | (start < prev_end)
            ).alias("overlap_count"),
            count_violations(lambda prev_end: start > prev_end).alias("gap_count"),
            F.sum("bad").alias("bad_count"),
        )
        .filter(
            "current_count != 1 OR overlap_count > 0 OR gap_count > 0 OR bad_count > 0"
        )
    )
