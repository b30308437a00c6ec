"""Watermarks for incremental loads, tracking how far each source has been processed.

The watermark table is append-only, and a source's watermark is the maximum value across its rows. A watermark
therefore never decreases, and advancing one does not affect other sources.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import filter_after_watermark
from tillhouse.plans.control import SCHEMAS
from tillhouse.run import in_parallel
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.tables import Table

_WATERMARK_ADVANCE_SCHEMA = (
    "source_name string, old_mark timestamp, increment_rows bigint, new_mark timestamp"
)


def current_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return one row per source with its last load time and current watermark."""
    time_columns = ("last_processed_timestamp", "watermark_value")
    return watermarks.groupBy("source_name").agg(
        *(F.max(name).alias(name) for name in time_columns)
    )


def get_watermark(watermarks: DataFrame, source: str) -> datetime | None:
    watermark = (
        watermarks.filter(F.col("source_name") == source)
        .agg(F.max("watermark_value"))
        .first()[0]
    )
    return watermark and watermark.astimezone(UTC)


def database_watermark_name(source: str, column: str | None) -> str:
    """Return the name of a database table's extraction watermark, which is separate from its silver watermark."""
    return f"{source}.{column}"


def record_load_times(table: Table, loaded_at: Mapping[str, datetime]) -> None:
    """Record when sources were last loaded."""
    _append_watermarks(
        table, [(source, None, load_time) for source, load_time in loaded_at.items()]
    )


def advance_watermarks(
    table: Table, sources: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Advance each source's watermark to its latest timestamp. `sources` maps names to (DataFrame, time column).

    Call this only after the rows are committed. Returns the old and new watermarks and the row count between them.
    """
    watermarks = (
        table.read()
        if table.exists()
        else create_literal_df(table.spark, [], SCHEMAS["source_marks"])
    )

    def compute_advance(source: str) -> tuple:
        df, time_column = sources[source]
        old = get_watermark(watermarks, source)
        row_count, latest = (
            filter_after_watermark(df, time_column, old)
            .agg(F.count("*"), F.max(time_column))
            .first()
        )
        return source, old, row_count, latest.astimezone(UTC) if latest else old

    advances = in_parallel(table.spark, compute_advance, sources)
    _append_watermarks(
        table,
        [(source, None, None, new) for source, old, _, new in advances if new != old],
    )
    return create_literal_df(table.spark, advances, _WATERMARK_ADVANCE_SCHEMA)


def _append_watermarks(table: Table, rows: list[tuple]) -> None:
    if rows:
        table.append(
            create_literal_df(table.spark, rows, SCHEMAS["source_marks"]).coalesce(1)
        )
