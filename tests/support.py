"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plans.feeds import Feed
from tillhouse.queries.statements import build_statement
from tillhouse.sources.literals import create_literal_df


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def records(spark, feed: Feed, rows) -> DataFrame:
    """Create a DataFrame of raw feed records from tuples of `seq` and the business columns."""
    return create_literal_df(
        spark,
        rows,
        ", ".join(["seq bigint", *(f"{name} string" for name in feed.columns)]),
    )


def write_landing_file(landing, relative_path: str, content: str | bytes) -> Path:
    file_path = Path(landing.root, relative_path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return file_path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples with UTC timestamps, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (_normalize_value(row, lambda ts: ts.astimezone(UTC)) for row in rows),
        key=_nulls_first_key,
    )


def run_duckdb_query(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `folder` and return the column names and sorted rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        result = connection.sql(sql)
        rows = [
            _normalize_value(row, lambda ts: ts.replace(tzinfo=UTC))
            for row in result.fetchall()
        ]
        return result.columns, sorted(rows, key=_nulls_first_key)


def run_named_query(folder: str, name: str, *columns: str) -> list[tuple]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return run_duckdb_query(
        folder, f"SELECT {', '.join(columns) or '*'} FROM ({build_statement(name)})"
    )[1]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to ten significant digits."""
    actual, expected = (
        Counter(tuple(map(_round_float, row)) for row in rows)
        for rows in (actual, expected)
    )
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    columns, expected = run_duckdb_query(folder, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stop_before_writing(table):
    """Make the next write or merge to the table within this context fail before it starts."""

    def raise_failure(*args):
        raise SimulatedFailure

    table._next_output = table.merge = raise_failure
    try:
        yield
    finally:
        del table._next_output, table.merge


def _normalize_value(value, to_utc):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item, to_utc) for item in value)
    return to_utc(value) if isinstance(value, datetime) else value


def _nulls_first_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_nulls_first_key, value))
    return (0,) if value is None else (1, value)


def _round_float(value):
    return float(f"{value:.10g}") if isinstance(value, float) else value
