"""Read JSON Lines files into string columns. Malformed lines are kept as rescued data and never fail a load."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import json_text
from tillhouse.functions.names import quoted, resolve_column_names
from tillhouse.sources.files import literal_path
from tillhouse.sources.landed import FILE_ORDER_FROM_SCAN, RESCUE_REASON, RESCUED_DATA


def read_json_lines(
    spark: SparkSession,
    files: Sequence[str],
    known_columns: Collection[str] = (),
    keys: Sequence[str] = (),
    nested: Collection[str] = (),
) -> DataFrame:
    """Read a batch of files and parse them with `parse_json_lines`. If `keys` is empty, infer them from the data."""
    text_df = spark.read.text([literal_path(file) for file in files])
    lines = text_df.selectExpr("value AS _line", *FILE_ORDER_FROM_SCAN)
    return parse_json_lines(
        lines, "_line", keys or _infer_keys(text_df), nested, known_columns
    )


def parse_json_lines(
    lines: DataFrame,
    line_column: str,
    keys: Sequence[str],
    nested: Collection[str] = (),
    known_columns: Collection[str] = (),
) -> DataFrame:
    """Replace `line_column` with one string column per top-level key, dropping blank lines.

    Values of the keys in `nested` are kept as JSON strings. Keys not in `keys`, and lines that are not JSON objects,
    go to rescued data.
    """
    parsed_df = lines.filter(rf"{line_column} RLIKE r'\S'").selectExpr(
        "*", f"{json_text.parse_members(line_column)} AS _members"
    )
    parsed_df = parsed_df.selectExpr(
        "*", f"{json_text.extra_members_json('_members', keys)} AS _others"
    )
    value_exprs = [
        f"{(json_text.member_json if key in nested else json_text.member_text)('_members', key)} AS {quoted(name)}"
        for key, name in resolve_column_names(keys, known_columns).items()
    ]
    reason_expr = "CASE WHEN _members IS NULL THEN 'not_an_object' WHEN _others IS NOT NULL THEN 'unexpected_keys' END"
    return parsed_df.selectExpr(
        *value_exprs,
        f"if(_members IS NULL, {line_column}, _others) AS {RESCUED_DATA}",
        f"{reason_expr} AS {RESCUE_REASON}",
        *(quoted(name) for name in lines.columns if name != line_column),
    )


def _infer_keys(text_df: DataFrame) -> list[str]:
    return sorted(
        key
        for (key,) in text_df.selectExpr(
            f"explode({json_text.parse_members('value')}.key)"
        )
        .distinct()
        .collect()
    )
