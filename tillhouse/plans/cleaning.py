"""Clean raw records: cast, deduplicate, then validate.

The order matters. Deduplication runs before validation, so an invalid first order takes precedence over a valid
later duplicate, and a customer never falls back to an outdated record when the latest one is invalid.
"""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.functions import convert, json_text
from tillhouse.functions.names import (
    column,
    source_column_sql,
    source_column_with_fallback_sql,
    quoted,
)
from tillhouse.operators import rules
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.flatten import flatten
from tillhouse.plans.feeds import Feed, Field
from tillhouse.sources.landed import FILE_ORDER, RESCUE_REASON, RESCUED_DATA

RUN_ID = "_run_id"
INGESTED_AT = "_ingested_at"
LOAD_NO = "_load_no"
_LINEAGE_COLUMNS = (RUN_ID, LOAD_NO, INGESTED_AT, *FILE_ORDER)

# Optional source sequence number and timestamp. A lower `seq` arrived earlier, and equal values are duplicates.
DELIVERY_FIELDS = (Field("seq", "bigint"), Field("landed_at", "timestamp"))

log = logging.getLogger(__name__)


def cast_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast all records to the feed's silver schema, keeping any delivery and lineage columns."""
    flat_df = flatten(_unpack_json(raw_df, feed), _referenced_arrays(feed))
    columns = flat_df.columns
    lineage_columns = [name for name in _LINEAGE_COLUMNS if name in columns]
    fields = _resolve_fields(feed, columns)
    source_exprs = {
        field.name: field.parse
        or source_column_with_fallback_sql(field.delivered_name, columns)
        for field in fields
    }
    renamed_df = flat_df.selectExpr(
        *(f"({sql}) AS {quoted(name)}" for name, sql in source_exprs.items()),
        *lineage_columns,
    )
    types = dict(renamed_df.dtypes)
    text_rule_columns = sorted(
        {rule.column for rule in feed.rules if rule.name in rules.TEXT_RULES}
        & types.keys()
    )
    return renamed_df.selectExpr(
        *(
            f"{_cast_expression(field, types[field.name])} AS {quoted(field.name)}"
            for field in fields
        ),
        *lineage_columns,
        *(
            f"string({quoted(name)}) AS {quoted(rules.text_column(name))}"
            for name in text_rule_columns
        ),
    )


def dedupe_order(feed: Feed, columns: Collection[str]) -> list[Column]:
    """Return the sort order that ranks each key's records for deduplication."""
    latest_first = [column(feed.newest_by).desc_nulls_last()] if feed.newest_by else []
    return latest_first + [
        column(name).asc_nulls_last() for name in arrival_order_columns(columns)
    ]


def arrival_order_columns(columns: Collection[str]) -> list[str]:
    """Return the arrival order columns (sequence number, load, file, line), or all columns if none is present."""
    return [name for name in ("seq", LOAD_NO, *FILE_ORDER) if name in columns] or list(
        columns
    )


def cast_and_deduplicate(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one typed record per key, before validation. A feed without keys keeps all its records."""
    return deduplicate_typed(cast_records(raw_df, feed), feed)


def deduplicate_typed(rows: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate records that have already been cast by `cast_records`."""
    if not feed.keys:
        return rows.drop(*FILE_ORDER)
    if {"seq", *FILE_ORDER} <= set(rows.columns):
        # Avoid shuffling long file names for records that have a sequence number.
        rows = rows.withColumns(
            {name: F.expr(f"if(seq IS NULL, {name}, NULL)") for name in FILE_ORDER}
        )
    return first_per_key(
        rows, [quoted(key) for key in feed.keys], dedupe_order(feed, rows.columns)
    )


def judged(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and deduplicate the records, then add their validation results."""
    return validate_rows(cast_and_deduplicate(raw_df, feed), feed)


def valid(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows for the feed's silver table."""
    return rules.filter_by_outcome(judged(raw_df, feed), rules.VALID)


def validate_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Validate typed rows against the feed's required columns and rules. Skip inapplicable rules with a warning."""
    checks = []
    for rule in feed.rules:
        if check := bind_rule(rule, rows, feed):
            checks.append(check)
        else:
            log.warning("%s: skipping %s, which cannot apply", feed.name, rule)
    text_columns = [rules.text_column(rule.column) for rule in feed.rules]
    return rules.apply_checks(rows, feed.required, checks).drop(*text_columns)


def bind_rule(rule: rules.Rule, rows: DataFrame, feed: Feed) -> rules.Check | None:
    """Build the rule's check for typed rows. Return None if it applies to none of the feed's business columns."""
    return rules.bind_rule_to_type(
        rule,
        _business_column_type(rule.column, rows.schema, feed),
        feed.has_own_date_patterns,
    )


def get_skip_reason(rule: rules.Rule, schema: StructType, feed: Feed) -> str | None:
    """Return the reason a rule cannot be applied to a feed's typed rows, or None if it can."""
    return rules.get_bind_error(
        rule,
        _business_column_type(rule.column, schema, feed),
        feed.has_own_date_patterns,
    )


def _business_column_type(
    name: str | None, schema: StructType, feed: Feed
) -> DataType | None:
    return schema[name].dataType if name in (feed.columns or schema.names) else None


def _resolve_fields(feed: Feed, source_columns: list[str]) -> list[Field]:
    """Return the feed's fields (by default, all source business columns as is), then any delivery fields present."""
    delivery = [
        field
        for field in DELIVERY_FIELDS
        if field.name in source_columns and field.name not in feed.columns
    ]
    metadata_columns = {
        *_LINEAGE_COLUMNS,
        *(field.name for field in delivery),
        RESCUED_DATA,
        RESCUE_REASON,
    }
    passthrough = (
        Field(name, None, parse=quoted(name))
        for name in source_columns
        if name not in metadata_columns
    )
    return [*(feed.fields or passthrough), *delivery]


def _unpack_json(df: DataFrame, feed: Feed) -> DataFrame:
    for name, keys in feed.json_objects.items():
        df = df.withColumn(
            name, F.expr(json_text.parse_members(source_column_sql(name, df.columns)))
        )
        member_exprs = (
            f"{json_text.member_text(quoted(name), key)} AS {quoted(key)}"
            for key in keys
        )
        df = df.withColumn(name, F.expr(f"struct({', '.join(member_exprs)})"))
    return df


def _referenced_arrays(feed: Feed) -> set[str] | None:
    """Return the path prefixes of the feed's fields. Only arrays with these names are exploded."""
    if not feed.fields:
        return None
    paths = [
        field.delivered_name.split("_") for field in feed.fields if not field.parse
    ]
    return {"_".join(path[: depth + 1]) for path in paths for depth in range(len(path))}


def _cast_expression(field: Field, source_type: str) -> str:
    value = quoted(field.name)
    if field.data_type is None:
        return value
    if source_type == "string" and field.data_type == "date" and field.date_patterns:
        return f"coalesce({convert.to_patterned_date(value, field.date_patterns)}, {convert.to_date(value)})"
    if source_type == "string" and convert.is_supported_type(field.data_type):
        return convert.from_text(value, field.data_type)
    return f"try_cast({value} AS {field.data_type})"
