"""Data quality rules and the validation that classifies rows as valid, rejected or dropped."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tillhouse.functions import convert
from tillhouse.functions.names import quoted, check_name_collisions, text_literal

VALID = "valid"
REJECTED = "rejected"
DROPPED = "dropped"
VALIDATION_COLUMNS = ("outcome", "reject_reason", "drop_cause", "drop_column")
# Additional validation column holding the id of the configured rule that rejected a row.
RULE_ID = "_rule_id"

# The rule types enforced by default. Callers can opt in to more.
STANDARD_RULES = frozenset({"greater_than", "not_null", "valid_date"})
# These rules validate the raw source text rather than the cast value.
TEXT_RULES = frozenset({"valid_phone", "date_format"})

_NUMBER = re.compile(rf"\s*{convert.NUMBER}(?:{convert.EXPONENT})?\s*", re.ASCII)


@dataclass(frozen=True)
class Rule:
    """A configured data quality rule, such as `Rule("quantity", "range", "1..10")`."""

    column: str | None
    name: str | None
    value: str | None = None
    id: int | None = field(default=None, compare=False)


@dataclass(frozen=True)
class Check:
    """A rule bound to a column. The SQL condition `violated` is null when the rule cannot be evaluated."""

    column: str
    violated: str
    reason: str
    rule_id: int | None = None


def text_column(name: str) -> str:
    """Return the name of the helper column that keeps a column's raw text for the `TEXT_RULES`."""
    return f"_text_{name}"


def bind_rule_to_type(
    rule: Rule, data_type: DataType | None, allow_any_date_pattern: bool = False
) -> Check | None:
    """Build the rule's check for a column type. Return None if the column, rule name or rule value is invalid."""
    if (
        rule.name == "date_format"
        and rule.value != convert.ISO_DATE
        and not allow_any_date_pattern
    ):
        return None
    builder = _CHECK_BUILDERS.get(rule.name)
    check = builder(rule, data_type) if builder and data_type else None
    return check and replace(check, rule_id=rule.id)


def get_bind_error(
    rule: Rule, data_type: DataType | None, allow_any_date_pattern: bool = False
) -> str | None:
    """Return the reason `bind_rule_to_type` cannot build a check, or None if it can."""
    if rule.name not in _CHECK_BUILDERS:
        return "unknown_rule"
    if data_type is None:
        return "unknown_column"
    if rule.name in ("greater_than", "range") and not isinstance(
        data_type, NumericType
    ):
        return "not_numeric"
    return (
        None
        if bind_rule_to_type(rule, data_type, allow_any_date_pattern)
        else "unusable_value"
    )


def apply_checks(
    df: DataFrame, required_columns: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Add the `VALIDATION_COLUMNS`, and `RULE_ID` if the checks have ids. No rows are removed.

    The first matching condition sets the outcome: dropped if a required column is null, rejected by the first
    violated check, dropped if a check evaluates to null, and valid otherwise.
    """
    # Spark does not reuse subexpressions across CASE branches, so compute each check as a column first.
    flags = {
        f"_violated_{index}": F.expr(check.violated)
        for index, check in enumerate(checks)
    }
    check_name_collisions([*df.columns, *VALIDATION_COLUMNS, *flags])
    df, checks = df.withColumns(flags), [
        replace(check, violated=flag) for check, flag in zip(checks, flags)
    ]
    cases = [
        *(
            (f"{quoted(name)} IS NULL", (DROPPED, None, "required", name))
            for name in required_columns
        ),
        *((check.violated, (REJECTED, check.reason, None, None)) for check in checks),
        *(
            (f"({check.violated}) IS NULL", (DROPPED, None, "undecided", check.column))
            for check in checks
        ),
        ("true", (VALID, None, None, None)),
    ]

    def build_case_sql(index: int) -> str:
        branches = (
            f"WHEN {condition} THEN {text_literal(values[index])}"
            for condition, values in cases
        )
        return f"CASE {' '.join(branches)} END"

    validated_df = df.withColumns(
        {
            name: F.expr(build_case_sql(index))
            for index, name in enumerate(VALIDATION_COLUMNS)
        }
    )
    id_branches = [
        f"WHEN {check.violated} THEN {check.rule_id}L"
        for check in checks
        if check.rule_id is not None
    ]
    if id_branches:
        rule_id_sql = (
            f"CASE WHEN outcome != '{REJECTED}' THEN NULL {' '.join(id_branches)} END"
        )
        validated_df = validated_df.withColumn(RULE_ID, F.expr(rule_id_sql))
    return validated_df.drop(*flags)


def filter_by_outcome(validated_df: DataFrame, outcome: str) -> DataFrame:
    """Return the rows with the given outcome, keeping only the validation columns that explain it."""
    reason_columns = {
        VALID: (),
        REJECTED: ("reject_reason",),
        DROPPED: ("drop_cause", "drop_column"),
    }[outcome]
    unused_columns = [name for name in VALIDATION_COLUMNS if name not in reason_columns]
    return validated_df.filter(f"outcome = '{outcome}'").drop(*unused_columns)


def _numeric_literal(text: str | None) -> str | None:
    """Convert a configured number to SQL: an exact decimal if it fits with spare precision, otherwise a double."""
    if text is None or not _NUMBER.fullmatch(text):
        return None
    magnitude = abs(float(text))
    if magnitude == 0:
        return "0"
    if magnitude < 1e19 and Decimal(text).as_tuple().exponent >= -18:
        return format(Decimal(text), "f")
    return f"double('{float(text)}')"


def _build_not_null_check(rule: Rule, data_type: DataType) -> Check:
    return Check(
        rule.column, f"{quoted(rule.column)} IS NULL", f"{rule.column} is NULL"
    )


def _build_valid_date_check(rule: Rule, data_type: DataType) -> Check:
    return Check(
        rule.column, f"{quoted(rule.column)} IS NULL", f"{rule.column} Invalid Date"
    )


def _build_greater_than_check(rule: Rule, data_type: DataType) -> Check | None:
    bound = _numeric_literal(rule.value)
    if bound is None or not isinstance(data_type, NumericType):
        return None
    return Check(
        rule.column,
        f"{quoted(rule.column)} <= {bound}",
        f"{rule.column} <= {rule.value}",
    )


def _build_range_check(rule: Rule, data_type: DataType) -> Check | None:
    low, _, high = (rule.value or "").partition("..")
    low = _numeric_literal(low)
    high = _numeric_literal(high)
    if low is None or high is None or not isinstance(data_type, NumericType):
        return None
    return Check(
        rule.column,
        f"{quoted(rule.column)} NOT BETWEEN {low} AND {high}",
        f"{rule.column} out of range",
    )


def _build_valid_phone_check(rule: Rule, data_type: DataType) -> Check:
    text = quoted(text_column(rule.column))
    return Check(
        rule.column,
        rf"coalesce({text}, '') NOT RLIKE r'\A\d{{10}}\z'",
        f"{rule.column} Invalid Phone",
    )


def _build_date_format_check(rule: Rule, data_type: DataType) -> Check | None:
    if not (patterns := convert.date_patterns(rule.value)):
        return None
    date_sql = convert.to_patterned_date(quoted(text_column(rule.column)), patterns)
    return Check(rule.column, f"{date_sql} IS NULL", f"{rule.column} Invalid Format")


_CHECK_BUILDERS: dict[str, Callable[[Rule, DataType], Check | None]] = {
    "not_null": _build_not_null_check,
    "valid_date": _build_valid_date_check,
    "greater_than": _build_greater_than_check,
    "range": _build_range_check,
    "valid_phone": _build_valid_phone_check,
    "date_format": _build_date_format_check,
}
ALL_RULES = frozenset(_CHECK_BUILDERS)
