"""Strict casts for raw source strings. Malformed, invalid or overflowing values become null.

Spark's `try_cast` does the parsing, but it is too permissive for financial data: it accepts non-ASCII
digits, control characters as padding, six-digit years and times without a date. The patterns below define
the accepted formats. Leading and trailing ASCII whitespace is ignored throughout.
"""

import re
from collections.abc import Sequence

NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)"
EXPONENT = r"[eE][+-]?\d+"
ISO_DATE = "YYYY-MM-DD"

_INTEGER = r"[+-]?\d+"
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?"
_DAY = rf"{_YEAR}-\d\d?-\d\d?"
_TIME = r"\d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?"
_ZONE = r"Z|UTC|[+-]\d\d(?::?\d\d)?"

# A time zone lookup per value is slow, so skip it when the session time zone is already UTC.
_UTC_SUFFIX = "if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')"

_INTEGER_TYPES = ("int", "bigint")
_DECIMAL_TYPE = re.compile(r"decimal\((\d+),(\d+)\)")


def is_supported_type(data_type: str | None) -> bool:
    """Return whether `from_text` supports this exact type name."""
    if decimal_match := _DECIMAL_TYPE.fullmatch(data_type or ""):
        precision, scale = map(int, decimal_match.groups())
        return max(scale, 1) <= precision <= 38
    return data_type in ("string", "date", "timestamp", *_INTEGER_TYPES)


def from_text(text: str, data_type: str) -> str:
    """Convert to string, int, bigint, decimal(p,s), date or timestamp."""
    if not is_supported_type(data_type):
        raise ValueError(f"cannot convert text to {data_type}")
    if data_type == "string":
        return empty_as_null(text)
    if data_type == "date":
        return to_date(text)
    if data_type == "timestamp":
        return to_timestamp(text)
    if data_type in _INTEGER_TYPES:
        return to_integer(text, data_type)
    return to_decimal(text, data_type)


def fails_to_convert(text: str, data_type: str) -> str:
    """Return a predicate that is true when a non-empty value converts to null."""
    return f"({text} != '' AND {from_text(text, data_type)} IS NULL)"


def empty_as_null(text: str) -> str:
    return f"CASE WHEN {text} != '' THEN {text} END"


def to_integer(text: str, data_type: str = "int") -> str:
    """Parse an integer from ASCII digits with an optional sign."""
    return f"CASE WHEN {_is_unpadded(text)} OR {_matches(text, _INTEGER)} THEN try_cast({text} AS {data_type}) END"


def to_decimal(text: str, data_type: str = "decimal(10,2)") -> str:
    """Parse a number with an optional sign, decimal point and exponent, rounding half away from zero."""
    fast_path = f"{_is_unpadded(text)} AND length({text}) = octet_length({text}) AND NOT contains({text}, '-')"
    # Rescaling 1e-999999999 exactly would stall the task, so detect near-zero values by casting to double.
    return f"""try_cast(CASE
        WHEN {text} >= '1' AND {fast_path} OR {_matches(text, NUMBER)} THEN {text}
        WHEN {_matches(text, NUMBER + EXPONENT)} THEN if(abs(try_cast({text} AS double)) < 1e-40, '0', {text})
    END AS {data_type})"""


def to_date(text: str) -> str:
    """Parse a year-month-day date.

    A missing month or day defaults to 1. A space or T after the day is ignored, along with any text that follows.
    """
    fast_path = f"{text} >= '1' AND {_is_unpadded(text)} AND instr({text}, '-') = 5"
    return f"CASE WHEN {fast_path} OR {_matches(text, _DATE)} THEN try_cast({text} AS date) END"


def to_iso_date(text: str) -> str:
    """Parse a date in exactly YYYY-MM-DD format, with no surrounding whitespace."""
    return to_patterned_date(text, [ISO_DATE])


def date_patterns(format_spec: str | None) -> tuple[str, ...]:
    """Split a list of date patterns such as `YYYY-MM-DD|DD/MM/YYYY`. Return an empty tuple if any is invalid.

    A pattern contains YYYY, MM and DD once each, in any order, optionally separated by a dash, slash, dot or space.
    """
    patterns = tuple((format_spec or "").split("|"))
    matches = (
        re.fullmatch("[-/. ]?".join(["(YYYY|MM|DD)"] * 3), pattern)
        for pattern in patterns
    )
    return (
        patterns
        if all(match and len(set(match.groups())) == 3 for match in matches)
        else ()
    )


def to_patterned_date(text: str, patterns: Sequence[str]) -> str:
    """Parse a date using the first pattern that matches exactly and yields a valid date. Digits must be ASCII."""

    def parse_with_pattern(pattern: str) -> str:
        regex = (
            pattern.replace(".", r"\.")
            .replace("YYYY", _YEAR)
            .replace("MM", r"\d\d")
            .replace("DD", r"\d\d")
        )
        parts = (
            f"substring({text}, {pattern.index(part) + 1}, {len(part)})"
            for part in ISO_DATE.split("-")
        )
        iso = text if pattern == ISO_DATE else f"concat_ws('-', {', '.join(parts)})"
        return (
            rf"CASE WHEN {text} RLIKE r'\A{regex}\z' THEN try_cast({iso} AS date) END"
        )

    return f"coalesce({', '.join(map(parse_with_pattern, patterns))})"


def to_timestamp(text: str) -> str:
    """Parse a full date with optional time and zone, defaulting to midnight and UTC in any session time zone."""
    pattern = _full_match_pattern(rf"({_DAY})(?:[ T]({_TIME}) ?({_ZONE})?)?")
    day, time, zone = (
        empty_as_null(f"regexp_extract({text}, {pattern}, {group})")
        for group in (1, 2, 3)
    )
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{_DAY} \d\d:\d\d:\d\d(?:\.\d+)?\z' THEN {text} || {_UTC_SUFFIX}
        ELSE {day} || ' ' || substring_index(coalesce({time}, '0:0') || ':0', ':', 3) || coalesce({zone}, 'Z')
    END AS timestamp)"""


def _full_match_pattern(pattern: str) -> str:
    return rf"r'(?s)\A\s*+(?>{pattern})\s*+\z'"


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE {_full_match_pattern(pattern)}"


def _is_unpadded(text: str) -> str:
    """Return a predicate for values that start with a digit and do not end in a space or control character.

    Nearly all values take this fast path and skip regex matching.
    """
    last_byte = f"substring(binary({text}), -1)"
    return rf"({text} >= '0' AND {text} < ':' AND {last_byte} > x'20' AND NOT endswith({text}, '\u007f'))"
