"""Parse CSV records from strings when the field count matters and is not known in advance."""

import re

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'("{_QUOTED_TEXT}"|[^,]*+),'
_VALID_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_UP_TO_OPEN_QUOTE = rf'(?:{_VALID_FIELD},)*+"{_QUOTED_TEXT}'


def split_fields(record: str) -> str:
    """Split a record into fields, including empty and trailing ones.

    Quoted fields may contain commas, and embedded quotes are escaped by doubling.
    """
    return f"""CASE
        WHEN contains({record}, '"') THEN transform(
            regexp_extract_all({record} || ',', r'\\G{_FIELD_AND_COMMA}', 1),
            field -> if(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)
        )
        ELSE split({record}, ',', -1)
    END"""


def strip_trailing_cr(line: str) -> str:
    """Drop the CR that is left when a CRLF file is split at LF."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def parse_header(header: str) -> list[str]:
    """Split a header line in Python, using the same rules as `split_fields`."""
    fields = re.findall(_FIELD_AND_COMMA, f"{header},")
    return [
        field[1:-1].replace('""', '"') if re.fullmatch('(?s)".*"', field) else field
        for field in fields
    ]


def opens_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return rf"""(contains({line}, '"') AND {line} RLIKE r'\A{_UP_TO_OPEN_QUOTE}\z')"""


def stays_in_quote(line: str) -> str:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return rf"""{line} RLIKE r'\A{_QUOTED_TEXT}(?:",{_UP_TO_OPEN_QUOTE})?\z'"""


def closes_record(line: str) -> str:
    """Check whether a line that starts inside a quoted field closes it and ends the record with well-formed fields."""
    return rf"""{line} RLIKE r'\A{_QUOTED_TEXT}"(?:,{_VALID_FIELD})*+\r?\z'"""
