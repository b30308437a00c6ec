"""Tests for casting raw text to typed values. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, parse_utc
from tillhouse.functions import convert
from tillhouse.functions.names import text_literal
from tillhouse.sources.literals import create_literal_df

INVALID_INPUTS = [None, "", " ", "n/a", "７", "7\x00", "\x017", "7\x7f", "7\u00a0"]

CASES = {
    "int": {
        **dict.fromkeys(
            ["7", " 7 ", "007", "+7", "\t7\r\n", "7\x0b\x0c", "0" * 40 + "7"], 7
        ),
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        **dict.fromkeys(
            [
                "2147483648",
                "7.0",
                "7.",
                "7e0",
                "#7",
                "7 7",
                "+",
                "- 7",
                "0x7",
                "7L",
                "1７1",
            ]
        ),
    },
    "bigint": {
        "5000000000": 5_000_000_000,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    },
    "decimal(10,2)": {
        **dict.fromkeys(
            ["1.005", " 1.01 ", "+1.01", "101e-2", ".101E+1", "1.00" + "9" * 60],
            Decimal("1.01"),
        ),
        "-1.005": Decimal("-1.01"),
        "7.": Decimal(7),
        "1e2": Decimal(100),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["0.004", "-0", "0e999", "1e-999999999", "1e-99999999999999"], Decimal(0)
        ),
        **dict.fromkeys(
            [
                "99999999.995",
                "1e8",
                "1e999999999",
                "1,5",
                ".",
                "1e",
                "e1",
                "NaN",
                "1d",
                "1７1",
                "1 1",
            ]
        ),
    },
    "date": {
        **dict.fromkeys(["2024-02-09", "2024-2-9", " 2024-02-09\n"], date(2024, 2, 9)),
        **dict.fromkeys(["2024-02-09T25", "2024-02-09 a\nb"], date(2024, 2, 9)),
        "2024-02": date(2024, 2, 1),
        "2024": date(2024, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        "0999-01-01": date(999, 1, 1),
        **dict.fromkeys(
            [
                "2025-02-29",
                "0000-01-01",
                "09/02/2024",
                "20240209",
                "12024-02-09",
                "+2024-02-09",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-02-09x",
                "2024-002-09",
                "2024-02 10",
                "2024T1",
                "2024-",
                "2024-02-",
                "24-02-09",
            ]
        ),
    },
    "timestamp": {
        **dict.fromkeys(
            ["2025-03-09", " 2025-3-9 ", "2025-03-09T00:00"], parse_utc("2025-03-09")
        ),
        **dict.fromkeys(
            [
                "2025-03-09 02:30:00",
                "2025-03-09T02:30Z",
                "2025-03-09T08:00:00+05:30",
                "2025-03-08 23:30-0300",
            ],
            parse_utc("2025-03-09 02:30"),
        ),
        "2025-03-09 02:30:00.1234569": parse_utc("2025-03-09 02:30:00.123456"),
        "2025-03-09T02:30:00.5+01": parse_utc("2025-03-09 01:30:00.500000"),
        **dict.fromkeys(
            [
                "2025",
                "2025-03",
                "02:30:00",
                "T02:30",
                "now",
                "2025-02-30 00:00:00",
                "2025-03-09 02",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-03-09 24:00:00",
                "2025-03-09 02:60:00",
                "2025-03-09 02:30:00 soon",
                "2025-03-09T",
            ]
        ),
    },
}


@pytest.mark.parametrize("data_type", CASES)
def test_text_converts_strictly(spark, data_type):
    expected = CASES[data_type] | dict.fromkeys(INVALID_INPUTS)
    raw_df = create_literal_df(
        spark, [(text,) for text in expected], "text string"
    ).repartition(2)
    converted_df = raw_df.selectExpr("text", convert.from_text("text", data_type))
    assert converted_df.dtypes[1][1] == data_type
    assert dict(collect_sorted_rows(converted_df)) == expected


def test_only_empty_text_becomes_null(spark):
    raw_df = create_literal_df(spark, [("",), (" ",), (None,)], "text string")
    conversion_failed = convert.fails_to_convert("text", "int")
    assert collect_sorted_rows(
        raw_df.selectExpr(convert.from_text("text", "string"))
    ) == [(None,), (None,), (" ",)]
    assert collect_sorted_rows(raw_df.filter(conversion_failed)) == [(" ",)]


@pytest.mark.parametrize(
    "data_type", ["varchar", "INT", "decimal(39,2)", "decimal(2,3)", "int) + (1"]
)
def test_unsupported_types_raise(data_type):
    with pytest.raises(ValueError):
        convert.from_text("text", data_type)


def test_text_round_trips_through_sql_literal(spark):
    texts = (
        "it's",
        "back\\",
        "\\u0041",
        "${java.version}",
        "two\nlines",
        "%_\\%",
        "'' --",
    )
    assert tuple(spark.range(1).selectExpr(*map(text_literal, texts)).first()) == texts
