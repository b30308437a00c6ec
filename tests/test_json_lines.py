"""Tests for JSON Lines parsing. The malformed lines are synthetic."""

import json

from tests.support import collect_sorted_rows
from tillhouse.plans import cleaning
from tillhouse.plans.feeds import EXCHANGE_RATES
from tillhouse.sources.json_lines import parse_json_lines
from tillhouse.sources.literals import create_literal_df


def parse_lines(spark, lines):
    lines_df = create_literal_df(spark, enumerate(lines), "seq bigint, line string")
    return parse_json_lines(
        lines_df, "line", ["base", "date", "rates"], nested=["rates"]
    ).orderBy("seq")


def test_values_preserve_original_formatting(spark):
    line = r'{"base": "U\"S\\Dé 1", "date": 1.50, "rates": {"JPY": 110.0320, "E": -1e+02, "s": "2.0", "a": [1.0]}}'
    (row,) = parse_lines(spark, [line]).collect()
    assert (row.base, row.date) == ('U"S\\Dé 1', "1.50")
    assert row.rates == '{"JPY":110.0320,"E":-1e+02,"s":"2.0","a":[1.0]}'
    assert row["_rescued_data"] is None


def test_nested_field_round_trips_any_json_value(spark):
    values = [
        "n/a",
        "",
        '{"EUR": 1}',
        "[x]",
        7,
        True,
        [1, "2", None],
        {},
        {"a:": {"": 'say "1": 2'}},
        "x" * 100_000,
    ]
    rows = parse_lines(
        spark, [json.dumps({"rates": value}) for value in values]
    ).collect()
    assert [json.loads(row.rates) for row in rows] == values


def test_malformed_and_non_object_lines_are_rescued_verbatim(spark):
    lines = [
        '{"base": "USD"',
        '{"base": "USD"} x',
        '{"base": "USD"}, {}',
        '[{"base": "USD"}]',
        "{'base': 'USD'}",
    ]
    lines += [
        "null",
        "7",
        '"USD"',
        "<p>",
        '{"base": 01}',
        '{"base": NaN}',
        '{1: "USD"}',
        '{"base": "USD",}',
    ]
    assert [tuple(row)[:5] for row in parse_lines(spark, lines).collect()] == [
        (None, None, None, line, "not_an_object") for line in lines
    ]


def test_unexpected_keys_are_rescued_and_blank_lines_skipped(spark):
    rows = parse_lines(
        spark,
        [
            "",
            " \t",
            '{"Base": "x", "base": null, "n": null, "deep": {"k": 1.10}}',
            "{}",
        ],
    ).collect()
    assert [(row.base, row["_rescued_data"]) for row in rows] == [
        (None, '{"Base":"x","n":null,"deep":{"k":1.10}}'),
        (None, None),
    ]


def test_silver_rates_use_last_duplicate_key_and_are_case_sensitive(spark):
    lines = [
        '{"base": "EUR", "base": "USD", "date": "", '
        '"rates": {"EUR": "1", "EUR": 0.90, "gbp": "2", "JPY": "3", "JPY": null}}',
        '{"base": "CHF", "rates": "{\\"EUR\\": 1}"}',
    ]
    silver_df = cleaning.valid(parse_lines(spark, lines), EXCHANGE_RATES)
    assert collect_sorted_rows(
        silver_df, "base_currency", "rate_date", "rates_eur", "rates_gbp", "rates_jpy"
    ) == [
        ("CHF", None, None, None, None),
        ("USD", "", "0.90", None, None),
    ]
