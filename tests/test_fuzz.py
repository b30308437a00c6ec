"""Fuzz tests that compare parsing of thousands of synthetic inputs against Python's own parsers."""

import csv
import io
import json
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import write_landing_file, collect_sorted_rows, settings
from tillhouse.functions import convert
from tillhouse.sources.csv_files import read_csv, read_csv_lines
from tillhouse.sources.json_lines import parse_json_lines
from tillhouse.sources.literals import create_literal_df

WHITESPACE = " \t\n\x0b\x0c\r"
CSV_CHARACTERS = '"",,\\\\ \t#a1\x00\x1a\x85\u2028\ufeff\ufdd0\ufdd1🛒\r'


def mutate_texts(seeds: list[str], alphabet: str, count: int) -> list[str]:
    """Return distinct variants of the seeds, each with up to three characters inserted, replaced or removed."""
    rng = random.Random(count)
    variants = set()
    while len(variants) < count:
        chars = list(rng.choice(seeds))
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        variants.add("".join(chars))
    return sorted(variants)


def as_integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def as_price(text: str) -> Decimal | None:
    if (
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        and abs(float(text)) < 1e9
    ):
        price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return price if abs(price) < 10**8 else None
    return None


def as_date(text: str) -> date | None:
    match = re.fullmatch(
        r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?", text, re.DOTALL
    )
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


def test_type_conversions_match_python_parsers(spark):
    seeds = [
        "7",
        "2147483647",
        "12.345",
        "99999999.99",
        "1e2",
        "2024-02-29",
        "2024-2",
        "2024-01-01 1-2",
    ]
    texts = mutate_texts(seeds, "00129+--..eET \t\n\x00\x1f\x7f\u00a0７d", 12_000)
    data_types = ("int", "decimal(10,2)", "date")
    df = create_literal_df(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    actual = collect_sorted_rows(
        df.selectExpr(
            "text", *(convert.from_text("text", data_type) for data_type in data_types)
        )
    )
    parsers = (as_integer, as_price, as_date)
    assert actual == [
        (text, *(parse(text.strip(WHITESPACE)) for parse in parsers)) for text in texts
    ]


def test_json_lines_parsing_matches_python_parser(spark):
    def parse_json(text: str):
        return json.loads(
            text,
            parse_float=lambda literal: (literal,),
            parse_int=lambda literal: (literal,),
        )

    seeds = [
        r'{"a": {"x": 1.50, "y": "2\"\\"}, "b": -0e1}',
        r'{"b":"1:","a":[10,"é",null,true],"a":"z"}',
    ]
    lines = mutate_texts(seeds, '"\\{}[]:, 01.e-a\ufdd0', 4000)
    parsed_df = parse_json_lines(
        create_literal_df(spark, zip(lines, lines), "text string, line string"),
        "line",
        ["a"],
        ["a"],
    )
    for line, value, rescued, reason in collect_sorted_rows(
        parsed_df, "text", "a", "_rescued_data", "_rescue_reason"
    ):
        try:
            expected = parse_json(line)
        except ValueError:
            expected = None
        if isinstance(expected, dict):
            assert (parse_json(value or "null"), parse_json(rescued or "{}")) == (
                expected.pop("a", None),
                expected,
            ), line
        else:
            assert (value, rescued, reason) == (None, line, "not_an_object")


def generate_csv(alphabet: str, line_end: str) -> tuple[str, list[tuple]]:
    rng = random.Random(1)
    rows = [
        (
            f"{i:05d}",
            *(
                "".join(rng.choices(alphabet, k=rng.randrange(5))) or None
                for _ in range(2)
            ),
        )
        for i in range(4000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("a", "n", "b"), *((a, n, b) for n, a, b in rows)]
    )
    return buffer.getvalue(), rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_quoted_line_breaks(spark, landing, line_end):
    text, rows = generate_csv(CSV_CHARACTERS + "\n", line_end)
    assert (
        collect_sorted_rows(
            read_csv(spark, [str(write_landing_file(landing, "1.csv", text))]),
            "n",
            "a",
            "b",
        )
        == rows
    )


@pytest.mark.parametrize("read", [read_csv, read_csv_lines])
def test_csv_file_split_across_partitions(spark, landing, read):
    text, rows = generate_csv(CSV_CHARACTERS, "\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        records_df = read(spark, [str(write_landing_file(landing, "1.csv", text))])
        assert records_df.rdd.getNumPartitions() > 3
        assert collect_sorted_rows(records_df, "n", "a", "b") == rows


def test_malformed_quotes_affect_only_their_own_lines_in_multiline_csv(spark, landing):
    text = (
        "".join(
            random.Random(2).choices(['"', '"', ",", "a", "a", "\n", "\r\n"], k=20_000)
        )
        + "\n"
    )
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*+)'
    expected = [
        record.removesuffix("\r")
        for record in re.findall(
            rf"({field_pattern}(?:,{field_pattern})*+\r?|.*)\n", text
        )
    ]
    wide_header = ",".join(f"c{i}" for i in range(30))
    records_df = read_csv(
        spark, [str(write_landing_file(landing, "1.csv", f"\n{wide_header}\n{text}"))]
    )
    assert [
        record
        for _, record in collect_sorted_rows(records_df, "_source_row", "_rescued_data")
    ] == list(filter(None, expected))
