"""Test every operator and pipeline stage on nulls, duplicates, long texts, column name conflicts and empty input."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import generate_prose
from tests.support import collect_sorted_rows
from tillhouse.llm import (
    decontamination,
    language,
    line_dedup,
    pieces,
    pii,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
    weak_labels,
)
from tillhouse.llm.queries import get_tokenizer_model_path
from tillhouse.sources.literals import create_literal_df

FIRST, SECOND, LEAKED, LONG = (
    generate_prose(random.Random(size), size) for size in (40, 41, 42, 60_000)
)
ROWS = [
    (-(2**63), FIRST, "en", "first"),
    (1, None, None, "null"),
    (2, "", "en", "empty"),
    (3, " \n\t", None, "blank"),
    (4, SECOND, "en", "twice"),
    (4, SECOND, "en", "twice"),
    (4, LEAKED, "en", "same id"),
    (5, LONG, "en", "long"),
    (None, FIRST, "en", "no id"),
]
# Column names that the operators use internally, plus one that needs escaping.
CONFLICTING_COLUMNS = [
    "doc",
    "version",
    "_doc_0",
    "_found_0",
    "_result_0",
    "place",
    "row",
    "label",
    "kept",
    "a.b`c",
]


def make_labels(docs):
    rows = [
        (4, 1, 0),
        (4, 1, 0),
        (5, 1, 0),
        (1, 0, 1),
        (2, None, None),
        (None, 1, 0),
        (99, 0, 1),
    ]
    return create_literal_df(
        docs.sparkSession, rows, "doc_id bigint, quality int, toxic int"
    )


def make_benchmark(docs):
    return create_literal_df(
        docs.sparkSession, [(1, LEAKED), (2, None)], "item_id bigint, text string"
    )


# Each operator maps to (callable, SQL predicate on its output, `source` values of the rows expected to match).
BLANK_TEXT_CASES = ["null", "empty", "blank"]
OPERATORS = {
    "personal data": (pii.find_pii, "pii_spans IS NULL OR size(pii_spans) > 0", []),
    "lines": (
        line_dedup.dedupe_lines,
        "size(removed_lines) > 0 OR text IS NULL",
        ["no id", "null"],
    ),
    "weak labels": (
        lambda docs: weak_labels.score_quality(
            docs, weak_labels.fit_quality_model(docs, steps=50)
        ),
        "quality_score < 0.5",
        BLANK_TEXT_CASES,
    ),
    "substrings": (
        substring_dedup.dedupe_substrings,
        "n_removed = n_words",
        ["no id", *BLANK_TEXT_CASES],
    ),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_model(docs, make_labels(docs))
        ),
        "toxicity IS NULL OR toxicity NOT BETWEEN 0 AND 1",
        [],
    ),
    "pieces": (
        lambda docs: pieces.encode_pieces(docs, get_tokenizer_model_path()),
        "size(token_ids) = 0",
        ["null", "empty"],
    ),
    "contamination": (
        lambda docs: decontamination.find_contamination(docs, make_benchmark(docs)),
        "contaminated",
        ["same id"],
    ),
    "quality rules": (
        lambda docs: quality_rules.apply_quality_rules(
            docs, quality_rules.fit_quality_trees(docs, make_labels(docs))
        ),
        "NOT kept",
        BLANK_TEXT_CASES,
    ),
    "language": (
        lambda docs: language.identify_language(
            docs, language.fit_language_model(docs)
        ),
        "lang_pred = 'und'",
        BLANK_TEXT_CASES,
    ),
}
DROPPED_BY_STAGE = {
    "quality_rules": BLANK_TEXT_CASES,
    "line_dedup": ["no id"],
    "simhash_near_dedup": ["no id", "empty", "blank", "twice"],
    "benchmark_decontamination": ["same id"],
    "sentencepiece_encoding": [],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("odd"))
    docs = create_literal_df(
        spark, ROWS, "doc_id bigint, text string, lang string, source string"
    )
    docs = docs.withColumns(
        {
            "n_chars": F.length("text").cast("bigint"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")),
        }
    )
    for name, df in dict(
        documents=docs,
        none=docs.limit(0),
        labels=make_labels(docs),
        benchmark=make_benchmark(docs),
    ).items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture
def tables(spark, folder) -> list:
    return [
        spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "none")
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(tables, name):
    operator, condition, expected = OPERATORS[name]
    result_df, empty_df = map(operator, tables)
    rows = result_df.withColumn("holds", F.expr(condition)).collect()
    assert sorted(row.source for row in rows) == sorted(row[3] for row in ROWS)
    assert sorted(row.source for row in rows if row.holds) == sorted(expected)
    assert {
        row[column]
        for row in rows
        for column in CONFLICTING_COLUMNS
        if column != "kept"
    } == {"mine"}
    assert len({str(row) for row in rows if row.source == "twice"}) == 1
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_near_duplicate_grouping_handles_edge_cases(tables):
    result_df, empty_df = map(simhash.near_duplicate_groups, tables)
    min_id = ROWS[0][0]
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (None, min_id),
        (min_id, min_id),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (4, 4),
        (5, 5),
    ]
    assert empty_df.collect() == []


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_stage_handles_edge_cases(spark, folder, tables, name):
    result_df, empty_df = (
        dict(corpus_pipeline.STAGES)[name](spark, docs, folder) for docs in tables
    )
    rows = result_df.collect()
    assert sorted([row.source for row in rows] + DROPPED_BY_STAGE[name]) == sorted(
        row[3] for row in ROWS
    )
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}
    assert (
        result_df.drop("token_ids", "round_trip", "n_tokens").dtypes == tables[0].dtypes
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
