"""Tests for the built-in queries and pipeline, using the smallest provided tables and a corpus with injected defects."""

import random
import zlib
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_low_quality_text,
    generate_prose,
)
from tests.llm.test_pii import find_unobfuscated_spans
from tests.llm.test_simhash import (
    find_near_duplicate_pairs,
    plain_fingerprint,
    compute_component_labels,
)
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    settings,
    run_duckdb_query,
)
from tillhouse.llm import pii, queries, simhash, statements
from tillhouse.sources.literals import create_literal_df


@pytest.fixture
def folder(datasets) -> str:
    return datasets["given"]


def read_document_column(folder: str, column: str) -> list:
    return [
        value
        for _, value in run_duckdb_query(
            folder, f"SELECT doc_id, {column} FROM documents"
        )[1]
    ]


def test_deduplicated_passages(spark, folder):
    assert_matches_sql(
        queries.deduplicated_passages(spark, folder),
        folder,
        statements.DEDUPLICATED_PASSAGES,
    )


def test_quality_counts(spark, folder):
    counts_df = queries.quality_verdicts(spark, folder).drop("kept", "keep_score")
    assert_matches_sql(counts_df, folder, statements.QUALITY_COUNTS)


def test_pii_span_digests(spark, folder):
    def build_expected_row(text: str) -> tuple:
        spans = sorted(
            find_unobfuscated_spans(text),
            key=lambda span: (span[1], pii.KINDS.index(span[0])),
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *(serialized.count(kind) for kind in pii.KINDS),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    spans_df = queries.personal_data_spans(spark, folder)
    assert collect_by_id(spans_df, *spans_df.columns[1:7]) == list(
        map(build_expected_row, read_document_column(folder, "text"))
    )


def test_fingerprints_are_hex_encoded(spark, folder):
    fingerprints = list(map(plain_fingerprint, read_document_column(folder, "text")))
    doc_ids = read_document_column(folder, "doc_id")
    groups = compute_component_labels(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, 3)
    )
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id"
    )
    assert actual == [
        (f"{fingerprint:016x}", doc_ids[group])
        for fingerprint, group in zip(fingerprints, groups)
    ]


def test_language_prediction_accuracy_on_held_out_split(spark, folder):
    predictions = collect_by_id(
        queries.predicted_languages(spark, folder), "held_out", "lang_pred"
    )
    assert [held_out for held_out, _ in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0
        for doc_id in read_document_column(folder, "doc_id")
    ]
    correct = [
        predicted == label
        for (held_out, predicted), label in zip(
            predictions, read_document_column(folder, "lang")
        )
        if held_out
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_scores, flipped_scores = (
        collect_by_id(queries.toxicity_scores(spark, str(path)), "score")
        for path in (folder, tmp_path)
    )
    assert (
        baseline_scores == pytest.approx(flipped_scores) and max(baseline_scores) > 0.3
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [generate_prose(rng, 80) for _ in range(30)] + [
        generate_prose(rng, 3000)
    ]
    benchmark_text = generate_prose(rng, 20)
    footer = "All rights are reserved by the author."
    dirty_texts = [
        clean_texts[0],
        clean_texts[-1].replace(" ", "  "),
        f"{generate_prose(rng, 50)} {benchmark_text}",
    ]
    texts = (
        [f"{text}\n{footer}" for text in clean_texts]
        + dirty_texts
        + [generate_low_quality_text(rng, i) for i in range(12)]
    )
    documents = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": (documents, "doc_id long, text string, n_chars long"),
        "labels": (
            [(doc_id, int(doc_id < len(texts) - 12)) for doc_id in range(len(texts))],
            "doc_id long, quality int",
        ),
        "benchmark": ([(0, benchmark_text)], "item_id long, text string"),
    }
    for name, table in tables.items():
        create_literal_df(spark, *table).write.parquet(f"{tmp_path}/{name}.parquet")
    encode = SentencePieceProcessor(queries.get_tokenizer_model_path()).encode
    actual = collect_by_id(
        corpus_pipeline.run(spark, str(tmp_path)), "text", "n_chars", "token_ids"
    )
    assert actual == [
        (text, len(text), encode(text)) for text in (texts[0], *clean_texts[1:])
    ]


def test_near_duplicate_stage_does_not_broadcast_probes(spark, monkeypatch):
    plans = []
    connected_components = simhash.connected_components
    monkeypatch.setattr(
        simhash,
        "connected_components",
        lambda df: plans.append(get_executed_plan(df)) or connected_components(df),
    )
    texts = [generate_prose(random.Random(seed), 60) for seed in (1, 2, 1)]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            collect_by_id(
                corpus_pipeline.drop_near_copies(spark, make_corpus(spark, texts), ""),
                "text",
            )
            == texts[:2]
        )
    (probe_join,) = (
        line for line in plans[0].splitlines() if "Join" in line and "visitor" in line
    )
    assert "SortMergeJoin" in probe_join
