"""Queries that apply each operator to a directory's full `documents` table. Each takes `(spark, data_dir)`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from tillhouse.llm.measures import COUNT_COLUMNS
from tillhouse.sources.datasets import read_table


def get_tokenizer_model_path() -> str:
    """Return the SentencePiece model path in the directory set by the `TOKENIZER_DIR` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plainly written personal data of each document, and list it together with the disguised."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans = F.col("pii_spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)
    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, pii.KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 1 of an earlier line."""
    cleaned = line_dedup.dedupe_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def weak_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model trained on heuristics instead of labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = weak_labels.score_quality(docs, weak_labels.fit_quality_model(docs))
    score = F.col("quality_score")
    return scored.select(
        "doc_id", score.alias("score"), (score >= 0.5).alias("kept"), "weak_label"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return word counts and a hash of each document's remaining text."""
    cleaned = substring_dedup.dedupe_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on the labels of 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into SentencePiece ids and report whether decoding them restores its text."""
    encoded = pieces.encode_pieces(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_model_path(),
        verify=True,
    )
    return encoded.select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping spans and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    annotated = decontamination.find_contamination(docs, benchmark)
    return annotated.select(
        "doc_id", "contaminated", "n_overlap_tokens", "overlaps", "item_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that pass both the fixed rules and the trees fitted on the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_rules.fit_quality_trees(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "keep_score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, training on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
