"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the tables `documents`, `labels` and `benchmark`.
All stages but the last preserve the input columns, regardless of their names. Null ids, duplicate rows, very long
texts and empty tables are handled as described in `tillhouse.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, line_dedup, pieces, quality_rules, simhash
from tillhouse.llm.queries import get_tokenizer_model_path
from tillhouse.sources.datasets import read_table
from tillhouse.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or the boosted trees, including null and empty texts."""
    model = quality_rules.fit_quality_trees(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_rows(
        quality_rules.apply_quality_rules(_pack_rows(docs), model).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result. Null and empty texts are kept."""
    deduped_df = line_dedup.dedupe_lines(_pack_rows(docs))
    is_unchanged = F.size("removed_lines") == 0
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(new_length)
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_rows(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"[^ \t-\r]"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens` and the `round_trip` flag. Null and empty texts have no tokens."""
    return pieces.encode_pieces(
        docs, get_tokenizer_model_path(), verify=True
    ).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the input columns in a `row` struct so output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
