"""Bounded, deterministic samples of whole documents for training the classifiers.

Texts are deduplicated so that a large group of duplicates cannot dominate a sample. Sampling depends only on the texts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import KEY, key, select_keyed_texts
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text in a sample, split evenly across labels."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """`rows` has `draw` (a deterministic random sort key), `label` and `text`. `population` counts all texts by label."""

    rows: DataFrame
    population: dict[int, int]

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights around 1 that reweight `labels` to match the population's class distribution."""
        priors = np.array([self.population.get(label, 0) for label in (0, 1)]) / max(
            sum(self.population.values()), 1
        )
        return priors[labels] * len(labels) / np.bincount(labels)[labels]


def sample_documents(docs: DataFrame, limits: SampleLimits) -> Sample:
    """Sample from all documents, assigning each the label 0."""
    return _draw_stratified_sample(
        docs, _get_text_sizes(docs).withColumn("label", F.lit(0)), limits
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Sample the documents labelled 0 or 1 in `labels[label_col]`. Conflicting labels resolve to 1."""
    doc_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc"),
        F.col(label_col).try_cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc")
        .agg(F.max("label").alias("label"))
    )
    return _draw_stratified_sample(
        docs, lookup(_get_text_sizes(docs), doc_labels, ["doc"]), limits
    )


def _get_text_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        *key(), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    )


def _draw_stratified_sample(
    docs: DataFrame, candidates: DataFrame, limits: SampleLimits
) -> Sample:
    """Select each label's documents in hash order, up to that label's row and byte limits."""
    distinct = candidates.groupBy("version", "size").agg(
        F.min("doc").alias("doc"), F.max("label").alias("label")
    )
    candidates = materialize(
        distinct.withColumn("draw", F.col("version") / 2.0**64 + 0.5)
    )
    population = dict(candidates.groupBy("label").count().collect())
    sampled_keys = candidates.limit(0)
    for label, total in population.items():
        max_rows = limits.rows // len(population)
        max_bytes = limits.text_bytes // len(population)
        # Prefilter to about twice the row limit so that the following sort is also bounded.
        prefiltered = candidates.filter(F.col("draw") <= (2 * max_rows + 50) / total)
        top_rows = (
            prefiltered.filter(f"label = {label} AND size <= {max_bytes}")
            .orderBy("draw", *KEY)
            .limit(max_rows)
            .toArrow()
        )
        within_limit = (
            np.cumsum(top_rows["size"].to_numpy(), dtype=np.int64) <= max_bytes
        )
        sampled_keys = sampled_keys.unionByName(
            docs.sparkSession.createDataFrame(top_rows.filter(within_limit))
        )
    sampled_docs = (
        select_keyed_texts(docs)
        .join(F.broadcast(sampled_keys), list(KEY))
        .dropDuplicates(list(KEY))
    )
    return Sample(sampled_docs.select("draw", "label", "text"), population)
