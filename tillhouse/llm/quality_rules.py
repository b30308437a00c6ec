"""Quality filtering with two fixed rules and boosted trees trained on text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from tillhouse.llm.documents import Columns, with_text_results
from tillhouse.llm.measures import COUNT_COLUMNS, text_statistics
from tillhouse.llm.samples import SampleLimits, sample_labelled_documents

# Model features. Regardless of the labels, a higher value can only raise the score with 1 and only lower it with -1.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "capitals_share": -1,
    "lettered_share": 1,
    "plain_share": 1,
    "n_words": 1,
    "distinct_share": 0,
    "mean_word_length": 0,
    "sentence_end_share": 0,
}
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=20_000, text_bytes=128 * 1024**2)
_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "base_failed boolean, kept boolean, keep_score double",
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Filter thresholds. A text fails the fixed rules if it is below `min_words` or above `max_repeat_percent`."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit boosted trees on a bounded sample to predict label 1. Only the sample's statistics are collected.

    Documents with a null or missing label are excluded. If there are no labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label_col, sample_limits)
    sample_stats = with_text_results(
        sample.rows,
        text_statistics,
        ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS),
    )
    table = sample_stats.drop("text").toArrow().sort_by("draw")
    features = np.column_stack(
        [table[name].to_numpy() for name in MONOTONE_CONSTRAINTS]
    )
    targets = table["label"].to_numpy()
    return fit_boosted_trees(
        features,
        targets,
        sample.weights(targets),
        list(MONOTONE_CONSTRAINTS.values()),
        config,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: TreeEnsemble,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the counts from `text_statistics`, `base_failed`, the model's `keep_score` and the `kept` flag.

    Null and empty texts have no words and fail the fixed rules. Long texts are never truncated. The `min_score`
    threshold is inclusive. Rows are processed independently, so ids and duplicate rows have no effect; column name
    conflicts and empty tables follow the conventions in `tillhouse.llm`.
    """

    def score_batch(texts: pa.Array) -> Columns:
        stats = text_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"]
            > thresholds.max_repeat_percent * stats["n_words"]
        )
        failed = (stats["n_words"] < thresholds.min_words) | is_repetitive
        scores = model.probabilities(
            np.column_stack([stats[name] for name in MONOTONE_CONSTRAINTS])
        )
        return stats | {
            "base_failed": failed,
            "kept": ~failed & (scores >= thresholds.min_score),
            "keep_score": scores,
        }

    return with_text_results(docs, score_batch, _SCHEMA)
