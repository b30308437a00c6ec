"""Weakly supervised document quality classifier that requires no labelled data.

Heuristic labelling functions vote or abstain on each document. Expectation-maximisation estimates their accuracies
from their agreements and disagreements (Dawid and Skene, 1979) and converts each document's votes into the probability
that it is high quality. These soft labels train a linear scorer on hashed features, which also scores texts on which
every labelling function abstains.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    SparseRows,
    hash_to_bucket,
    mix64,
    offsets_to_segment_ids,
    sigmoid,
)
from tillhouse.llm.documents import Columns, iter_sub_batch_slices, with_text_results
from tillhouse.llm.measures import Statistics, text_statistics
from tillhouse.llm.samples import SampleLimits, sample_documents
from tillhouse.llm.words import TokenizedTexts

# Returns 1 for high quality, -1 for low quality and 0 to abstain.
LabellingFunction = Callable[[Statistics], np.ndarray]

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=10_000, text_bytes=24 * 1024**2)
# Vote pattern counts are collected to the driver, and n labelling functions produce up to 3**n patterns.
MAX_LABELLING_FUNCTIONS = 12
# Pseudocounts of correct and incorrect votes per labelling function, so that none is treated as perfectly accurate.
_PRIOR_RIGHT, _PRIOR_WRONG = 3.0, 1.0
_MINIBATCH_BYTES = 128 * 1024
_WORD_SHAPES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)


def _vote(
    good: np.ndarray | bool = False, bad: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(bad, -1, np.where(good, 1, 0))


def _has_diverse_vocabulary(stats: Statistics) -> np.ndarray:
    """Check whether each text has enough distinct words for positive quality signals to be meaningful."""
    return (stats["n_words"] >= 20) & (stats["repeat_share"] < 0.5)


LABELLING_FUNCTIONS: Mapping[str, LabellingFunction] = {
    "length": lambda stats: _vote(bad=stats["n_words"] < 10),
    "vocabulary": lambda stats: _vote(
        bad=stats["distinct_share"] * np.sqrt(stats["n_words"]) < 3
    ),
    "repetition": lambda stats: _vote(bad=stats["repeat_share"] > 0.3),
    "repeated_lines": lambda stats: _vote(bad=stats["dup_line_share"] > 0.3),
    "symbols": lambda stats: _vote(bad=stats["symbol_share"] > 0.05),
    "shouting": lambda stats: _vote(bad=stats["capitals_share"] > 0.4),
    "bare_signs": lambda stats: _vote(bad=stats["lettered_share"] < 0.7),
    "letters": lambda stats: _vote(
        _has_diverse_vocabulary(stats) & (stats["letter_share"] > 0.9),
        stats["letter_share"] < 0.7,
    ),
    "plain_words": lambda stats: _vote(
        _has_diverse_vocabulary(stats) & (stats["plain_share"] > 0.85),
        stats["plain_share"] < 0.6,
    ),
    "sentences": lambda stats: _vote(
        _has_diverse_vocabulary(stats)
        & (stats["sentence_end_share"] > 0.03)
        & (stats["sentence_end_share"] < 0.25),
        (stats["sentence_end_share"] < 0.01) | (stats["sentence_end_share"] > 0.5),
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of high quality, and each labelling function's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        return sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    labellers: Mapping[str, LabellingFunction]
    label_model: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    hash_bits: int = 16,
    steps: int = 1_500,
) -> QualityModel:
    """Estimate labelling function accuracies from votes on all documents, then fit the scorer on a bounded sample."""
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"give 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    powers_of_three = 3 ** np.arange(len(labellers))

    def encode_votes(texts: pa.Array) -> Columns:
        return {
            "pattern": (_build_vote_matrix(labellers, text_statistics(texts)) + 1)
            @ powers_of_three
        }

    def decode_votes(table: pa.Table) -> np.ndarray:
        return table["pattern"].to_numpy()[:, None] // powers_of_three % 3 - 1

    pattern_counts = (
        with_text_results(docs.select("text"), encode_votes, "pattern long")
        .groupBy("pattern")
        .count()
    )
    pattern_counts = pattern_counts.toArrow().sort_by("pattern")
    label_model = fit_label_model(
        decode_votes(pattern_counts), pattern_counts["count"].to_numpy()
    )
    sample = (
        with_text_results(
            sample_documents(docs, limits).rows, encode_votes, "pattern long"
        )
        .toArrow()
        .sort_by("draw")
    )
    weights = _fit_scorer(
        sample["text"].combine_chunks(),
        label_model.posteriors(decode_votes(sample)),
        hash_bits,
        steps,
    )
    return QualityModel(labellers, label_model, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality_score` from the scorer and `weak_label` from the label model, both probabilities of high quality.

    Null and empty texts are scored as having no words, and texts are never truncated. A model fitted on no documents
    scores 0.5. Rows are scored independently, so ids, ties and duplicate rows have no effect. Column name collisions
    and empty tables follow the conventions in `tillhouse.llm`.
    """
    return with_text_results(
        docs, partial(_scores, model), "quality_score double, weak_label double"
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Run expectation-maximisation to convergence. `counts[i]` is the number of documents with pattern `votes[i]`."""
    model = LabelModel(
        0.5, np.full(votes.shape[1], _PRIOR_RIGHT / (_PRIOR_RIGHT + _PRIOR_WRONG))
    )
    total_votes = counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
    while True:
        expected_positives = counts * model.posteriors(votes)
        correct_votes = (
            expected_positives @ (votes > 0)
            + (counts - expected_positives) @ (votes < 0)
            + _PRIOR_RIGHT
        )
        previous = model
        model = LabelModel(
            (expected_positives.sum() + 1) / (counts.sum() + 2),
            correct_votes / total_votes,
        )
        if (
            abs(model.good_share - previous.good_share)
            + abs(model.accuracies - previous.accuracies).sum()
            < tolerance
        ):
            return model


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _build_vote_matrix(
    labellers: Mapping[str, LabellingFunction], stats: Statistics
) -> np.ndarray:
    return np.column_stack([labeller(stats) for labeller in labellers.values()])


def _scores(model: QualityModel, texts: pa.Array) -> Columns:
    words = TokenizedTexts.of(texts)
    features = _hashed_features(words, len(model.weights).bit_length() - 1)
    votes = _build_vote_matrix(model.labellers, text_statistics(texts, words))
    return {
        "quality_score": sigmoid(features.times(model.weights)),
        "weak_label": model.label_model.posteriors(votes),
    }


def _hashed_features(words: TokenizedTexts, hash_bits: int) -> SparseRows:
    """Build hashed features: text length and square-root frequencies of words, shapes (e.g. `Aa,`) and repetition bins."""
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    bags = words.bags()
    text_indices = np.arange(len(words.counts))
    rows = offsets_to_segment_ids(bags.offsets)
    frequencies = bags.values / words.counts[rows]
    distinct_words = TokenizedTexts(words.vocabulary, bags.columns, bags.offsets)
    feature_groups = [
        (rows, distinct_words.hashes(), frequencies),
        (rows, distinct_words.respelled(shapes).hashes(), frequencies),
        (rows, np.ceil(10 * (bags.values - 1) / words.counts[rows]), frequencies),
        (
            text_indices,
            np.minimum(3 * np.log2(words.counts + 1), 18),
            np.ones(len(text_indices)),
        ),
    ]
    flat_indices = [
        row << hash_bits
        | hash_to_bucket(mix64(mix64(token) + np.uint64(group_id)), hash_bits)
        for group_id, (row, token, _) in enumerate(feature_groups)
    ]
    flat_indices, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    values = np.sqrt(
        np.bincount(
            inverse, np.concatenate([frequency for *_, frequency in feature_groups])
        )
    )
    offsets = np.searchsorted(flat_indices >> hash_bits, np.arange(len(words.offsets)))
    return SparseRows(
        offsets,
        (flat_indices % (1 << hash_bits)).astype(np.int32),
        1 << hash_bits,
        values.astype(np.float32),
    )


def _fit_scorer(
    texts: pa.Array, targets: np.ndarray, hash_bits: int, steps: int
) -> np.ndarray:
    """Fit logistic regression to soft labels using minibatch gradient descent with linear learning rate decay."""
    minibatches = [
        (
            _hashed_features(TokenizedTexts.of(texts[batch_slice]), hash_bits),
            batch_slice,
        )
        for batch_slice in iter_sub_batch_slices(texts, _MINIBATCH_BYTES)
    ]
    weights = np.zeros(1 << hash_bits)
    for learning_rate, (features, batch_slice) in zip(
        np.linspace(4, 0, steps, endpoint=False), cycle(minibatches)
    ):
        errors = sigmoid(features.times(weights)) - targets[batch_slice]
        weights -= (
            learning_rate
            * features.column_sums(errors)
            / max(len(errors), len(targets) / len(minibatches))
        )
    return weights
