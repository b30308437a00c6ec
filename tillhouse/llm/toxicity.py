"""Bag-of-subwords toxicity classifier (Joulin et al., "Bag of tricks for efficient text classification", 2017).

Each character n-gram is hashed to an embedding. A passage is represented by the mean of its n-gram embeddings, which
a linear layer and softmax map to class probabilities. The embeddings and layer are trained jointly. An unseen
misspelling shares most of its n-grams, and therefore most of its weight, with the word seen in training.

Mean pooling over a long text would dilute an abusive paragraph, so texts are split into passages with 50% overlap
and take their maximum passage score. Labels do not identify the toxic passage, so training averages over passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import SparseRows, lengths_to_offsets, concat_ranges, softmax
from tillhouse.llm.documents import Columns, iter_sub_batch_slices, with_text_results
from tillhouse.llm.samples import SampleLimits, sample_labelled_documents
from tillhouse.llm.words import NgramCounts, TokenizedTexts

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=10_000, text_bytes=16 * 1024**2)
# Learning rates for the embeddings, linear layer and bias, and momentum for the embedding updates.
_VECTOR_RATE = 2.0
_LAYER_RATE = 0.3
_BIAS_RATE = 2.0
_MOMENTUM = 0.85
# Rare n-grams get larger updates; this relative frequency floor caps the scaling.
_MIN_FREQUENCY = 2e-5
# The embedding norm at which shrinkage is halved, so that strong features keep their weight.
_TRUSTED_LENGTH = 5.0


@dataclass(frozen=True)
class SubwordConfig:
    """Model and training hyperparameters.

    Only the `learned_buckets` most discriminative buckets get nonzero embeddings, and the `sparsity` penalty shrinks
    weak ones back to zero. Each bag includes `padding` zero vectors so that a single word cannot dominate a very short
    text. A passage has at most `passage_words` words. Within each half-passage, a word contributes zero vectors after
    its first `repeats` occurrences, so that spam cannot amplify the small weight of a harmless word.
    """

    sizes: tuple[int, ...] = (3, 4, 5)
    hash_bits: int = 20
    dimensions: int = 8
    padding: int = 300
    learned_buckets: int = 8_192
    sparsity: float = 1e-3
    steps: int = 120
    passage_words: int = 256
    repeats: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `vectors` has one row per entry in `buckets`; `layer` and `bias` have one column per class."""

    subwords: SubwordConfig
    buckets: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        bags = _PassageBags.of(texts, self.subwords).only(self.buckets)
        probabilities = softmax(bags.means(self.vectors @ self.layer) + self.bias)[:, 1]
        return {"toxicity": np.maximum.reduceat(probabilities, bags.offsets[:-1])}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    config: SubwordConfig = SubwordConfig(),
) -> ToxicityModel:
    """Train a classifier for label 1 on a bounded sample of untruncated texts. Null labels are ignored.

    If either class has no examples, training is skipped and every text gets the smoothed prior of label 1.
    """
    sample = sample_labelled_documents(docs, labels, label_column, limits)
    log_priors = np.log([sample.population.get(label, 0) + 1 for label in (0, 1)])
    table = sample.rows.toArrow().sort_by("draw")
    buckets, vectors, layer, bias = _train(
        table["text"].combine_chunks(), table["label"].to_numpy(), config
    )
    return ToxicityModel(config, buckets, vectors, layer, bias + log_priors)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the maximum toxicity probability over each text's passages.

    Null and empty texts produce an empty bag and are scored from the bias alone. Texts are never truncated. Rows are
    scored independently, so ids, ties and duplicate rows have no effect. Column name collisions and empty tables
    follow the conventions in `tillhouse.llm`.
    """
    return with_text_results(docs, model.predict, "toxicity double")


@dataclass(frozen=True)
class _PassageBags:
    """N-gram bags for passages of two adjacent `halves` each. The passages of text `i` start at `offsets[i]`."""

    counts: NgramCounts
    halves: SparseRows
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, config: SubwordConfig) -> Self:
        words = TokenizedTexts.of(texts).folded()
        passage_counts = np.maximum((2 * words.counts - 1) // config.passage_words, 1)
        counts = NgramCounts.of_words(
            words.divided(passage_counts + 1), config.sizes, config.hash_bits
        )
        half_offsets = lengths_to_offsets(passage_counts + 1)
        halves_per_passage = np.full(passage_counts.sum(), 2)
        halves = SparseRows(
            lengths_to_offsets(halves_per_passage),
            concat_ranges(
                concat_ranges(half_offsets[:-1], passage_counts), halves_per_passage
            ),
            half_offsets[-1],
        )
        sizes = np.maximum(halves.times(counts.totals()) + config.padding, 1)
        clipped_counts = replace(
            counts.words_of_texts,
            values=np.minimum(counts.words_of_texts.values, config.repeats),
        )
        return cls(
            replace(counts, words_of_texts=clipped_counts),
            halves,
            sizes,
            lengths_to_offsets(passage_counts),
        )

    def only(self, buckets: np.ndarray) -> Self:
        return replace(self, counts=self.counts.only(buckets))

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool the bucket rows of each passage. The layer is linear, so it can be applied before pooling."""
        sums = [
            self.halves.times(self.counts.times(column))
            for column in bucket_values.T.copy()
        ]
        return np.column_stack(sums) / self.sizes[:, None]

    def text_means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the passage `means` for each text."""
        return (
            np.add.reduceat(self.means(bucket_values), self.offsets[:-1])
            / np.diff(self.offsets)[:, None]
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate one value per text to its passages and their buckets (the transpose of `text_means`)."""
        passage_counts = np.diff(self.offsets)
        return self.counts.column_sums(
            self.halves.column_sums(
                np.repeat(text_values / passage_counts, passage_counts) / self.sizes
            )
        )


def _train(
    texts: pa.Array, labels: np.ndarray, config: SubwordConfig
) -> tuple[np.ndarray, ...]:
    """Minimize class-balanced cross-entropy with proximal gradient descent."""
    layer = np.random.default_rng(0).normal(size=(config.dimensions, 2)) / np.sqrt(
        2 * config.dimensions
    )
    bias = np.zeros(2)
    if len(set(labels)) < 2:
        return np.zeros(0, int), np.zeros((0, config.dimensions)), layer, bias
    sample_weights = 0.5 / np.bincount(labels)[labels]
    buckets, frequencies = _select_discriminative_buckets(
        texts, labels, sample_weights, config
    )
    batches = [
        (batch_slice, bags.only(buckets))
        for batch_slice, bags in _iter_bag_batches(texts, config)
    ]
    scale = 1 / np.sqrt(frequencies + _MIN_FREQUENCY)[:, None]
    vectors = updates = np.zeros((len(buckets), config.dimensions))
    for _ in range(config.steps):
        logits = (
            np.concatenate([bags.text_means(vectors @ layer) for _, bags in batches])
            + bias
        )
        errors = sample_weights * (softmax(logits)[:, 1] - labels)
        # Centre on the mean bag so that the embeddings do not have to compensate for error in the bias.
        gradients = np.outer(
            sum(bags.spread(errors[batch_slice]) for batch_slice, bags in batches)
            - errors.sum() * frequencies,
            [-1, 1],
        )
        proposed_vectors = (
            vectors
            + _MOMENTUM * updates
            - _VECTOR_RATE * scale**2 * (gradients @ layer.T)
        )
        shrinkage = (
            _VECTOR_RATE
            * config.sparsity
            * scale
            / (1 + _row_norms(vectors) / _TRUSTED_LENGTH)
        )
        updates = (
            proposed_vectors
            * np.maximum(1 - shrinkage / (_row_norms(proposed_vectors) + 1e-12), 0)
            - vectors
        )
        layer = layer - _LAYER_RATE * vectors.T @ gradients
        bias = (
            bias
            - _BIAS_RATE * errors.sum() * np.array([-1, 1])
            - frequencies @ updates @ layer
        )
        vectors = vectors + updates
    is_nonzero = vectors.any(axis=1)
    return buckets[is_nonzero], vectors[is_nonzero], layer, bias


def _iter_bag_batches(
    texts: pa.Array, config: SubwordConfig
) -> Iterator[tuple[slice, _PassageBags]]:
    return (
        (batch_slice, _PassageBags.of(texts[batch_slice], config))
        for batch_slice in iter_sub_batch_slices(texts)
    )


def _select_discriminative_buckets(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: SubwordConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose frequencies differ most between classes, and their frequencies in the mean bag."""
    frequencies = differences = 0
    for batch_slice, bags in _iter_bag_batches(texts, config):
        frequencies += bags.spread(sample_weights[batch_slice])
        differences += bags.spread(
            sample_weights[batch_slice] * (2 * labels[batch_slice] - 1)
        )
    buckets = np.argsort(
        -abs(differences) / np.sqrt(frequencies + _MIN_FREQUENCY), kind="stable"
    )[: config.learned_buckets]
    return buckets, frequencies[buckets]


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1, keepdims=True)
