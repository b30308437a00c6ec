"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import documents
from tillhouse.llm.documents import Columns
from tillhouse.llm.words import NgramCounts

UNDETERMINED = "und"
# Size limit for the matrix that is collected and broadcast: 32 MB, or 256 languages at the default bucket count.
MAX_MODEL_CELLS = 2**23
# More languages get fewer buckets each, down to this many bits. That allows 32,768 languages, more than are spoken.
_MIN_HASH_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model. `log_probabilities` has one row per language (sorted) and one column per n-gram bucket."""

    languages: list[str]
    sizes: tuple[int, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        counts = NgramCounts.of(
            texts, self.sizes, self.log_probabilities.shape[1].bit_length() - 1
        )
        # Score one language at a time to avoid allocating a texts-by-languages matrix.
        best_indices, (max_log_joint, log_evidence) = np.zeros(
            len(texts), int
        ), np.full((2, len(texts)), -np.inf)
        for lang_index, (log_prior, log_probs) in enumerate(
            zip(self.log_priors, self.log_probabilities)
        ):
            log_joint = log_prior + counts.times(log_probs)
            best_indices[log_joint > max_log_joint] = lang_index
            max_log_joint = np.maximum(max_log_joint, log_joint)
            log_evidence = np.logaddexp(log_evidence, log_joint)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return {
            "lang_pred": pc.if_else(
                has_letter, pa.array(self.languages).take(best_indices), UNDETERMINED
            ),
            "lang_score": pc.if_else(
                has_letter, np.exp(max_log_joint - log_evidence), 0.0
            ),
        }


def fit_language_model(
    docs: DataFrame,
    sizes: tuple[int, ...] = (1, 2, 3, 4),
    hash_bits: int = 15,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on the full text of every row with a non-null `lang`. Rows are not deduplicated.

    `hash_bits` is reduced as needed to keep the model within `MAX_MODEL_CELLS` for the number of languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), documents.text().alias("text")
    ).filter("lang IS NOT NULL")
    max_languages = MAX_MODEL_CELLS >> _MIN_HASH_BITS
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values, so it cannot be a column of languages"
        )
    hash_bits = min(
        hash_bits, (MAX_MODEL_CELLS // max(len(doc_counts), 1)).bit_length() - 1
    )
    languages = list(doc_counts)
    priors = np.array(list(doc_counts.values()))
    count_ngrams = partial(
        _count_ngrams, languages=languages, sizes=sizes, hash_bits=hash_bits
    )
    counts_by_cell = documents.map_batches(
        labelled, count_ngrams, "cell int, count long"
    ).groupBy("cell")
    totals = counts_by_cell.agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), 1 << hash_bits), smoothing, np.float64)
    counts.flat[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, sizes, np.log(priors / priors.sum()), log_probabilities
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as `lang_pred` and its posterior probability as `lang_score`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages. Texts are
    never truncated. Ties are broken by language name. Rows are scored independently, so ids and duplicate rows have
    no effect; column name collisions and empty tables follow the rules of `tillhouse.llm`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, lang_score double"
    return documents.with_text_results(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    languages: list[str],
    sizes: tuple[int, ...],
    hash_bits: int,
) -> Iterator[Columns]:
    """Pre-aggregate a partition's n-gram counts, so even the most common language shuffles only one row per bucket."""
    counts = np.zeros((len(languages), 1 << hash_bits))
    for batch in documents.iter_text_sub_batches(batches):
        lang_indices = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for lang_index in np.unique(lang_indices):
            lang_texts = batch["text"].filter(lang_indices == lang_index)
            counts[lang_index] += NgramCounts.of(
                lang_texts, sizes, hash_bits
            ).column_sums(np.ones(len(lang_texts)))
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "count": counts.flat[cells].astype(np.int64)}
