"""Test the accuracy of the trained classifiers on held-out texts. The insults are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    make_corpus,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import language, quality_rules, toxicity, weak_labels
from tillhouse.llm.boosting import BoostingConfig, fit_boosted_trees
from tillhouse.llm.samples import SampleLimits, sample_labelled_documents
from tillhouse.llm.words import NgramCounts
from tillhouse.sources.literals import create_literal_df

TRAIN_SIZE = 300


def make_training_labels(spark, labels: list[int], label_col: str):
    return create_literal_df(
        spark, enumerate(labels[:TRAIN_SIZE]), f"doc_id bigint, {label_col} int"
    )


def make_mixed_quality_dataset() -> tuple[list[str], list[int]]:
    rng = random.Random(9)
    labels = [int(i % 5 > 0) for i in range(400)]
    texts = [
        (
            generate_prose(rng, rng.randint(40, 200))
            if is_good
            else generate_low_quality_text(rng, i)
        )
        for i, is_good in enumerate(labels)
    ]
    return texts, labels


def test_quality_trees_classify_held_out_texts(spark):
    texts, labels = make_mixed_quality_dataset()
    docs = make_corpus(spark, texts)
    model = quality_rules.fit_quality_trees(
        docs, make_training_labels(spark, labels, "quality")
    )
    assert (
        collect_by_id(quality_rules.apply_quality_rules(docs, model), "kept")[
            TRAIN_SIZE:
        ]
        == labels[TRAIN_SIZE:]
    )


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + features[:, 0] - features[:, 1] * features[:, 2]
        > 0.3
    ).astype(int)
    unconstrained = fit_boosted_trees(
        features, labels, np.ones(2000), [0, 0, 0], BoostingConfig()
    )
    constrained = fit_boosted_trees(
        features, labels, np.ones(2000), [1, -1, 0], BoostingConfig()
    )
    assert ((unconstrained.probabilities(features) > 0.5) == labels).mean() > 0.95

    def get_score_deltas(model, feature_index: int) -> np.ndarray:
        sweep = (
            np.where(np.arange(3) == feature_index, value, features[:100])
            for value in np.linspace(0, 1, 50)
        )
        return np.diff([model.probabilities(rows) for rows in sweep], axis=0)

    assert (
        get_score_deltas(unconstrained, 0).min()
        < 0
        <= get_score_deltas(constrained, 0).min()
        < get_score_deltas(constrained, 0).max()
    )
    assert get_score_deltas(constrained, 1).max() <= 0


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6, 0.5])
    y_true = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((40_000, 5)) < 0.7
    )
    model = weak_labels.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)


def test_weakly_supervised_scorer_classifies_held_out_texts(spark):
    texts, labels = make_mixed_quality_dataset()
    model = weak_labels.fit_quality_model(make_corpus(spark, texts[:TRAIN_SIZE]))
    scores = collect_by_id(
        weak_labels.score_quality(make_corpus(spark, texts[TRAIN_SIZE:]), model),
        "quality_score",
    )
    assert [score > 0.5 for score in scores] == labels[TRAIN_SIZE:]


@pytest.fixture(scope="module")
def abuse(spark) -> tuple[DataFrame, list[int], toxicity.ToxicityModel]:
    """Return documents, labels and a toxicity model fit on the training split. Held-out insults are misspelled."""
    rng = random.Random(10)
    labels = [int(i % 6 == 0) for i in range(420)]

    def make_text(doc_id: int) -> str:
        insults = (
            ["numbskull", "blockhead"]
            if doc_id < TRAIN_SIZE
            else ["nummbskull", "Blockheaad!", "numbskul1"]
        )
        words = generate_prose(rng, 80).split() + rng.choices(
            insults, k=4 * labels[doc_id]
        )
        return " ".join(rng.sample(words, len(words)))

    docs = make_corpus(spark, list(map(make_text, range(len(labels)))))
    return (
        docs,
        labels,
        toxicity.fit_toxicity_model(docs, make_training_labels(spark, labels, "toxic")),
    )


def test_toxicity_model_generalizes_to_unseen_misspellings(abuse):
    docs, labels, model = abuse
    assert [
        score >= 0.3
        for score in collect_by_id(toxicity.score_toxicity(docs, model), "toxicity")
    ] == labels


def test_detects_toxic_passage_anywhere_in_long_text(spark, abuse):
    words = generate_prose(random.Random(12), 20_000).split()
    insults = ["numbskull", "blockhead"] * 2
    positions = [0, 126, 254, 9_999, 20_000]
    texts = [
        " ".join(words),
        *(" ".join(words[:pos] + insults + words[pos:]) for pos in positions),
    ]
    clean_score, *toxic_scores = collect_by_id(
        toxicity.score_toxicity(make_corpus(spark, texts), abuse[2]), "toxicity"
    )
    passage_score = abuse[2].predict(pa.array([" ".join(words[:252] + insults)]))[
        "toxicity"
    ][0]
    assert clean_score < 0.3 and min(toxic_scores) > max(
        2 * clean_score, 0.8 * passage_score
    )


def test_word_repetition_does_not_increase_toxicity(abuse):
    short_score, long_score = abuse[2].predict(
        pa.array(["block " * 4, "block " * 5_000])
    )["toxicity"]
    assert long_score <= short_score and long_score < 0.3


def test_single_class_model_predicts_smoothed_prior(spark):
    docs = make_corpus(spark, ["one", "two", None])
    model = toxicity.fit_toxicity_model(
        docs, make_training_labels(spark, [0, 0, None], "toxic")
    )
    assert collect_by_id(
        toxicity.score_toxicity(docs, model), "toxicity"
    ) == pytest.approx([0.25] * 3)


def test_identifies_language_of_held_out_texts(spark):
    rng = random.Random(11)
    langs = rng.choices(list(SYLLABLES), weights=[8, 1, 1], k=200)
    rows = [(generate_prose(rng, 30, lang), lang) for lang in langs]
    train_df = create_literal_df(
        spark, [*rows, ("x", None)], "text string, lang string"
    )
    model = language.fit_language_model(train_df.repartition(4))
    texts = [generate_prose(rng, 6, lang) for lang in langs] + [None, "", "12 ... ٣"]
    predictions = collect_by_id(
        language.identify_language(make_corpus(spark, texts), model),
        "lang_pred",
        "lang_score",
    )
    assert [lang for lang, _ in predictions] == langs + ["und"] * 3
    assert (
        all(0.5 < score <= 1 for _, score in predictions[:-3])
        and predictions[-1][1] == 0
    )
    assert np.array_equal(
        language.fit_language_model(train_df.coalesce(1)).log_probabilities,
        model.log_probabilities,
    )


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    langs = [f"l{i:03d}" for i in range(300)]
    texts = [
        "".join(chr(0x4E00 + 5 * i + offset) for offset in range(5)) for i in range(300)
    ]
    model = language.fit_language_model(
        create_literal_df(spark, zip(texts, langs), "text string, lang string")
    )
    assert model.log_probabilities.size <= language.MAX_MODEL_CELLS
    assert (
        collect_by_id(
            language.identify_language(
                make_corpus(spark, [text[1:] for text in texts]), model
            ),
            "lang_pred",
        )
        == langs
    )


def test_language_tie_splits_probability_and_selects_first():
    model = language.LanguageModel(
        ["a", "b", "c"], (1,), np.log([0.2, 0.4, 0.4]), np.log(np.full((3, 4), 0.25))
    )
    predictions = model.predict(pa.array(["word"]))
    assert predictions["lang_pred"].to_pylist() == ["b"] and predictions[
        "lang_score"
    ].to_pylist() == pytest.approx([0.4])


def test_ngram_counts_match_substring_counts():
    text = "Abab, abab éa b -- 🛒x"
    expected_counts = Counter(
        word[start : start + size]
        for word in (" abab ", " abab ", " éa ", " b ", " x ")
        for size in (1, 3, 4)
        for start in range(len(word) - size + 1)
    )
    counts = NgramCounts.of(pa.array(["", text]), (1, 3, 4), 20)
    assert sorted(filter(None, counts.column_sums(np.ones(2)))) == sorted(
        expected_counts.values()
    )
    assert counts.totals().tolist() == [0, expected_counts.total()]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    labels = [int(i % 10 == 0) for i in range(TRAIN_SIZE)]
    docs = make_corpus(
        spark, [f"{i:03d}" * (20 if label else 1) for i, label in enumerate(labels)]
    )
    labels_df = make_training_labels(spark, labels, "mark")
    limits = SampleLimits(rows=40, text_bytes=600)
    samples = [
        sample_labelled_documents(
            docs.repartition(num_partitions), labels_df, "mark", limits
        )
        for num_partitions in (1, 5)
    ]
    assert collect_sorted_rows(samples[0].rows) == collect_sorted_rows(samples[1].rows)
    assert collect_sorted_rows(samples[0].rows.groupBy("label").count()) == [
        (0, 20),
        (1, 5),
    ]
    assert samples[0].population == {0: 270, 1: 30}
