import random
import re
from itertools import combinations

import pytest

from tests.llm.support import collect_by_id, make_corpus, generate_prose
from tillhouse.llm.decontamination import (
    SeedBloomFilter,
    find_contamination,
    seed_masks,
)
from tillhouse.sources.literals import create_literal_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def get_token_windows(text: str, window: int) -> list[list[str]]:
    tokens = re.sub(r"[^\w\s]", "", text.lower()).split()
    return [tokens[start : start + window] for start in range(len(tokens) - window + 1)]


@pytest.mark.parametrize(("window", "substitutions"), [(13, 2), (8, 0), (10, 3)])
def test_every_substitution_set_has_a_disjoint_seed_mask(window, substitutions):
    masks = seed_masks(window, substitutions)
    for substituted_positions in combinations(range(window), substitutions):
        assert any(set(substituted_positions).isdisjoint(mask) for mask in masks)


@pytest.mark.parametrize(
    "filter_words",
    [SeedBloomFilter.MAX_WORDS, 1],
    ids=["roomy filter", "saturated filter"],
)
def test_matches_brute_force_window_comparison(spark, monkeypatch, filter_words):
    monkeypatch.setattr(SeedBloomFilter, "MAX_WORDS", filter_words)
    rng = random.Random(7)
    benchmark_items = [generate_prose(rng, size) for size in (5, 13, 20, 30, 40)]
    texts = [generate_prose(rng, 50) for _ in range(5)]
    for substitution_rate in (0, 0.1, 0.2, 0.3, 0.5) * 8:
        words = [
            "other" if rng.random() < substitution_rate else word
            for word in rng.choice(benchmark_items).split()
        ]
        texts.append(
            f"{generate_prose(rng, rng.randrange(9))} {', '.join(words).upper()}\n{generate_prose(rng, 5)}"
        )
    result_df = find_contamination(
        make_corpus(spark, texts),
        create_literal_df(spark, enumerate(benchmark_items), BENCHMARK_SCHEMA),
    )
    actual = collect_by_id(
        result_df, "contaminated", "n_overlap_tokens", "overlaps", "item_ids"
    )
    for text, (contaminated, n_tokens, overlaps, item_ids) in zip(
        texts, actual, strict=True
    ):
        matches = [
            (start, item_id)
            for item_id, item in enumerate(benchmark_items)
            for item_window in get_token_windows(item, 13)
            for start, doc_window in enumerate(get_token_windows(text, 13))
            if sum(
                doc_token != item_token
                for doc_token, item_token in zip(doc_window, item_window)
            )
            <= 2
        ]
        expected_positions = {
            start + offset for start, _ in matches for offset in range(13)
        }
        assert {
            pos for start, end in overlaps for pos in range(start, end)
        } == expected_positions
        assert (contaminated, n_tokens, item_ids) == (
            bool(matches),
            len(expected_positions),
            sorted({item_id for _, item_id in matches}),
        )
    assert 10 < sum(row[0] for row in actual) < 35


def test_short_items_require_exact_match_and_items_below_min_length_are_ignored(spark):
    benchmark_df = create_literal_df(
        spark, [(1, "a b c d e f g h i"), (2, "x y z")], BENCHMARK_SCHEMA
    )
    texts = [
        "x y z: A b c d e f g h i!",
        "a b c d e f g h",
        "a b c d 0 f g h i",
        "x y z",
    ]
    assert collect_by_id(
        find_contamination(make_corpus(spark, texts), benchmark_df), "overlaps"
    ) == [[(3, 12)], [], [], []]


def test_handles_benchmark_with_nulls_duplicates_or_no_rows(spark):
    passage = generate_prose(random.Random(8), 15)
    docs = make_corpus(spark, [passage, "clean"])
    benchmark_df = create_literal_df(
        spark, [(None, passage), (None, passage), (1, None)], BENCHMARK_SCHEMA
    )
    assert collect_by_id(
        find_contamination(docs, benchmark_df), "contaminated", "item_ids"
    ) == [(True, []), (False, [])]
    assert collect_by_id(
        find_contamination(docs, benchmark_df.limit(0)), "contaminated"
    ) == [False, False]
