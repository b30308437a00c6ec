import random

import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_prose,
    words_of,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import (
    ReferenceIndex,
    dedupe_substrings,
    find_long_matches,
)


def brute_force_substring_dedup(texts: list[str], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def make_overlapping_texts(alphabet: list[str]) -> list[str]:
    """Generate texts from edited slices of a few shared passages, plus texts repeating one and three words."""
    rng = random.Random(len(alphabet))
    passages = [rng.choices(alphabet, k=90) for _ in range(4)]
    texts = [["x"] * 300, ["x", "y", "z"] * 70, []]
    for _ in range(80):
        slices = (
            rng.choice(passages)[rng.randrange(40) : rng.randrange(40, 90)]
            for _ in range(3)
        )
        texts.append(
            apply_random_edits(rng, sum(slices, []), alphabet, rng.randrange(9))
        )
    return [
        "".join(word + rng.choice([" ", "\n", " \t", "\r\n"]) for word in words)
        for words in texts
    ]


@pytest.mark.parametrize(
    ("alphabet", "window", "anchor_words", "max_references"),
    [
        (list("abcdeAé") + ["a\u00a0b"], 20, 8, 256),
        (list("abc"), 20, 8, 3),
        (list("ab"), 12, 2, 10_000),
    ],
    ids=["usual", "crowded anchors", "few anchors"],
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, alphabet, window, anchor_words, max_references
):
    texts = make_overlapping_texts(alphabet)
    deduped_df = dedupe_substrings(
        make_corpus(spark, texts), window, anchor_words, max_references
    )
    actual = collect_by_id(deduped_df, "text", "n_words", "n_removed", "removed_spans")
    expected = brute_force_substring_dedup(texts, window)
    for source, removed, (text, n_words, n_removed, spans) in zip(
        texts, expected, actual, strict=True
    ):
        assert {
            position for start, end in spans for position in range(start, end)
        } == removed
        assert (n_words, n_removed) == (len(words_of(source)), len(removed))
        assert words_of(text) == [
            word
            for position, word in enumerate(words_of(source))
            if position not in removed
        ]
        assert removed or text == source


def test_every_factor_references_an_earlier_occurrence(spark):
    texts = make_overlapping_texts(list("abcdef"))
    words = list(map(words_of, texts))
    factors = find_long_matches(make_corpus(spark, texts)).collect()
    assert factors
    for doc_id, _, start, length, source_id, source_start in factors:
        assert length >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )


def test_finds_match_spanning_greedy_factor_boundary():
    index = ReferenceIndex(window=3)
    index.add(tuple("abcd"), doc=1, start=10)
    index.add(tuple("abc"), doc=2, start=0)
    index.add(tuple("cde"), doc=3, start=0)
    assert list(index.factors(tuple("xabcdey"))) == [(1, 4, 1, 10), (3, 3, 3, 0)]


def test_preserves_formatting_around_removed_span(spark):
    passage = generate_prose(random.Random(1), 60)
    texts = [passage, f" Title\n\n{passage}\nEnd\t"]
    assert collect_by_id(dedupe_substrings(make_corpus(spark, texts)), "text") == [
        passage,
        " Title\n\nEnd\t",
    ]


def test_window_shared_by_near_duplicates_is_emitted_once_per_shard(spark, monkeypatch):
    passage = [f"w{position}" for position in range(40)]
    texts = [
        " ".join([*passage[: i % 40], f"own{i}", *passage[i % 40 + 1 :]])
        for i in range(400)
    ]
    captured_dfs = []
    original_followers = substring_dedup.followers
    monkeypatch.setattr(
        substring_dedup,
        "followers",
        lambda df, keys: captured_dfs.append(df) or original_followers(df, keys),
    )
    actual = collect_by_id(
        dedupe_substrings(make_corpus(spark, texts), max_references=50), "n_removed"
    )
    assert actual == list(map(len, brute_force_substring_dedup(texts, 20)))
    assert (
        max(count for _, count in captured_dfs[0].groupBy("words").count().collect())
        <= len(texts) / 50
    )
