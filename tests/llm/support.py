"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame

from tillhouse.sources.literals import create_literal_df

SYLLABLES = {
    "en": "th the ing er an on re st ly ed".split(),
    "de": "sch ung ein ich über ge keit ach ö zu".split(),
    "es": "ción que do ñ ar ía os mente ll ue".split(),
}


def make_corpus(spark, texts) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return create_literal_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in `doc_id` order, as tuples or, for a single column, as plain values."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in sorted_rows]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words from the language's syllables."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def generate_low_quality_text(rng: random.Random, variant: int) -> str:
    """Generate prose with one of four quality defects, selected by `variant`."""
    words = generate_prose(rng, rng.randint(40, 120)).split()
    return [
        " | ".join(words),
        " ".join(word + rng.choice("#$%&*") * 3 for word in words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 30),
    ][variant % 4]


def apply_random_edits(
    rng: random.Random, items: list, alphabet, num_edits: int
) -> list:
    """Return a copy of `items` with up to `num_edits` random insertions, substitutions or deletions."""
    items = list(items)
    for _ in range(num_edits):
        pos = rng.randint(0, len(items))
        items[pos : pos + rng.randrange(2)] = rng.choices(alphabet, k=rng.randrange(2))
    return items
