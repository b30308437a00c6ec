import random
import re

import pytest

from tests.llm.support import collect_by_id, make_corpus, apply_random_edits
from tests.support import get_executed_plan
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import dedupe_lines

# Covers UTF-8 character widths from one to four bytes.
ALPHABET = "ab é€🛒"


def within(first: str, second: str, edits: int) -> bool:
    if first == second or edits == 0 or abs(len(first) - len(second)) > edits:
        return first == second
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )
    return any(
        within(
            first[prefix_len + skip_first :],
            second[prefix_len + skip_second :],
            edits - 1,
        )
        for skip_first, skip_second in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_length: int
) -> list[tuple]:
    seen, results = [], []
    for text in texts:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            edit_limits = (
                max_edits if min(len(line), len(seen_line)) >= min_length else 0
                for seen_line in seen
            )
            if line.strip(" \t\r") and any(
                map(within, seen, [line] * len(seen), edit_limits)
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen += [line] if line.strip(" \t\r") else []
        results.append(("\n".join(retained_lines), removed_indices))
    return results


@pytest.mark.parametrize(
    ("max_edits", "min_length", "longest"),
    [(1, 20, 300), (1, 1, 30), (0, 20, 30), (2, 6, 14)],
)
def test_matches_brute_force_pairwise_comparison(spark, max_edits, min_length, longest):
    rng = random.Random(longest)
    lines = ["", " \t"] * 3
    for _ in range(150):
        line = rng.choices(ALPHABET, k=rng.randint(1, longest))
        lines += [
            "".join(apply_random_edits(rng, line, ALPHABET, rng.randrange(4)))
            for _ in range(5)
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    actual = collect_by_id(
        dedupe_lines(make_corpus(spark, texts), max_edits, min_length),
        "text",
        "removed_lines",
    )
    assert actual == brute_force_line_dedup(texts, max_edits, min_length)


def test_long_lines_match_at_edit_distance_one_but_not_two(spark):
    line = "".join(random.Random(1).choices(ALPHABET, k=200_000))
    one_edit_lines = [
        line[:pos] + "X" + line[pos + skip :]
        for pos, skip in ((0, 1), (100_000, 0), (199_999, 1))
    ]
    two_edit_line = f"Y{line[1:-1]}Y"
    char_runs = "=" * 50_000 + "\n" + "=" * 50_001
    actual = collect_by_id(
        dedupe_lines(
            make_corpus(spark, [line, *one_edit_lines, two_edit_line, char_runs])
        ),
        "removed_lines",
    )
    assert actual == [[], [0], [0], [0], [], [1]]


def test_removes_near_duplicates_of_already_removed_lines(spark):
    texts = [
        "Printed on page 11 of the report",
        "Printed on page 12 of the report\nPrinted on page 22 of the report",
    ]
    assert collect_by_id(dedupe_lines(make_corpus(spark, texts)), "text") == [
        texts[0],
        "",
    ]


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []
    original_materialize = line_dedup.materialize
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    docs = make_corpus(
        spark, ["a line that is long enough 1", "a line that is long enough 2"]
    )
    plans.append(get_executed_plan(dedupe_lines(docs)))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
