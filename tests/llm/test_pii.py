"""All addresses and numbers in these tests are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, make_corpus
from tillhouse.llm import pii
from tillhouse.llm.transducers import DEOBFUSCATION_CASCADE, RewrittenText

FRAGMENTS = [*"a@.+- ()09é", "1.2", ".256", "x@y.z", "4111 1111", "11111111"]
OBFUSCATIONS = [
    " at ",
    " dot ",
    "one ",
    "\u200b",
    "ﬁ",
    "０",
    "&#64;",
    "&#1;",
    "%40",
    " arroba ",
    " punto ",
    "un ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=25).map("".join)


def find_unobfuscated_spans(text: str) -> set[tuple]:
    def extract_digits(candidate: str) -> str:
        return re.sub("[^0-9]", "", candidate)

    def passes_luhn(candidate: str) -> bool:
        weighted = "".join(
            str(int(digit) * (1 + i % 2))
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        return sum(map(int, weighted)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return {
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    }


@given(TEXTS)
@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
def test_unobfuscated_spans_match_reference_regexes(text):
    assert {
        span[:3] for span in pii.find_pii_spans(text) if not span.disguised
    } == find_unobfuscated_spans(text)


@given(TEXTS)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_rewritten_characters_map_to_ordered_source_spans(text):
    normalized = RewrittenText(text, DEOBFUSCATION_CASCADE)
    spans = [
        normalized.source_span(offset, offset + 1)
        for offset in range(len(normalized.text))
    ]
    assert spans == sorted(spans) and all(
        0 <= start < end <= len(text) for start, end in spans
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann [at] example (dot) org"),
        ("email", "ann dot lee AT example DOT com"),
        ("email", "ann_at_example_dot_org"),
        ("email", "ann.lee at mail.example.org"),
        ("email", "ann @ example.org"),
        ("email", "аnn＠exаmple．com"),
        ("email", "ann\u200b@\u200bexample.org"),
        ("email", "one@example (dot) org"),
        ("email", "&#97;nn&#x40;example&period;or&#103;"),
        ("email", "ann%40example.org"),
        ("email", "ana punto ruiz arroba example punto org"),
        ("email", "anne AROBASE mail point example point org"),
        ("email", "anna at example Punkt org"),
        ("email", "ana [arroba] example (punto) org"),
        ("ip", "uno nueve dos punto cero punto dos punto uno"),
        ("card", "vier eins eins eins 1111 1111 1111"),
        ("phone", "plus un quatre un cinq cinq cinq cinq zéro un deux trois"),
        ("phone", "+1 415 FÜNF fünf fünf oh one two three"),
        ("ip", "10[.]0[.]0[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "4111 one one one one 1111 1111"),
        ("card", "４１１１ ١١١١ 𝟏𝟏𝟏𝟏 1111"),
        ("phone", "plus one four one five, five five five-zero one two three"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, disguise):
    text = f"🛒 ﬁve\u00ad, two three: {disguise}; done"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in pii.find_pii_spans(text)
    ] == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org today",
        "We met at noon. Then one or two left",
        "a dot on the map at home",
        "1.2.3.400",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert pii.find_pii_spans(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "Stop at some point soon",
        "+1 415 555 0123 un soir",
        "the point ann@example.org point taken",
        "up 100%40 &#x;",
    ],
)
def test_ambiguous_digit_and_symbol_words_add_no_spans(text):
    assert {span[:3] for span in pii.find_pii_spans(text)} == find_unobfuscated_spans(
        text
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a.", "one ", "+1", "a at ", "ж", "un ", "a punto ", "&#"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert [
        span.kind for span in pii.find_pii_spans(unit * 100_000 + "; x@example.org")
    ] == ["email"]
    assert time.process_time() - start_time < 20


def test_redacts_plain_obfuscated_and_overlapping_spans(spark):
    texts = ["Mail ann at example dot org or 192.0.2.1", "a\u200bnn@example.org!", None]
    assert collect_by_id(pii.redact_pii(make_corpus(spark, texts)), "text") == [
        "Mail <EMAIL> or <IP>",
        "<EMAIL>!",
        "",
    ]
