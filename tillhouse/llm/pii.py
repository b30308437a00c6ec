"""PII detection for email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text and again on the text deobfuscated by the transducers. Spans from the second
pass are mapped back, so all offsets are code point offsets into the original text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillhouse.llm.documents import Columns, with_text_results
from tillhouse.llm.transducers import DEOBFUSCATION_CASCADE, RewrittenText, Transducer

_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# Pattern and validator for each PII kind. A match that fails at the start of a run of letters or digits also fails
# inside the run; (*SKIP) avoids those retries, which would take quadratic time.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9][0-9]*+(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def find_pii(
    docs: DataFrame, cascade: Sequence[Transducer] = DEOBFUSCATION_CASCADE
) -> DataFrame:
    """Add `pii_spans` (kind, start, exclusive end, obfuscation flag), sorted by start and then in `KINDS` order.

    Null and empty texts have no spans, and long texts are never truncated. Spans of different kinds may overlap.
    Rows are processed independently, so ids, ties and duplicate rows have no effect; column name conflicts and empty
    tables follow the conventions in `tillhouse.llm`.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return {
            "pii_spans": [find_pii_spans(text, cascade) for text in texts.to_pylist()]
        }

    return with_text_results(docs, detect_batch, _SPANS_SCHEMA)


def redact_pii(
    docs: DataFrame, cascade: Sequence[Transducer] = DEOBFUSCATION_CASCADE
) -> DataFrame:
    """Like `find_pii`, but also replace each span in `text` with a tag such as `<EMAIL>`. Null texts become empty."""
    return with_text_results(
        docs, partial(_redact, cascade=cascade), f"text string, {_SPANS_SCHEMA}"
    )


def find_pii_spans(
    text: str, cascade: Sequence[Transducer] = DEOBFUSCATION_CASCADE
) -> list[Span]:
    plain_matches = set(_detect(text))
    rewritten = RewrittenText(text, cascade)
    rewritten_matches = () if rewritten.text == text else _detect(rewritten.text)
    matches = plain_matches | {
        (kind, *rewritten.source_span(start, end))
        for kind, start, end in rewritten_matches
    }
    spans = (Span(*span, disguised=span not in plain_matches) for span in matches)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _redact(texts: pa.Array, cascade: Sequence[Transducer]) -> Columns:
    raw_texts = texts.to_pylist()
    spans = [find_pii_spans(text, cascade) for text in raw_texts]
    return {
        "text": list(map(_replace_spans_with_tags, raw_texts, spans)),
        "pii_spans": spans,
    }


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    """Replace each span with its tag. Overlapping spans are merged and use the first span's tag."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
