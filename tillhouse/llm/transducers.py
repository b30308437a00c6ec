"""Text transducers with source offset tracking, and rules for reversing common obfuscations."""

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import regex

# Maps Cyrillic, Greek and other homoglyphs to the ASCII characters they resemble.
_HOMOGLYPH_MAP = {
    **dict(zip("АВЕКМНОРСТХаеорсухѕіјһԁԛԝЅІЈ", "ABEKMHOPCTXaeopcyxsijhdqwSIJ")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu")),
    **dict(zip("ıɡ‐‑‒–−。｡", "ig-----..")),
}
# The names of the digits from 0 to 9, by language.
_DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
}
# The words for "@" and "." in German, Spanish and French.
_AT_AND_DOT = (("at", "punkt"), ("arroba", "punto"), ("arobase", "point"))
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES.values()
    for digit, name in enumerate(names)
} | {"oh": "0"}
_WORD_TO_SYMBOL = {
    name: symbol for names in _AT_AND_DOT for name, symbol in zip(names, "@.")
}
_WORD_TO_CHAR = (
    _WORD_TO_DIGIT | _WORD_TO_SYMBOL | {"dot": ".", "dash": "-", "plus": "+"}
)


class Edit(NamedTuple):
    """Maps the output span `[start, end)` to the input span `[source_start, source_end)`."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with `rewrite(match)`, leaving the rest of the text unchanged."""

    pattern: regex.Pattern
    rewrite: Callable[[regex.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits, excluding one-to-one character substitutions."""
        edits: list[Edit] = []

        def rewrite_and_record(match: regex.Match) -> str:
            replacement = self.rewrite(match)
            if not len(replacement) == len(match[0]) == 1:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


class RewrittenText:
    """The output `text` of a transducer cascade, with an offset mapping back to the source."""

    def __init__(self, source: str, cascade: Iterable[Transducer]):
        self.text = source
        self._stages: list[list[Edit]] = []
        for transducer in cascade:
            self.text, edits = transducer.apply(self.text)
            self._stages.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span covering all characters that produced `text[start:end]`."""
        for edits in reversed(self._stages):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at `position`."""
    if index := bisect_right(edits, position, key=attrgetter("start")):
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


@cache
def _fold_to_ascii(char: str) -> str:
    """Map a character to ASCII, dropping invisible characters and preserving those with no equivalent."""
    category = unicodedata.category(char)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(char))
    normalized = unicodedata.normalize("NFKC", char)
    return normalized if normalized.isascii() else _HOMOGLYPH_MAP.get(char, char)


def _decode_spelled_char(match: regex.Match) -> str:
    """Return the digit or symbol spelled out in the `name` capture group."""
    return _WORD_TO_CHAR.get(match["name"].lower(), match["name"])


def _decode_spelled_address(match: regex.Match) -> str:
    """Decode an email address fragment that alternates between spelled-out symbols and labels."""
    words = match[0].split()
    return "".join(
        _WORD_TO_CHAR.get(symbol_name.lower(), symbol_name) + label
        for symbol_name, label in zip(words[::2], words[1::2])
    )


def _make_spelling_transducer(pattern: str) -> Transducer:
    return Transducer(regex.compile(pattern, regex.IGNORECASE), _decode_spelled_char)


_DIGIT = rf"\b(?:{'|'.join(_WORD_TO_DIGIT)})\b"
_ENGLISH_DIGIT = rf"\b(?:{'|'.join(_DIGIT_NAMES['en'])})"
_BETWEEN_DIGITS = "(?:, ?|[ -]| (?:dot|point|punkt|punto|dash) )"
_DOMAIN_LABEL = "[a-z0-9-]++"
_SPELLED_ADDRESS = "|".join(
    rf" {at} {_DOMAIN_LABEL}(?: {dot} {_DOMAIN_LABEL})++" for at, dot in _AT_AND_DOT
)
_DOT_IN_LOCAL_PART = "|".join(
    rf" {dot} {_DOMAIN_LABEL}(?= {at} {_DOMAIN_LABEL} {dot} )"
    for at, dot in _AT_AND_DOT
)

# Decode HTML entities and percent-encoding, as in "ann&#64;example&#46;org" and "ann%40example.org".
ESCAPES = Transducer(
    regex.compile(
        r"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|commat|period|plus);|%(?:40|2[BbEe])"
    ),
    lambda match: html.unescape(unquote(match[0])),
)
# Skip accented Latin letters: they are not homoglyphs and are too common to justify a lookup.
HOMOGLYPHS = Transducer(
    regex.compile(r"[^\x00-\x7f\xc0-\xff]"), lambda match: _fold_to_ascii(match[0])
)
# "four one one" becomes "411". Ambiguous words such as "un", "null" and "oh" only match next to another digit name.
SPELLED_DIGITS = _make_spelling_transducer(
    rf"(?P<name>{_DIGIT})(?:(?<={_ENGLISH_DIGIT}|{_DIGIT}{_BETWEEN_DIGITS}{_DIGIT})|(?={_BETWEEN_DIGITS}{_DIGIT}))"
    rf"(?:(?:, ?|[ -])(?={_DIGIT}))?"
)
# Decode "ana arroba ejemplo punto org". Both symbol names must share a language, so "at some point we" does not match.
SPELLED_ADDRESSES = Transducer(
    regex.compile(f"{_SPELLED_ADDRESS}|{_DOT_IN_LOCAL_PART}", regex.IGNORECASE),
    _decode_spelled_address,
)
# Decode "ann [at] example (dot) org". Bracketed symbols are unambiguous, so no context is needed.
BRACKETED_SYMBOLS = _make_spelling_transducer(
    rf" ?[\[({{<] ?(?P<name>{'|'.join(_WORD_TO_SYMBOL)}|dot|[@.]) ?[\])}}>] ?"
)
# A bare "at" is ambiguous. Match it only before a spelled-out "dot", or between a name like "ann.lee" and a domain.
BARE_AT = _make_spelling_transducer(
    rf"(?P<gap>[ _-])(?P<name>at|@)(?P=gap)(?<=[a-z0-9].(?:at|@).)"
    rf"(?:(?={_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+ dot [a-z0-9]|[a-z0-9]++[_-]dot[_-][a-z0-9])"
    rf"|(?<=@ |[a-z][._][a-z0-9]{{2,64}} at )(?={_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++(?<=\.[a-z]{{2,24}})))"
)
# A bare "dot" joins the surrounding words. Other symbols only match next to digits.
BARE_SYMBOLS = _make_spelling_transducer(
    r"(?P<gap>[ _-])(?P<name>dot)(?P=gap)(?=[a-z0-9])|(?<=[0-9]) (?P<name>point|punkt|punto|dash|\.) (?=[0-9])"
    r"|\b(?P<name>plus) (?=[0-9])"
)

DEOBFUSCATION_CASCADE = (
    ESCAPES,
    HOMOGLYPHS,
    SPELLED_DIGITS,
    SPELLED_ADDRESSES,
    BRACKETED_SYMBOLS,
    BARE_AT,
    BARE_SYMBOLS,
)
