"""Language-independent text statistics (counts and ratios) used by both quality filters."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    intervals_to_mask,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    window_hashes,
)
from tillhouse.llm.words import TokenizedTexts

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# An alphabetic word with no uppercase after the first letter, optionally quoted or followed by one punctuation mark.
_PLAIN_WORD = r"""^["'(\p{Pi}¿¡]?\pL[\p{Ll}\p{Lo}\p{Lm}\pM'’-]*["')\p{Pf}]?[.,;:!?]?["')\p{Pf}]?$"""
_SENTENCE_END = r"""[\pL\pM\pN]["')\p{Pf}]?[.!?。]["')\p{Pf}]?$"""

Statistics = dict[str, np.ndarray]


def text_statistics(texts: pa.Array, words: TokenizedTexts | None = None) -> Statistics:
    """Compute the `COUNT_COLUMNS` and derived ratios for each text. All values are zero for a text with no words.

    `word_chars` counts the code points in words, and `n_symbols` counts those matching `SYMBOL_PATTERN`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    5-grams that occur more than once in the text, including the first occurrence.
    """
    words = words or TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    n_lines = np.array([len(doc_lines) for doc_lines in lines])
    counts = {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        "n_dup_lines": n_lines - [len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.offsets),
    }
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    return counts | {
        "mean_word_length": counts["word_chars"] / n_words,
        "symbol_share": counts["n_symbols"] / n_chars,
        "letter_share": words.totals(
            pc.utf8_length(pc.replace_substring_regex(vocabulary, r"\PL+", ""))
        )
        / n_chars,
        "dup_line_share": counts["n_dup_lines"] / np.maximum(n_lines, 1),
        "repeat_share": counts["n_repeat_words"] / n_words,
        "distinct_share": np.diff(words.bags().offsets) / n_words,
        "capitals_share": words.totals(pc.utf8_is_upper(vocabulary)) / n_words,
        "lettered_share": words.totals(pc.match_substring_regex(vocabulary, r"\pL"))
        / n_words,
        "plain_share": words.totals(pc.match_substring_regex(vocabulary, _PLAIN_WORD))
        / n_words,
        "sentence_end_share": words.totals(
            pc.match_substring_regex(vocabulary, _SENTENCE_END)
        )
        / n_words,
    }


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(
        mix64(offsets_to_segment_ids(words.offsets) << 32 | words.ids), REPEAT_WINDOW
    )[starts]
    repeated_starts = starts[pd.Series(hashes).duplicated(keep=False).to_numpy()]
    return intervals_to_mask(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(words.ids)
    )
