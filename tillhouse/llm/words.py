"""Vectorized tokenization of text batches. Words are dictionary-encoded, so string operations run once per distinct word."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    SparseRows,
    to_list_array,
    hash_to_bucket,
    code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# Word delimiters: space and the ASCII characters from tab through carriage return.
WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text `i` are `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on `WHITESPACE` without normalizing the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(tokens.value_lengths()),
        )._without_empty()

    def folded(self) -> Self:
        """Lowercase words and keep only letters, marks and digits, dropping words that become empty."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        return self.respelled(normalized)._without_empty()

    def respelled(self, replacements: pa.Array) -> Self:
        """Replace each vocabulary entry with the value at the same index in `replacements`."""
        encoded = replacements.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy().take(self.ids), self.offsets
        )

    def divided(self, chunk_counts: np.ndarray) -> Self:
        """Split text `i` into `chunk_counts[i]` texts with approximately equal word counts."""
        text_indices = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        starts = (
            self.offsets[text_indices]
            + self.counts[text_indices] * chunk_indices // chunk_counts[text_indices]
        )
        return TokenizedTexts(
            self.vocabulary, self.ids, np.append(starts, self.offsets[-1])
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64
        ).take(self.ids)

    def totals(self, vocabulary_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return segment_sums(np.asarray(vocabulary_values).take(self.ids), self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of `width` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word index within that text."""
        text_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return text_indices, positions - self.offsets[text_indices]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of words as a space-separated string."""
        tokens = self.vocabulary.cast(pa.string()).take(
            self.ids[concat_ranges(starts, lengths)]
        )
        return pc.binary_join(to_list_array(tokens, lengths_to_offsets(lengths)), " ")

    def bags(self) -> SparseRows:
        """Return bag-of-words counts with one row per text and one column per distinct word."""
        packed_indices, counts = np.unique(
            offsets_to_segment_ids(self.offsets) << 32 | self.ids, return_counts=True
        )
        offsets = np.searchsorted(packed_indices >> 32, np.arange(len(self.offsets)))
        return SparseRows(
            offsets,
            packed_indices.astype(np.int32),
            len(self.vocabulary),
            counts.astype(np.int32),
        )

    def _without_empty(self) -> Self:
        is_nonempty = self.ids != self.vocabulary.index("").as_py()
        return TokenizedTexts(
            self.vocabulary,
            self.ids[is_nonempty],
            lengths_to_offsets(segment_sums(is_nonempty, self.offsets)),
        )


@dataclass(frozen=True)
class NgramCounts:
    """Hashed character n-gram counts per text, represented as the product of two sparse matrices.

    N-grams are extracted from normalized words padded with a space on each side, so that prefixes and suffixes
    produce distinct n-grams.
    """

    words_of_texts: SparseRows
    ngrams_of_words: SparseRows

    @classmethod
    def of(cls, texts: pa.Array, sizes: Sequence[int], hash_bits: int) -> Self:
        return cls.of_words(TokenizedTexts.of(texts).folded(), sizes, hash_bits)

    @classmethod
    def of_words(
        cls, words: TokenizedTexts, sizes: Sequence[int], hash_bits: int
    ) -> Self:
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
        offsets = lengths_to_offsets(lengths)
        codes = code_points(f" {'  '.join(vocabulary)} ")[: offsets[-1]]
        hashes = np.zeros(len(codes), np.uint64)
        buckets = np.empty((len(codes), len(sizes)), np.int32)
        for size in range(1, max(sizes) + 1):
            shifted_codes = codes[size - 1 :]
            hashes[: len(shifted_codes)] += shifted_codes
            hashes *= GOLDEN_GAMMA
            if size in sizes:
                buckets[:, sizes.index(size)] = hash_to_bucket(hashes, hash_bits)
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(codes))
        ngrams_per_word = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
        valid_buckets = buckets.compress(
            np.column_stack([remaining_chars >= size for size in sizes]).ravel()
        )
        return cls(
            words.bags(),
            SparseRows(
                lengths_to_offsets(ngrams_per_word), valid_buckets, 1 << hash_bits
            ),
        )

    def totals(self) -> np.ndarray:
        """Return the number of n-grams in each text."""
        return self.words_of_texts.times(np.diff(self.ngrams_of_words.offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of n-gram weights for each text."""
        return self.words_of_texts.times(
            self.ngrams_of_words.times(weights).astype(np.float64)
        )

    def column_sums(self, text_weights: np.ndarray) -> np.ndarray:
        """Return each bucket's count across all texts, weighted by `text_weights`."""
        return self.ngrams_of_words.column_sums(
            self.words_of_texts.column_sums(text_weights)
        )

    def only(self, buckets: np.ndarray) -> Self:
        return NgramCounts(self.words_of_texts, self.ngrams_of_words.only(buckets))
