"""Viterbi decoding over a SentencePiece lattice, vectorized across text segments.

A path splits its text into pieces, and its weight is the sum of its transition weights. For a unigram model, the
transition weight is the piece's score. For a BPE model, it is 0 if merging leaves the piece and its predecessor
unchanged, and negative infinity otherwise. The unique path of weight 0 is then the BPE encoding (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). In both cases, extending a path depends only on its last piece, which
is recorded in its `BoundaryState`.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    hash_to_bucket,
    code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

# SentencePiece's whitespace marker. Pieces and texts in this module use literal spaces instead.
SPACE_SYMBOL = "▁"
# Sentinel for a byte-fallback character or the start of a text. Any piece may follow it.
NO_PIECE = -1
_UNCHOSEN = -2
_CODE_BITS = 21
_PAIR_CACHE_BITS = 21
# A protobuf field that, appended to a model, overrides its `normalizer_spec`: an empty `precompiled_charsmap`, and
# false for `add_dummy_prefix` and `remove_extra_whitespaces`.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class BoundaryState(NamedTuple):
    """The piece covering the last character before a boundary, and how many characters it extends past the boundary."""

    piece: int = NO_PIECE
    overhang: int = 0


class Vocabulary:
    """A model's pieces, stored as a trie in sorted arrays, and the transition weights between them."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )
        ids = list(range(processor.piece_size()))
        self.spellings = [
            piece.replace(SPACE_SYMBOL, " ") for piece in processor.id_to_piece(ids)
        ]
        self.byte_ids = np.array(
            [piece for piece in ids if processor.is_byte(piece)], np.int32
        )
        if len(self.byte_ids) != 256:
            raise ValueError(
                "the model needs byte fallback, or decoding could not restore the text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            self.spellings[piece]: piece
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        self._merges = not _is_unigram(processor)
        if self._merges:
            encodings = processor.encode(list(self.ids), num_threads=1)
            self.ids = {
                text: piece
                for (text, piece), tokens in zip(self.ids.items(), encodings)
                if tokens == [piece]
            }
        self.longest = max(map(len, self.ids))
        # The extra last entries are for NO_PIECE, scored with SentencePiece's unknown-character penalty.
        self.lengths = np.array([*map(len, self.spellings), 1])
        scores = np.array(processor.get_score(ids))
        self._scores = np.append(scores, scores[list(self.ids.values())].min() - 10)
        self._known_pairs = np.full(1 << _PAIR_CACHE_BITS, -1)

        prefixes = sorted(
            {text[:end] for text in self.ids for end in range(len(text) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        branches = sorted(
            (nodes[text[:-1]] << _CODE_BITS | ord(text[-1]), nodes[text])
            for text in prefixes[1:]
        )
        self._branches, self._children = np.array(branches).T.copy()
        self._node_pieces = np.array(
            [self.ids.get(prefix, NO_PIECE) for prefix in prefixes]
        )

    def states_at(self, text: str, boundary: int) -> list[BoundaryState]:
        """Return every state in which a path can cross `boundary`."""
        if boundary == 0:
            return [BoundaryState()]
        states = [
            BoundaryState(self.ids[text[start:end]], end - boundary)
            for start in range(max(boundary - self.longest, 0), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if text[start:end] in self.ids
        ]
        return states if text[boundary - 1] in self.ids else [*states, BoundaryState()]

    def edges(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece matching at `starts`. `codes` must end in a non-character sentinel."""
        matches = []
        nodes = np.zeros(len(starts), np.int64)
        for depth in range(self.longest):
            branches = nodes << _CODE_BITS | codes[starts + depth]
            slots = np.searchsorted(self._branches[:-1], branches)
            exists = self._branches[slots] == branches
            nodes = self._children[slots]
            pieces = np.where(exists, self._node_pieces[nodes], NO_PIECE)
            match_indices = np.flatnonzero((pieces != NO_PIECE) | (depth == 0))
            matches.append((starts[match_indices], pieces[match_indices]))
            starts = starts.compress(exists)
            nodes = nodes.compress(exists)
        return tuple(map(np.concatenate, zip(*matches)))

    def step_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self._merges:
            return self._scores[pieces]
        allowed = (prev_pieces == NO_PIECE) | (pieces == NO_PIECE)
        to_check = np.flatnonzero(~allowed)
        allowed[to_check] = self._stay_apart(
            (prev_pieces * len(self.spellings) + pieces)[to_check]
        )
        return np.where(allowed, 0.0, -np.inf)

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces unchanged.

        A direct-mapped cache stores the latest pair for each slot, with its result in the lowest bit.
        """
        slots = hash_to_bucket(pairs.view(np.uint64) * GOLDEN_GAMMA, _PAIR_CACHE_BITS)
        cached = self._known_pairs[slots]
        if (misses := np.flatnonzero(cached >> 1 != pairs)).size:
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            id_pairs = np.column_stack(
                np.divmod(unique_pairs, len(self.spellings))
            ).tolist()
            encodings = self._processor.encode(
                [self.spellings[a] + self.spellings[b] for a, b in id_pairs],
                num_threads=1,
            )
            cached[misses] = (
                unique_pairs << 1
                | [tokens == pair for tokens, pair in zip(encodings, id_pairs)]
            )[inverse]
            self._known_pairs[slots[misses]] = cached[misses]
        return cached & 1 == 1


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


class Lattice:
    """The Viterbi forward pass over a batch of text segments, processed in lockstep by character position.

    The first `lengths` characters of each text form the segment between two boundaries, and the rest is lookahead
    that its last piece may extend into. Each position stores only the best path ending there: under BPE no other path
    has a finite weight, and a unigram transition does not depend on the previous piece.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        texts: Sequence[str],
        lengths: Sequence[int] | None = None,
        entries: Sequence[BoundaryState] = (BoundaryState(),),
    ):
        self._vocabulary = vocabulary
        self._joined = "\0".join([*texts, ""])
        self._offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        self._ends = (
            self._offsets[1:] - 1 if lengths is None else self._offsets[:-1] + lengths
        )
        codes = code_points(self._joined).astype(np.int64)
        codes[self._offsets[1:] - 1] = (1 << _CODE_BITS) - 1
        entry_pieces, overhangs = np.array(entries).T
        self._entries = self._offsets[:-1] + overhangs
        self._best = np.full(len(codes), -np.inf)
        self._last = np.full(len(codes), NO_PIECE)
        self._best[self._entries], self._last[self._entries] = 0, entry_pieces

        segment_ids = offsets_to_segment_ids(self._offsets)
        starts, pieces = vocabulary.edges(
            codes, np.flatnonzero(np.arange(len(codes)) < self._ends[segment_ids])
        )
        steps = starts - self._offsets[segment_ids[starts]]
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(steps))):
            self._advance(starts[order[lo:hi]], pieces[order[lo:hi]])

    def end_weights(self) -> np.ndarray:
        """Return the best path weight from each segment's entry to exactly its end, as a column vector."""
        return self._best[self._ends, None]

    def weights(self, exits: Sequence[BoundaryState]) -> np.ndarray:
        """Return the best path weight from each segment's entry (row) to each exit state (column)."""
        pieces, overhangs = np.array(exits).T
        ends = self._ends[:, None] + overhangs
        entries = self._entries[:, None]
        starts, pieces = np.broadcast_arrays(
            ends - self._vocabulary.lengths[pieces], pieces
        )
        # If a piece spans a whole segment, the path enters and exits on that same piece.
        weights = np.where(
            (ends == entries) & (pieces == self._last[entries]), 0.0, -np.inf
        )
        in_segment = starts >= entries
        weights[in_segment] = self._offers(starts[in_segment], pieces[in_segment])
        return weights

    def paths(self, exits: Sequence[BoundaryState] | None = None) -> pa.BinaryArray:
        """Backtrack each segment's best path from its exit state (by default its end) and return packed 32-bit ids."""
        if exits is None:
            ends, pieces = self._ends, self._last[self._ends]
        else:
            pieces, overhangs = np.array(exits).T
            ends = self._ends + overhangs
        path_pieces = np.full(len(self._best), _UNCHOSEN, np.int32)
        entries = self._entries
        while (active := np.flatnonzero(ends > entries)).size:
            ends = ends[active] - self._vocabulary.lengths[pieces[active]]
            entries = entries[active]
            path_pieces[ends] = pieces[active]
            pieces = self._last[ends]
        utf8_bytes = np.frombuffer(self._joined.encode(), np.uint8)
        is_lead_byte = utf8_bytes & 0xC0 != 0x80
        path_pieces = path_pieces[np.cumsum(is_lead_byte) - 1]
        emit_mask = (path_pieces == NO_PIECE) | (
            is_lead_byte & (path_pieces != _UNCHOSEN)
        )
        ids = np.where(
            path_pieces == NO_PIECE, self._vocabulary.byte_ids[utf8_bytes], path_pieces
        )[emit_mask]
        counts = segment_sums(
            emit_mask,
            np.append(np.flatnonzero(is_lead_byte), len(utf8_bytes))[self._offsets],
        )
        return to_binary_array(ids, lengths_to_offsets(counts) * ids.itemsize)

    def _offers(self, starts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._best[starts] + self._vocabulary.step_weights(
            self._last[starts], pieces
        )

    def _advance(self, starts: np.ndarray, pieces: np.ndarray) -> None:
        """Relax the given edges. As in SentencePiece, ties go to the longer last piece, which is visited first."""
        candidate_weights = self._offers(starts, pieces)
        ends = starts + self._vocabulary.lengths[pieces]
        improved = np.flatnonzero(candidate_weights > self._best[ends])
        self._best[ends[improved]], self._last[ends[improved]] = (
            candidate_weights[improved],
            pieces[improved],
        )
