"""SentencePiece encoding and decoding steps for a single batch of rows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from tillhouse.llm.documents import Columns, iter_sub_batch_slices
from tillhouse.llm.lattice import SPACE_SYMBOL, Lattice, BoundaryState, Vocabulary

# Limits for the per-worker token id cache: maximum number of segments and maximum bytes per segment.
_KNOWN_SEGMENTS, _KNOWN_BYTES = 250_000, 24
_LATTICE_BYTES = 64 * 1024


class Codec:
    """Encodes texts and chunks by finding the best lattice path, and decodes token ids back to text.

    If two adjacent bytes are never adjacent within a piece, every path has a token boundary between them. Segments
    between such boundaries can be encoded once and reused, and add the same weight to every path through a chunk.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._vocabulary = vocabulary = Vocabulary(model)
        self._known = self._known_ids = pa.array([], pa.binary())
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        self._parts[
            *zip(
                *{
                    pair
                    for piece in vocabulary.ids
                    for pair in pairwise(piece.encode() + b"\x80")
                }
            )
        ] = False
        self._prepends_blank = processor.normalize("a").startswith(SPACE_SYMBOL)
        pieces = [
            "" if processor.is_control(piece_id) else text
            for piece_id, text in enumerate(vocabulary.spellings)
        ]
        pieces[processor.unk_id()] = "\N{REPLACEMENT CHARACTER}"
        id_to_byte = {
            piece_id: bytes([value])
            for value, piece_id in enumerate(vocabulary.byte_ids)
        }
        self._spelled = pa.array(
            [
                id_to_byte.get(piece_id, text.encode())
                for piece_id, text in enumerate(pieces)
            ]
        )

    def encode(self, texts: pa.Array) -> Columns:
        return _unpack_token_ids(
            self._trace_segments(
                self._segments(list(self._normalized(texts)))
            ).to_pylist()
        )

    def cut(self, texts: pa.Array, chunk_chars: int) -> Columns:
        """Split texts into chunks of (text with lookahead, length without lookahead, entry states, exit states)."""

        def iter_chunks(text: str) -> Iterator[tuple]:
            boundaries = [0, *range(chunk_chars, len(text), chunk_chars), len(text)]
            states = (
                self._vocabulary.states_at(text, boundary) for boundary in boundaries
            )
            for (start, end), boundary_states in zip(
                pairwise(boundaries), pairwise(states)
            ):
                yield text[
                    start : end + self._vocabulary.longest
                ], end - start, *boundary_states

        return {"chunks": [list(iter_chunks(text)) for text in self._normalized(texts)]}

    def weigh(self, *chunks: pa.Array) -> Columns:
        """Compute each chunk's transfer matrix, excluding the weight of its inner segments."""
        matrices = []
        for text, length, entries, exits in zip(
            *(column.to_pylist() for column in chunks)
        ):
            head, _, tail = self._partition(text[:length])
            entries = _parse_states(entries)
            exits = _parse_states(exits)
            head_weights = (
                Lattice(
                    self._vocabulary, [head] * len(entries), entries=entries
                ).end_weights()
                if head
                else 0
            )
            tail_entries = [BoundaryState()] if head else entries
            texts = [text[length - len(tail) :]] * len(tail_entries)
            lengths = [len(tail)] * len(tail_entries)
            matrices.append(
                (
                    head_weights
                    + Lattice(self._vocabulary, texts, lengths, tail_entries).weights(
                        exits
                    )
                ).tolist()
            )
        return {"matrix": matrices}

    def trace(self, *chunks: pa.Array) -> Columns:
        """Return the ids of the pieces that start in each chunk, given its entry and exit states."""
        texts, lengths, entries, exits = (column.to_pylist() for column in chunks)
        heads, inner, tails = zip(
            *(self._partition(text[:length]) for text, length in zip(texts, lengths))
        )
        extended_tails = [
            text[length - len(tail) :]
            for text, length, tail in zip(texts, lengths, tails)
        ]
        head_entries = [
            entry if head else BoundaryState()
            for head, entry in zip(heads, _parse_states(entries))
        ]
        tail_entries = [
            BoundaryState() if head else entry
            for head, entry in zip(heads, _parse_states(entries))
        ]
        parts = (
            Lattice(self._vocabulary, heads, entries=head_entries).paths(),
            self._trace_segments(
                to_list_array(
                    pa.concat_arrays(inner), lengths_to_offsets(list(map(len, inner)))
                )
            ),
            Lattice(
                self._vocabulary, extended_tails, list(map(len, tails)), tail_entries
            ).paths(_parse_states(exits)),
        )
        return _unpack_token_ids(pc.binary_join_element_wise(*parts, b"").to_pylist())

    def decode(self, id_lists: pa.ListArray) -> Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spelled)), ids, self._processor.unk_id()
        )
        piece_bytes = to_list_array(
            self._spelled.take(ids),
            lengths_to_offsets(id_lists.value_lengths().fill_null(0)),
        )
        texts = pc.binary_join(piece_bytes, b"").to_pylist()
        return {
            "bytes": (
                [text.removeprefix(b" ") for text in texts]
                if self._prepends_blank
                else texts
            )
        }

    def _normalized(self, texts: pa.Array) -> Iterator[str]:
        return (
            self._processor.normalize(text).replace(SPACE_SYMBOL, " ")
            for text in texts.to_pylist()
        )

    def _segments(self, texts: list[str]) -> pa.ListArray:
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, encoded)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return to_list_array(
            to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets)
        )

    def _partition(self, text: str) -> tuple[str, pa.Array, str]:
        """Split a chunk into its head, inner and tail segments. A single segment is returned as the tail."""
        segments = self._segments([text]).flatten()
        head, tail = (
            b"".join(part.to_pylist()).decode()
            for part in (segments[:-1][:1], segments[-1:])
        )
        return head, segments[1:-1], tail

    def _trace_segments(self, segment_lists: pa.ListArray) -> pa.BinaryArray:
        """Encode each list of complete segments as packed token ids."""
        encoded = segment_lists.flatten().dictionary_encode()
        cached_ids = self._known_ids.take(pc.index_in(encoded.dictionary, self._known))
        misses = encoded.dictionary.filter(cached_ids.is_null())
        new_ids = pa.concat_arrays(
            [
                cached_ids[:0],
                *(
                    self._paths(misses[batch])
                    for batch in iter_sub_batch_slices(misses, _LATTICE_BYTES)
                ),
            ]
        )
        self._remember(misses, new_ids)
        packed_ids = pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), new_ids
        ).take(encoded.indices)
        return pc.binary_join(to_list_array(packed_ids, segment_lists.offsets), b"")

    def _paths(self, segments: pa.Array) -> pa.BinaryArray:
        return Lattice(
            self._vocabulary, segments.cast(pa.string()).to_numpy(zero_copy_only=False)
        ).paths()

    def _remember(self, segments: pa.Array, packed_ids: pa.Array) -> None:
        """Cache short segments until the cache is full. Frequent segments appear early, so nothing is evicted."""
        if free_slots := _KNOWN_SEGMENTS - len(self._known):
            is_cacheable = pc.less_equal(pc.binary_length(segments), _KNOWN_BYTES)
            self._known = pa.concat_arrays(
                [self._known, segments.filter(is_cacheable)[:free_slots]]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, packed_ids.filter(is_cacheable)[:free_slots]]
            )


def _parse_states(structs: list[dict]) -> list[BoundaryState]:
    return [BoundaryState(**fields) for fields in structs]


def _unpack_token_ids(packed_ids: list[bytes]) -> Columns:
    ids = np.frombuffer(b"".join(packed_ids), np.int32)
    return {
        "token_ids": to_list_array(
            ids, lengths_to_offsets([len(row) // ids.itemsize for row in packed_ids])
        )
    }
