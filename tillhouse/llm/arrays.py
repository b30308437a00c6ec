"""NumPy helpers for hashing and for ragged arrays, stored as one flat array plus segment offsets."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the top bits of each hash as a bucket index."""
    return (hashes >> (64 - bits)).view(np.int64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window that starts at each position. Windows are truncated at the end of the array."""
    combined = hashes.copy()
    for step in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined[:-step] += hashes[step:]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the contiguous runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array over `data`, split at the byte offsets."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Column indices may repeat within a row, and without `values` every entry is 1."""

    offsets: np.ndarray
    columns: np.ndarray
    width: int
    values: np.ndarray | None = None

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        terms = weights.take(self.columns)
        return segment_sums(
            terms if self.values is None else terms * self.values, self.offsets
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        terms = np.repeat(row_weights, np.diff(self.offsets))
        sums = np.bincount(
            self.columns,
            terms if self.values is None else terms * self.values,
            self.width,
        )
        return sums.astype(np.float64, copy=False)

    def only(self, columns: np.ndarray) -> Self:
        """Select a subset of the columns, in the given order."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        remapped = index_map.take(self.columns)
        mask = remapped >= 0
        values = None if self.values is None else self.values[mask]
        return SparseRows(
            lengths_to_offsets(segment_sums(mask, self.offsets)),
            remapped[mask],
            len(columns),
            values,
        )
