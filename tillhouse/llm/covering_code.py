"""A covering code for 64-bit words, built as a product of binary Golay codes over 23-bit blocks.

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. An
anchor consists of one codeword per block, and a word's nearest anchor is the one within that radius in every block.
Bits outside the blocks are ignored, and a third block is zero-padded.
"""

from functools import cache
from itertools import combinations

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

# The [23, 12, 7] Golay code: its length, check bits, covering radius and generator polynomial.
BLOCK_BITS = 23
CHECK_BITS = 11
RADIUS = 3
GENERATOR = 0b110001110101


def find_nearest_anchors(words: np.ndarray, num_blocks: int) -> np.ndarray:
    return find_anchors_in_radius(words, num_blocks, 0)[1]


def find_anchors_in_radius(
    words: np.ndarray, num_blocks: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word indices, anchor ids) for all anchors within the covering radius plus `slack` of each word.

    The radius applies per block, while the slack is shared across blocks. By the triangle inequality, the result
    includes the nearest anchor of every word within Hamming distance `slack`.
    """
    patterns, offsets, pattern_counts = _error_patterns(slack)
    indices, anchors, slack_left = (
        np.arange(len(words)),
        np.zeros(len(words), np.int64),
        np.full(len(words), slack),
    )
    for block in range(num_blocks):
        bits = (
            words.view(np.uint64) >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1
        ).view(np.int64)
        syndromes = _syndromes(bits)[indices]
        num_candidates = pattern_counts[syndromes, slack_left]
        errors = patterns[concat_ranges(offsets[syndromes], num_candidates)]
        indices, anchors, slack_left = (
            np.repeat(column, num_candidates)
            for column in (indices, anchors, slack_left)
        )
        anchors = (
            anchors << BLOCK_BITS - CHECK_BITS | (bits[indices] ^ errors) >> CHECK_BITS
        )
        slack_left = slack_left - (
            np.maximum(np.bitwise_count(errors), RADIUS) - RADIUS
        )
    return indices, anchors


def _syndromes(bits: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. Two words share a syndrome iff they differ by a codeword."""
    for degree in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        bits = bits ^ (bits >> degree & 1) * (GENERATOR << degree - CHECK_BITS)
    return bits


@cache
def _error_patterns(slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all error patterns of Hamming weight up to `RADIUS + slack`, sorted by syndrome and weight.

    Also return each syndrome's start offset and its cumulative pattern count for each slack from 0 to `slack`.
    """
    bit_masks = [1 << bit for bit in range(BLOCK_BITS)]
    patterns = np.array(
        [
            sum(bits)
            for weight in range(RADIUS + slack + 1)
            for bits in combinations(bit_masks, weight)
        ]
    )
    syndromes = _syndromes(patterns)
    weights = np.bitwise_count(patterns)
    counts = [
        np.bincount(syndromes[weights <= RADIUS + extra]) for extra in range(slack + 1)
    ]
    return (
        patterns[np.argsort(syndromes, kind="stable")],
        lengths_to_offsets(counts[-1]),
        np.column_stack(counts),
    )
