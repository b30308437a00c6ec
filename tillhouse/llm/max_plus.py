"""Matrix operations over the max-plus semiring, where a product gives the best path weights through both factors."""

from collections.abc import Sequence

import numpy as np


def product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the states on a maximum-weight path from state 0: one before each matrix and one after the last.

    The product is associative, so a tree reduction multiplies adjacent matrices until only one remains.
    A top-down pass then picks the best intermediate state for each pair, given its entry and exit states.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [*map(product, level[::2], level[1::2]), *level[len(level) // 2 * 2 :]]
        )
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        refined_states = []
        for first, second, entry_state, exit_state in zip(
            level[::2], level[1::2], states, states[1:]
        ):
            refined_states += [
                entry_state,
                int((first[entry_state] + second[:, exit_state]).argmax()),
            ]
        states = refined_states + states[len(level) // 2 :]
    return states
