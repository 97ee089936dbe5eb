"""NumPy helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

UINT64_MASK = 2**64 - 1
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0] & UINT64_MASK
    values = (values ^ (values >> 27)) * MULTIPLIERS[1] & UINT64_MASK
    return values ^ (values >> 31)


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine integer arrays of the same shape element-wise into one array of hashes."""
    combined = arrays[0].astype(np.uint64)
    for array in arrays[1:]:
        combined *= GOLDEN_GAMMA
        combined += array.astype(np.uint64, copy=False)
    return mix64(combined)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive values."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    return combine_hashes(*(hashes[i : i + num_ngrams] for i in range(n)))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_idx],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def maximize_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run Adam gradient ascent from zero, decaying the learning rate over the second half."""
    weights, first_moment, second_moment = np.zeros((3, *shape))
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        weights += learning_rate * min(1, 2 * (1 - (step - 1) / steps)) * direction
    return weights
