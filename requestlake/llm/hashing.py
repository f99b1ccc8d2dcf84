"""Sliding-window hashes of a single text, deterministic across machines."""

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

# The two odd multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_MIX = np.uint64(0x94D049BB133111EB)
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, up to doubling the window size per step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def byte_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` bytes."""
    return reduce_windows(
        _BYTE_HASHES.take(np.frombuffer(data, np.uint8)), width, _combine_hashes
    )


def word_window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` words."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return reduce_windows(hashes, width, _combine_hashes)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _SPREAD
    mixed += right
    mixed ^= mixed >> 31
    mixed *= _MIX
    return mixed
