"""A run-length Burrows-Wheeler transform (BWT) index of one shard (Gagie, Navarro and Prezza, 2020)."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np


class RunLengthIndex(NamedTuple):
    """An index with one entry per BWT run, so its size scales with the texts' distinct content.

    The indexed string is the concatenation of the texts, each followed by a unique separator.
    Symbols below 256 are bytes. The suffix array is sampled only at the start and end of each run.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    top_suffixes: np.ndarray
    bottom_suffixes: np.ndarray
    # Longest common prefix (LCP) length of each run's bottom suffix and the next run's top suffix.
    boundary_matches: np.ndarray

    @classmethod
    def build(cls, texts: Sequence[bytes]) -> Self:
        """Build the suffix array, run-length encode the BWT, and sample the run boundaries."""
        string = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int32)
        string[np.cumsum([len(text) + 1 for text in texts]) - 1] = 256 + np.arange(
            len(texts)
        )
        suffix_array, ranks = _build_suffix_array(string)
        bwt = string[suffix_array - 1]
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(string))
        top_suffixes = suffix_array[run_starts]
        bottom_suffixes = suffix_array[run_starts + run_lengths - 1]
        boundary_lcp = _common_prefix_lengths(
            bottom_suffixes[:-1], top_suffixes[1:], ranks
        )
        return cls(
            bwt[run_starts], run_lengths, top_suffixes, bottom_suffixes, boundary_lcp
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's LCP length with the previous and the next suffix in sorted order.

        Adjacent suffixes within a run are preceded by the same symbol, so the suffixes one position
        earlier are also adjacent. A new match can therefore start only at a sampled suffix, and its
        end position is constant between samples. One pass in text order yields all the lengths.
        """
        positions = np.arange(self.lengths.sum())

        def compute_lcp(samples: np.ndarray) -> np.ndarray:
            match_ends = positions.copy()
            match_ends[samples] += self.boundary_matches
            return np.maximum.accumulate(match_ends) - positions

        return compute_lcp(self.top_suffixes[1:]), compute_lcp(
            self.bottom_suffixes[:-1]
        )


def _build_suffix_array(string: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort suffixes by prefix doubling. Equal ``ranks[k]`` mean equal prefixes of length ``2 ** k``."""
    ranks = [string]
    while True:
        width = 1 << (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-width] += ranks[-1][width:]
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            return suffix_array, ranks
        ranks.append(np.empty_like(string))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank, dtype=np.int32)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    lcp = np.zeros_like(left)
    for power, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[left + lcp] == rank[right + lcp]) * (1 << power)
    return lcp
