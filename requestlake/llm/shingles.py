"""Word shingling into 64-bit tokens, with a global rarest-first order for prefix filtering."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from requestlake.llm.batches import map_partitions, add_computed_columns
from requestlake.llm.documents import to_utf8_bytes
from requestlake.llm.hashing import word_window_hashes
from requestlake.scratch import ScratchSpace

# Shape (rows, columns) of the hashed token counter table. It is fixed regardless of corpus size.
_COUNTER_SHAPE = (256, 16384)
_NUM_COUNTERS = _COUNTER_SHAPE[0] * _COUNTER_SHAPE[1]

# Each prefix is extended by one extra token per this many tokens in the set. If the smaller of two
# similar sets has k extra tokens, they share at least k + 1 prefix tokens. This filters out long
# texts that only share a few by chance.
TOKENS_PER_SPARE = 40


class SimilarityConfig(NamedTuple):
    """Shingle size and the minimum Jaccard similarity (``percent``) for two texts to match.

    Texts are split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words yields a single shingle, and a text with no words yields none.
    """

    shingle_words: int = 5
    percent: int = 80

    def is_reached(self, overlap, size, other_size):
        """Check if the overlap meets the Jaccard threshold. Accepts scalars, arrays or Columns."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def shingles(self, words: list[bytes]) -> np.ndarray:
        """Hash each shingle to a 64-bit token, preserving text order."""
        return word_window_hashes(words, min(self.shingle_words, len(words))).view(
            np.int64
        )

    def packed_set(self, text_bytes: bytes) -> tuple[bytes]:
        """Return the text's sorted, distinct tokens serialized as bytes."""
        return (np.unique(self.shingles(_split_words(text_bytes))).tobytes(),)

    def sized_prefix(
        self, freq_levels: np.ndarray, text_bytes: bytes
    ) -> tuple[int, np.ndarray]:
        """Return the set size and a rarest-first prefix long enough for similar sets to overlap.

        Frequency ties are broken by longest shingle first, since long words tend to be rare.
        """
        words = _split_words(text_bytes)
        tokens, starts = np.unique(self.shingles(words), return_index=True)
        offsets = np.cumsum(np.fromiter(map(len, [b"", *words]), np.int64))
        lengths = (
            offsets.take(starts + self.shingle_words, mode="clip") - offsets[starts]
        )
        rank = (freq_levels[tokens % _NUM_COUNTERS].astype(np.int64) << 32) - lengths
        size = len(tokens)
        max_missing = size * (100 - self.percent) // 100
        num_extra = size // TOKENS_PER_SPARE
        return (
            size,
            tokens[np.argsort(rank, kind="stable")[: max_missing + 1 + num_extra]],
        )


def add_prefixes(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Add ``size`` and ``prefix`` columns, ordering tokens by their frequency across ``docs``.

    Any fixed order produces the same matches, but rarest-first keeps boilerplate out of prefixes.
    """
    freq_levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(docs, similarity, scratch)
    )
    return add_computed_columns(
        docs,
        lambda: partial(similarity.sized_prefix, freq_levels.value),
        "size long, prefix array<long>",
        to_utf8_bytes(),
    )


def _split_words(text_bytes: bytes) -> list[bytes]:
    return text_bytes.lower().split()


def _estimate_frequency_levels(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> np.ndarray:
    """Return each counter's excess over the median count of its row, on a log scale."""
    schema = "row int, counts binary"
    counts_df = map_partitions(
        docs.select(to_utf8_bytes()), partial(_count_tokens, similarity), schema
    )
    levels_df = map_partitions(
        counts_df.repartition("row").sortWithinPartitions("row"),
        _counts_to_levels,
        schema,
    )
    levels = np.zeros(_COUNTER_SHAPE, np.uint8)
    for row_idx, packed in scratch.store(levels_df).collect():
        levels[row_idx] = np.frombuffer(packed, np.uint8)
    return levels.ravel()


def _count_tokens(
    similarity: SimilarityConfig, texts: Iterator[tuple]
) -> Iterator[tuple]:
    counts = np.zeros(_NUM_COUNTERS, np.float32)
    for (text_bytes,) in texts:
        counts[similarity.shingles(_split_words(text_bytes)) % _NUM_COUNTERS] += 1
    for row_idx, row_counts in enumerate(counts.reshape(_COUNTER_SHAPE)):
        if row_counts.any():
            yield row_idx, row_counts.tobytes()


def _counts_to_levels(rows: Iterator[tuple]) -> Iterator[tuple]:
    for row_idx, partial_counts in groupby(rows, lambda row: row[0]):
        counts = sum(np.frombuffer(packed, np.float32) for _, packed in partial_counts)
        excess = np.maximum(counts - np.median(counts), 0)
        yield row_idx, np.log2(1 + excess).astype(np.uint8).tobytes()
