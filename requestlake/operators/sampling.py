"""Exact-size uniform sampling that is independent of partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.session import checkpointed

_BAND_DEVIATIONS = 6


def uniform_sample(
    df: DataFrame, size: int, row_count: int, seed: int, key: str = "unique_key"
) -> DataFrame:
    """Sample the ``min(size, row_count)`` rows with the smallest seeded hash of a unique key.

    ``row_count`` is the number of rows in ``df``. It is used to estimate the cutoff hash, so only a
    narrow band of rows around it has to be sorted. If the band misses the cutoff, it is widened.
    """
    if row_count <= size:
        return df
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)
    expected_rank = key_hash * (row_count / 2**63)
    margin = _BAND_DEVIATIONS * (math.sqrt(size) + 1)
    while True:
        candidates = checkpointed(df.filter(expected_rank <= size + margin))
        is_accepted = expected_rank < size - margin
        ((num_candidates, num_accepted),) = candidates.agg(
            F.count("*"), F.count_if(is_accepted)
        ).collect()
        if num_accepted <= size and (
            num_candidates >= size or size + margin > row_count
        ):
            remainder = (
                candidates.filter(~is_accepted)
                .orderBy(key_hash, key)
                .limit(size - num_accepted)
            )
            return candidates.filter(is_accepted).union(remainder)
        margin *= 4
