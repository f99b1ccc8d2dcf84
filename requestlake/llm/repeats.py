"""Exact substring deduplication using run-length indexes over content-based shards.

A *window* is a substring of ``min_bytes`` bytes. A whole corpus is too large to index on one
machine, so Spark first shuffles identical windows into the same small shard:

1. A window's *anchor* (its minimizer) is the minimum hash of its half-length substrings. Identical
   windows have the same anchor, and adjacent windows usually do, so a text splits into a small
   number of window ranges.
2. A range whose anchor occurs only once contains no duplicates. The rest go to the shard of the
   first text block that contains the anchor, which keeps a duplicated passage together.
3. Each shard is indexed, and its matching statistics identify the windows that also occur elsewhere.
4. A hot anchor is salted across several shards. These shuffle a 128-bit fingerprint of each distinct
   window to find duplicates that were assigned to different shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from requestlake.llm.batches import map_partitions, add_computed_columns
from requestlake.llm.documents import (
    join_results,
    to_utf8_bytes,
    to_keyed_bytes,
    row_key,
    to_valid_text,
)
from requestlake.llm.hashing import byte_window_hashes, reduce_windows
from requestlake.llm.run_length_index import RunLengthIndex
from requestlake.operators.joins import SkewJoiner
from requestlake.scratch import ScratchSpace
from requestlake.session import checkpointed

# Number of windows per block. A shard holds the occurrences of one block's anchors.
_BLOCK_WINDOWS = 4096
# Smaller shards are batched into one index, so its arrays are long enough to process efficiently.
_MIN_INDEX_BYTES = 1 << 15
# Number of windows processed at a time when computing a text's anchors.
_WINDOWS_PER_PASS = 16 * _BLOCK_WINDOWS

_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "V16"), ("row_key", "V16"), ("window", ">u4")]
)


class _Segment(NamedTuple):
    """Consecutive windows of one document that are assigned to the same shard."""

    block: int
    salts: int
    salt: int
    row_key: bytes
    first: int
    data: bytes


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, copies_per_shard: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes``, and ``kept_text``,
    in which a partially removed character becomes U+FFFD. All occurrences are removed, including
    those in the same document, overlapping ones, and those in duplicate rows. Substrings never span
    documents, so nothing is removed from null or empty texts, or those shorter than ``min_bytes``.

    ``copies_per_shard`` bounds memory use per task and does not affect the result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        shared_ranges = _find_shared_ranges(docs, min_bytes, copies_per_shard, scratch)
        repeated_windows = _find_repeated_windows(
            docs, shared_ranges, min_bytes, scratch
        )
        byte_span = F.array("first", F.col("last") + min_bytes)
        spans_df = checkpointed(
            repeated_windows.groupBy("row_key").agg(
                F.collect_set(byte_span).alias("marks")
            )
        )

    docs_with_spans = join_results(
        docs, spans_df.withColumnRenamed("marks", "removed_spans")
    )
    deduplicated = add_computed_columns(
        docs_with_spans,
        lambda: _remove_spans,
        "removed_spans array<struct<start:int,end:int>>, kept_bytes binary",
        F.when(F.isnotnull("removed_spans"), to_utf8_bytes()),
        F.col("removed_spans"),
    )
    kept_bytes = F.coalesce("kept_bytes", to_utf8_bytes())
    return deduplicated.withColumns(
        {
            "kept_bytes": kept_bytes,
            "kept_text": to_valid_text(kept_bytes.cast("string")),
        }
    )


def _find_shared_ranges(
    docs: DataFrame, min_bytes: int, copies_per_shard: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's window ranges whose anchor occurs more than once, with their shards."""
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(
        row_key(), to_utf8_bytes()
    )
    range_schema = (
        "anchor array<long>, first array<long>, last array<long>, copies array<long>"
    )
    ranges_by_doc = map_partitions(
        texts, partial(_split_by_anchor, min_bytes), f"row_key binary, {range_schema}"
    )
    ranges = scratch.store(
        ranges_by_doc.select(
            "row_key", F.inline(F.arrays_zip("anchor", "first", "last", "copies"))
        )
    )

    block_id = F.shiftleft(F.xxhash64("row_key"), 20) + F.floor(
        F.col("first") / _BLOCK_WINDOWS
    )
    anchors = scratch.store(
        ranges.groupBy("anchor")
        .agg(F.sum("copies").alias("n"), F.min(block_id).alias("block"))
        .filter(F.col("n") > 1)
    )
    shared_ranges = SkewJoiner(anchors, ["anchor"]).join(
        ranges, anchors, ["anchor"], ["row_key", "first"]
    )

    # Round up to a power of two so a passage's anchors share a salt count despite small count differences.
    n_salts = F.pow(
        F.lit(2), F.ceil(F.log2(F.ceil(F.col("n") / copies_per_shard)))
    ).cast("long")
    sharded_range = F.array(
        "first", "last", "block", n_salts, F.pmod(F.xxhash64(block_id), n_salts)
    )
    sorted_ranges = F.sort_array(F.collect_set(sharded_range))
    return scratch.store(
        shared_ranges.groupBy("row_key").agg(sorted_ranges.alias("stretches"))
    )


def _find_repeated_windows(
    docs: DataFrame, shared_ranges: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``row_key, first, last`` for each run of windows that also occur elsewhere."""
    run_schema = "row_key binary, first int, last int"
    shard_keys = ["block", "salts", "salt"]
    segments = map_partitions(
        to_keyed_bytes(docs, copies=2).join(shared_ranges.hint("merge"), "row_key"),
        partial(_extract_segments, min_bytes),
        "block long, salts long, salt long, row_key binary, first int, data binary",
    )
    shard_results = scratch.store(
        map_partitions(
            segments.repartition(*shard_keys).sortWithinPartitions(*shard_keys),
            partial(_search_shards, min_bytes),
            f"{run_schema}, meeting array<long>, sightings binary",
        )
    )
    local_repeats = shard_results.filter(F.isnull("meeting")).select(
        "row_key", "first", "last"
    )
    occurrences = shard_results.filter(F.isnotnull("meeting")).select(
        "meeting", "sightings"
    )
    shuffled_occurrences = occurrences.repartition("meeting").sortWithinPartitions(
        "meeting"
    )
    return local_repeats.union(
        map_partitions(shuffled_occurrences, _find_duplicate_occurrences, run_schema)
    )


def _split_by_anchor(min_bytes: int, texts: Iterator[tuple]) -> Iterator[tuple]:
    """Split each text's windows into ranges by anchor, counting its occurrences in each (up to 2)."""
    anchor_bytes = (min_bytes + 1) // 2
    position_mask = (1 << (_WINDOWS_PER_PASS + min_bytes).bit_length()) - 1
    for key, data in texts:
        for offset in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_PASS):
            chunk = data[offset : offset + _WINDOWS_PER_PASS + min_bytes - 1]
            hashes = byte_window_hashes(chunk, anchor_bytes).view(np.int64)
            # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
            packed = hashes & ~position_mask | np.arange(len(hashes))
            positions = (
                reduce_windows(packed, min_bytes - anchor_bytes + 1, np.minimum)
                & position_mask
            )
            anchors = hashes[positions]
            is_range_start, is_new_position = np.ones((2, len(positions)), bool)
            is_range_start[1:], is_new_position[1:] = (
                anchors[1:] != anchors[:-1],
                positions[1:] != positions[:-1],
            )
            is_range_start[::_BLOCK_WINDOWS] = True
            first = np.flatnonzero(is_range_start)
            last = np.append(first[1:], len(positions)) - 1
            anchor_counts = np.minimum(np.add.reduceat(is_new_position, first), 2)
            yield key, anchors[first], offset + first, offset + last, anchor_counts


def _extract_segments(min_bytes: int, texts: Iterator[tuple]) -> Iterator[_Segment]:
    """Extract the bytes of each range, merging adjacent ranges assigned to the same shard."""
    for key, data, ranges in texts:
        merged = []
        for first, last, *shard in ranges:
            if merged and merged[-1][1:] == (first - 1, shard):
                first = merged.pop()[0]
            merged.append((first, last, shard))
        for first, last, shard in merged:
            yield _Segment(*shard, key, first, data[first : last + min_bytes])


def _search_shards(min_bytes: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each shard's repeated runs, plus salted shards' occurrences for cross-shard matching."""
    for segments in _group_by_shard(map(_Segment._make, rows)):
        prev_lcp, next_lcp = RunLengthIndex.build(
            [s.data for s in segments]
        ).matching_statistics()
        is_first_copy = prev_lcp < min_bytes
        is_repeated = np.maximum(prev_lcp, next_lcp) >= min_bytes
        occurrences, start = defaultdict(bytearray), 0
        for segment in segments:
            windows = slice(start, start + len(segment.data) - min_bytes + 1)
            start += len(segment.data) + 1
            run_bounds = np.flatnonzero(
                np.diff(is_repeated[windows], prepend=False, append=False)
            )
            for first, end in (segment.first + run_bounds).reshape(-1, 2).tolist():
                yield segment.row_key, first, end - 1, None, None
            if segment.salts > 1:
                _partition_occurrences(
                    occurrences,
                    segment,
                    np.flatnonzero(is_first_copy[windows]),
                    min_bytes,
                )
        for shuffle_key, packed in occurrences.items():
            yield None, None, None, shuffle_key, packed


def _group_by_shard(segments: Iterator[_Segment]) -> Iterator[list[_Segment]]:
    batch, batch_bytes = [], 0
    for _, shard in groupby(
        segments, lambda segment: (segment.block, segment.salts, segment.salt)
    ):
        for segment in shard:
            batch.append(segment)
            batch_bytes += len(segment.data)
        if batch_bytes >= _MIN_INDEX_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _partition_occurrences(
    occurrences: dict, segment: _Segment, windows: np.ndarray, min_bytes: int
) -> None:
    """Hash-partition windows by fingerprint into as many buckets as their anchor has salts."""
    for window in windows.tolist():
        fingerprint = xxh3_128_digest(segment.data[window : window + min_bytes])
        shuffle_key = (
            segment.block,
            segment.salts,
            int.from_bytes(fingerprint) % segment.salts,
        )
        occurrences[shuffle_key] += (
            fingerprint + segment.row_key + (segment.first + window).to_bytes(4)
        )


def _find_duplicate_occurrences(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, group in groupby(rows, lambda row: row[0]):
        occurrences = np.frombuffer(
            b"".join(packed for _, packed in group), _OCCURRENCE_DTYPE
        )
        distinct = np.unique_all(occurrences["fingerprint"])
        for _, key, window in occurrences[
            distinct.counts[distinct.inverse_indices] > 1
        ].tolist():
            yield key, window, window


def _remove_spans(data: bytes | None, marks: list[list[int]] | None) -> tuple:
    """Merge the overlapping byte ranges in ``marks``, and return the spans and remaining bytes."""
    if not marks:
        return [], None
    bounds = []
    for start, end in sorted(marks):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    kept_bytes = b"".join(
        data[start:end] for start, end in batched([0, *bounds, len(data)], 2)
    )
    return list(batched(bounds, 2)), kept_bytes
