"""Token-group matrix: an exact set similarity index (based on Li, Yu and Koudas, 2021).

Similar sets are partitioned into small groups, and each group stores the union of its members'
tokens. A query's overlap with the union is an upper bound on its overlap with any member, so one
check can prune a whole group. Members are only compared in groups that pass this check.

The matrix is sparse and stored in two layouts. The by-token layout is an inverted index of each
set's rare prefix tokens, used to route queries to groups. The by-group layout holds the full union.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.llm.batches import map_partitions, add_computed_columns
from requestlake.llm.documents import to_keyed_bytes
from requestlake.llm.shingles import TOKENS_PER_SPARE, SimilarityConfig
from requestlake.operators.joins import SkewJoiner
from requestlake.scratch import ScratchSpace

# Per-member overhead, in tokens, used when sizing groups. It also bounds a group's member count.
_TOKENS_PER_MEMBER = 128
# Query tokens that count as one row when estimating skew, to make load comparable with other joins.
_TOKENS_PER_ROW = 16

# Callback that takes a group's members and, per query that probed it, the matching member indices.
LinkReporter = Callable[[np.ndarray, Iterator[tuple[int, np.ndarray]]], Iterator[tuple]]

_MEMBER_DTYPE = np.dtype([("set_id", "i8"), ("size", "i8"), ("copies", "i8")])


class TokenGroupMatrix:
    """Index over the materialized ``sets`` that may have a match. Texts are read from ``docs``.

    ``entries`` has one row per set and prefix token that could be among the first tokens shared
    with a similar set. Its columns are the ``token``, ``n`` (the number of prefixes containing it),
    the set's ``set_id, size, group_id``, ``reach`` (an upper bound on the overlap given the token's
    position), ``quorum`` (the minimum number of entries shared with any similar set) and
    ``centrality`` (how widely the set's prefix is shared).
    """

    def __init__(
        self,
        docs: DataFrame,
        sets: DataFrame,
        similarity: SimilarityConfig,
        group_tokens: int,
        scratch: ScratchSpace,
    ):
        self._similarity = similarity
        self._scratch = scratch
        prefixes = sets.select(
            "set_id", "size", F.posexplode("prefix").alias("place", "token")
        )
        shared_tokens = scratch.store(
            prefixes.groupBy("token")
            .agg(F.count("*").alias("n"), F.min("size").alias("least_size"))
            .filter(F.col("n") > 1)
        )
        self._hot_tokens = SkewJoiner(shared_tokens, ["token"])
        size = F.col("size")
        num_extra = F.floor(size / TOKENS_PER_SPARE)
        min_match_extra = F.floor(size * similarity.percent / (100 * TOKENS_PER_SPARE))
        entries = (
            self.join_by_token(prefixes, shared_tokens)
            .withColumn("reach", size - F.col("place") + num_extra)
            .filter(similarity.is_reached(F.col("reach"), size, F.col("least_size")))
            .withColumn("quorum", min_match_extra + 1)
            .drop("place", "least_size")
        )
        self.entries = scratch.store(_assign_groups(entries, group_tokens))
        self._members = scratch.store(self._member_sets(docs, sets))
        by_group = self._members.repartition("group_id").sortWithinPartitions(
            "group_id", "set_id"
        )
        schema = "group_id long, union binary, members binary, holdings binary"
        self._groups = scratch.store(map_partitions(by_group, _pack_groups, schema))

    def join_by_token(self, entries: DataFrame, token_stats: DataFrame) -> DataFrame:
        """Join on ``token``, salting hot tokens by the ``set_id`` column of ``entries``."""
        return self._hot_tokens.join(entries, token_stats, ["token"], ["set_id"])

    def candidate_groups(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Pair each query entry with every ``target`` group that could contain a similar set."""
        group_bounds = targets.groupBy("token", F.col("group_id").alias("target")).agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
        max_overlap = F.least("reach", "most_reach")
        is_candidate = self._similarity.is_reached(
            max_overlap, F.col("size"), F.col("least_size")
        )
        return self.join_by_token(queries, group_bounds).filter(is_candidate)

    def visits(self, candidates: DataFrame) -> DataFrame:
        """Materialize the (set, ``target`` group) pairs with at least ``quorum / 2`` entry hits."""
        hit_counts = candidates.groupBy("set_id", "size", "quorum", "target").count()
        return self._scratch.store(
            hit_counts.filter(2 * F.col("count") >= F.col("quorum"))
        )

    def search(self, probes: DataFrame, report: LinkReporter, schema: str) -> DataFrame:
        """Probe each set's target groups and return the rows that ``report`` emits.

        Queries are batched by their own group, so a task's unit of work is at most two groups.
        """
        load = probes.groupBy("target").agg(
            F.ceil(F.sum("size") / _TOKENS_PER_ROW).alias("n")
        )
        query_batches = (
            probes.join(self._members.hint("merge"), "set_id")
            .groupBy("target", "group_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("set_id", "tokens"))).alias(
                    "queries"
                )
            )
        )
        target_groups = self._groups.withColumnRenamed("group_id", "target")
        joined = SkewJoiner(load, ["target"]).join(
            query_batches, target_groups, ["target"], ["group_id"]
        )
        probe_fn = partial(_probe_groups, self._similarity, report)
        return map_partitions(
            joined.select("queries", "union", "members", "holdings"), probe_fn, schema
        )

    def _member_sets(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        set_groups = self.entries.select("set_id", "group_id").distinct()
        members = sets.select("set_id", "n", "first.row_key").join(
            set_groups.hint("merge"), "set_id"
        )
        texts = to_keyed_bytes(docs, copies=1).join(members.hint("merge"), "row_key")
        pack = self._similarity.packed_set
        tokenized = add_computed_columns(
            texts, lambda: pack, "tokens binary", F.col("data")
        )
        return tokenized.select("group_id", "set_id", "n", "tokens")


def _assign_groups(entries: DataFrame, group_tokens: int) -> DataFrame:
    """Group sets with at least ``quorum`` entries by most frequent token, in bounded buckets."""

    def next_power_of_two(value: Column) -> Column:
        return F.pow(F.lit(2), F.ceil(F.log2(F.ceil(value)))).cast("long")

    set_window = Window.partitionBy("set_id")
    top_token = F.max(F.struct("n", "token")).over(set_window)
    num_buckets = next_power_of_two(
        F.col("home.n") / group_tokens * (F.col("size") + _TOKENS_PER_MEMBER)
    )
    return (
        entries.withColumns(
            {
                "home": top_token,
                "centrality": F.sum("n").over(set_window) / F.col("size"),
            }
        )
        .withColumn("has_quorum", F.count("*").over(set_window) >= F.col("quorum"))
        .filter("has_quorum")
        .withColumn(
            "group_id",
            F.xxhash64("home", num_buckets, F.pmod(F.xxhash64("set_id"), num_buckets)),
        )
        .drop("home", "has_quorum")
    )


def _pack_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Serialize each group as its token union plus one bitmap over that union per member."""
    for group_id, group in groupby(rows, lambda row: row[0]):
        _, set_ids, copy_counts, packed_sets = zip(*group)
        sets = [np.frombuffer(tokens, np.int64) for tokens in packed_sets]
        union = np.unique(np.concatenate(sets))
        members = np.array(
            list(zip(set_ids, map(len, sets), copy_counts)), _MEMBER_DTYPE
        )
        bitmaps = np.stack(
            [_to_bitmap(union.searchsorted(tokens), len(union)) for tokens in sets]
        )
        yield group_id, union.tobytes(), members.tobytes(), bitmaps.tobytes()


def _probe_groups(
    similarity: SimilarityConfig, report: LinkReporter, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for queries, union, members, bitmaps in rows:
        union = np.frombuffer(union, np.int64)
        members = np.frombuffer(members, _MEMBER_DTYPE)
        bitmaps = np.frombuffer(bitmaps, np.uint8).reshape(len(members), -1)
        yield from report(
            members, _find_linked_members(similarity, queries, union, members, bitmaps)
        )


def _find_linked_members(
    similarity: SimilarityConfig,
    queries: list[dict],
    union: np.ndarray,
    members: np.ndarray,
    bitmaps: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    sizes = members["size"]
    for query in queries:
        tokens = np.frombuffer(query["tokens"], np.int64)
        positions = union.searchsorted(tokens)
        union_hits = positions[union.take(positions, mode="clip") == tokens]
        within_bound = similarity.is_reached(
            np.minimum(len(union_hits), sizes), len(tokens), sizes
        )
        candidates = np.flatnonzero(
            within_bound & (members["set_id"] != query["set_id"])
        )
        if len(candidates):
            shared_bits = bitmaps[candidates] & _to_bitmap(union_hits, len(union))
            overlaps = np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
            is_match = similarity.is_reached(overlaps, len(tokens), sizes[candidates])
            yield query["set_id"], candidates[is_match]


def _to_bitmap(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return np.packbits(mask)
