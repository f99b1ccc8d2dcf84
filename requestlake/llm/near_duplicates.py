"""Detect near duplicates with an exact Jaccard self-join of word shingles on a token-group matrix.

Identical texts share one shingle set. Texts that are null or have no words never match, not even
each other. ``group_tokens`` limits memory use per task and does not affect the results.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.frames import unique_column_name
from requestlake.llm.documents import row_key, text_hash_key, to_valid_text
from requestlake.llm.shingles import SimilarityConfig, add_prefixes
from requestlake.llm.token_groups import TokenGroupMatrix
from requestlake.operators.components import connected_components
from requestlake.operators.joins import SkewJoiner, LookupTable, join_dimension
from requestlake.scratch import ScratchSpace
from requestlake.session import checkpointed

GROUP_TOKENS = 1 << 16


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        clusters = _assign_clusters(docs, similarity, group_tokens, scratch)
        return _join_set_results(
            docs, clusters, F.col("class_first.doc_id").alias("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Keep the row with the minimum id in each connected component, breaking ties by text hash."""
    join_key = unique_column_name("row_key", docs)
    row_num_col = unique_column_name("copy", docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        clusters = _assign_clusters(docs, similarity, group_tokens, scratch)
        canonical_sets = clusters.filter(
            F.col("first.row_key") == F.col("class_first.row_key")
        )
        canonical_keys = checkpointed(
            canonical_sets.select(F.col("first.row_key").alias(join_key))
        )
    return (
        docs.withColumn(join_key, row_key())
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(join_key).orderBy("doc_id")),
        )
        .filter(F.col(row_num_col) == 1)
        .join(canonical_keys.hint("merge"), join_key, "left_semi")
        .drop(join_key, row_num_col)
    )


def add_link_counts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Add ``n_shingles`` and ``n_links``, the number of other rows that each row matches.

    Matching pairs are never materialized. Unlike clustering, however, counting requires each set to
    probe every group containing its near duplicates, so very large clusters of distinct texts are
    expensive.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sets = _build_distinct_sets(docs, similarity, scratch)
        matrix = TokenGroupMatrix(docs, sets, similarity, group_tokens, scratch)
        probes = matrix.visits(matrix.candidate_groups(matrix.entries, matrix.entries))
        found = matrix.search(probes, _count_links, "set_id long, links long")
        totals = found.groupBy("set_id").agg(F.sum("links").alias("links"))
        exact_duplicates = F.when(F.col("size") > 0, F.col("n") - 1).otherwise(0)
        link_count = (exact_duplicates + F.coalesce("links", F.lit(0))).alias("n_links")
        return _join_set_results(
            docs, sets.join(totals.hint("merge"), "set_id", "left"), link_count
        )


def _set_key() -> Column:
    return F.when(
        to_valid_text().rlike(r"[^\x20\x09-\x0D]"), text_hash_key()
    ).otherwise(row_key())


def _build_distinct_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Store one prefix per distinct text, with a ``set_id``, row count ``n`` and ``first`` row."""
    if not 0 < similarity.percent <= 100 or similarity.shingle_words < 1:
        raise ValueError(
            f"{similarity} needs a percentage from 1 to 100, and at least one word."
        )
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", row_key().alias("row_key")
    )
    return scratch.store(
        add_prefixes(docs.select("doc_id", "text"), similarity, scratch)
        .select(_set_key().alias("set_key"), sort_key.alias("row"), "size", "prefix")
        .groupBy("set_key")
        .agg(
            F.count("*").alias("n"),
            F.min("row").alias("first"),
            F.first("size").alias("size"),
            F.first("prefix").alias("prefix"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _assign_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    group_tokens: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each set with the canonical row of its connected component as ``class_first``."""
    sets = _build_distinct_sets(docs, similarity, scratch)
    labels = _labels(
        TokenGroupMatrix(docs, sets, similarity, group_tokens, scratch), scratch
    )
    labeled = scratch.store(_join_labels(sets.drop("prefix"), labels))
    canonical_rows = scratch.store(
        labeled.groupBy("label")
        .agg(F.count("*").alias("n"), F.min("first").alias("class_first"))
        .filter(F.col("n") > 1)
    )
    skew_joiner = SkewJoiner(canonical_rows, ["label"])
    joined = skew_joiner.join(
        labeled, canonical_rows.drop("n"), ["label"], ["set_id"], "left"
    )
    return joined.withColumn("class_first", F.coalesce("class_first", "first"))


def _labels(matrix: TokenGroupMatrix, scratch: ScratchSpace) -> DataFrame:
    """Compute connected components of matching sets, without comparing already connected sets.

    A token's *lead* is the set with the highest centrality that contains it. In the first pass, each
    set probes its own group and those of its leads, which connects a large near-duplicate cluster
    in linear time. In the second, only entries labeled differently from their lead probe the
    token's other groups. If two matching sets still have different labels, one of them differs from
    the lead in at least half of their shared entries, so no edge is missed.
    """

    def get_lead_value(column: str) -> Column:
        return F.max_by(column, F.struct("centrality", "set_id")).alias("lead")

    def find_edges(probes: DataFrame) -> DataFrame:
        return scratch.store(
            matrix.search(probes, _emit_spanning_links, "a long, b long")
        )

    entries = matrix.entries
    with_leads = matrix.join_by_token(
        entries, entries.groupBy("token").agg(get_lead_value("group_id"))
    )
    initial_probes = matrix.visits(
        with_leads.withColumn("target", F.explode(F.array("group_id", "lead")))
    )
    labels = scratch.store(connected_components(find_edges(initial_probes)))

    labeled = scratch.store(_join_labels(entries, labels))
    is_split = (F.min("label") != F.max("label")).alias("is_split")
    split_tokens = (
        labeled.groupBy("token")
        .agg(get_lead_value("label"), is_split)
        .filter("is_split")
    )
    split_entries = matrix.join_by_token(labeled, split_tokens)
    mismatched_entries = split_entries.filter(F.col("label") != F.col("lead"))
    probes = matrix.visits(matrix.candidate_groups(mismatched_entries, split_entries))
    new_edges = find_edges(
        probes.join(initial_probes.hint("merge"), ["set_id", "target"], "left_anti")
    )
    return _merge_components(labels, new_edges)


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by new edges, traversing only the graph of component labels."""
    for _ in range(2):
        edges = _join_labels(edges.toDF("set_id", "other"), labels).select(
            "other", "label"
        )
    merged = connected_components(edges.toDF("a", "b").filter("a != b"))
    relabeled = join_dimension(
        labels, merged.toDF("component", "merged"), "component", ["node"]
    )
    new_nodes = merged.join(labels.hint("merge"), "node", "left_anti")
    return relabeled.select("node", F.coalesce("merged", "component")).union(new_nodes)


def _join_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    joined = sets.join(labels.toDF("set_id", "label").hint("merge"), "set_id", "left")
    return joined.withColumn("label", F.coalesce("label", "set_id"))


def _join_set_results(
    docs: DataFrame, sets: DataFrame, result_col: Column
) -> DataFrame:
    join_key = unique_column_name("set_key", docs)
    shingle_count = F.col("size").alias("n_shingles")
    results = sets.select(
        F.col("set_key").alias(join_key), shingle_count, result_col, "n"
    )
    keyed_docs = docs.withColumn(join_key, _set_key()).drop(
        *results.drop(join_key, "n").columns
    )
    return (
        LookupTable(results, [join_key]).attach(keyed_docs, ["doc_id"]).drop(join_key)
    )


def _emit_spanning_links(
    members: np.ndarray, found: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield one edge from each query to each cluster it matches, merging those clusters in turn."""
    cluster_ids = members["set_id"].copy()
    for query_id, matches in found:
        if matched_clusters := sorted(set(cluster_ids[matches].tolist())):
            yield from (
                (query_id, set_id) for set_id in matched_clusters if set_id != query_id
            )
            cluster_ids[np.isin(cluster_ids, matched_clusters)] = matched_clusters[0]


def _count_links(members: np.ndarray, found: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (query_id, int(members["copies"][matches].sum())) for query_id, matches in found
    )
