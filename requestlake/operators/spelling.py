"""Clustering of spelling variants by edit distance, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.text import digest
from requestlake.operators.components import connected_components
from requestlake.operators.joins import LookupTable
from requestlake.session import checkpointed

SPELLING_FIELDS = ("complaint_type", "descriptor", "city")

# Shorter values are too often one edit away from a different word.
MIN_LENGTH = 8

_MIN_BLOCK_LENGTH = 16


def group_spelling_variants(
    requests: DataFrame,
    fields: Sequence[str] = SPELLING_FIELDS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Cluster each field's normalized values that are connected by single edits.

    The most frequent value in each cluster is returned as ``usual_value``.
    """
    value_counts = checkpointed(
        requests.select(*(F.col(f"{field}_norm").alias(field) for field in fields))
        .unpivot([], list(fields), "field_name", "norm_value")
        .groupBy("field_name", "norm_value")
        .agg(F.count("*").alias("n"))
        .filter(F.length("norm_value") >= min_length)
        .withColumn("node", digest(F.concat_ws(" ", "field_name", "norm_value")))
    )
    members = checkpointed(
        value_counts.join(
            connected_components(find_single_edit_edges(value_counts)), "node"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("n"), "norm_value"))["norm_value"].alias("usual_value"),
        F.count("*").alias("group_size"),
        F.count("*").alias("n"),
    )
    return (
        LookupTable(clusters, ["component"])
        .attach(members, spread_by=["node"])
        .select("field_name", "norm_value", "n", "usual_value", "group_size")
    )


def find_single_edit_edges(values: DataFrame) -> DataFrame:
    """Return edges ``a, b`` that connect all values of a field that are one edit apart.

    Two values are one edit apart if and only if both match a pattern ``left?right``, where ``?`` is
    zero or one character. Each value is linked to the smallest node matching the pattern, so only
    one edge per value is needed. The number of matches per pattern is bounded by the alphabet size.
    """
    blocks = _split_into_blocks(values)
    context_counts = blocks.groupBy("context").agg(F.count("*").alias("n"))
    candidates = LookupTable(context_counts, ["context"], wanted=F.col("n") > 1).attach(
        blocks, ["node"]
    )

    wildcard_pos = F.col("gap")
    missing_chars = F.col("lacking")
    remainder = F.concat(
        F.left("block", wildcard_pos),
        F.substr("block", wildcard_pos + 2 - missing_chars),
    )
    min_node = F.min("node").over(Window.partitionBy("context", "gap", "rest"))
    return (
        candidates.withColumn(
            "gap",
            F.explode(F.sequence(F.lit(0), F.length("block") + missing_chars - 1)),
        )
        .withColumn("rest", remainder)
        .select(F.col("node").alias("a"), min_node.alias("b"))
        .filter("a != b")
        .distinct()
    )


def _split_into_blocks(values: DataFrame) -> DataFrame:
    """Split each value into blocks, and hash the text around each block as its ``context``.

    A single edit changes one block but not its context, so patterns are only needed for blocks
    that share a context with another value. Each value is split twice: as is, and as if each block
    in turn were missing one character (``lacking`` = 1). Block size grows with the square root of
    the value's length, which keeps the cost for very long texts well below quadratic.
    """
    full_length = F.length("norm_value") + F.col("lacking")
    width = F.greatest(
        F.ceil(F.sqrt(full_length)).cast("int"), F.lit(_MIN_BLOCK_LENGTH)
    )
    start = F.col("start")
    block_length = F.least("width", F.col("full_length") - start) - F.col("lacking")
    context_text = F.concat(
        F.left("norm_value", start), F.substr("norm_value", start + block_length + 1)
    )
    context_hash = digest(
        F.concat_ws(" ", "field_name", "full_length", start, context_text)
    )
    return (
        values.withColumn("lacking", F.explode(F.lit([0, 1])))
        .withColumns({"full_length": full_length, "width": width})
        .filter("full_length > 0")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("full_length") - 1, "width"))
        )
        .select(
            "node",
            "lacking",
            context_hash.alias("context"),
            F.substr("norm_value", start + 1, block_length).alias("block"),
        )
    )
