"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.operators.joins import LookupTable, join_dimension
from requestlake.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the undirected edge list ``a, b``.

    At each level, every node picks the node with the smallest hash among itself and its neighbors
    as its leader, and the graph is contracted to those leaders. Reseeding the hash per level shrinks
    any graph by a constant factor on average, so even a long chain takes a logarithmic number of
    levels. Each component is identified by one of its nodes.

    The leader table is measured before each join: it is broadcast if small, and otherwise
    high-degree nodes are salted.
    """
    level_edges = _symmetrize_edges(edges)
    levels = []
    while not (level_edges := checkpointed(level_edges)).isEmpty():
        leaders = checkpointed(_select_leaders(level_edges, seed=len(levels)))
        levels.append(leaders.drop("n"))
        level_edges = _contract_edges(level_edges, LookupTable(leaders, ["node"]))

    components = (levels.pop() if levels else level_edges).toDF("node", "component")
    for leaders in reversed(levels):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = join_dimension(
            leaders, leader_components, "leader", spread_by=["node"]
        )
        component = F.coalesce("component", "leader").alias("component")
        components = checkpointed(joined.select("node", component))
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str):
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_ranked = F.min(F.least(rank_by_hash("a"), rank_by_hash("b")))
    by_node = edges.groupBy(F.col("a").alias("node"))
    return by_node.agg(min_ranked["node"].alias("leader"), F.count("*").alias("n"))


def _contract_edges(edges: DataFrame, leaders: LookupTable) -> DataFrame:
    # Each pass replaces one endpoint with its leader and swaps the two endpoints.
    for _ in range(2):
        edges = leaders.attach(edges.toDF("node", "other"), ["other"]).select(
            "other", "leader"
        )
    return edges.toDF("a", "b").filter("a != b").distinct()
