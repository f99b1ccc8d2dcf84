"""Hotspot detection: contiguous areas of the city with unusually high request density."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.functions.numbers import total
from requestlake.operators.components import connected_components
from requestlake.session import checkpointed

CELLS_PER_DEGREE = 200
DENSE_FACTOR = 2

# Offsets to the cell itself and four of its eight neighbors. Symmetry covers the other four.
_NEIGHBOR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def complaint_hotspots(
    requests: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    dense_factor: int = DENSE_FACTOR,
) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots, each identified by its minimum cell.

    A cell is dense if its request count is at least ``dense_factor`` times the non-empty cell mean.
    """
    cell = F.struct(
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_lon"),
    )
    counts = checkpointed(
        requests.filter("NOT (flag_missing_coords OR flag_out_of_bounds_coords)")
        .groupBy(cell.alias("node"), "complaint_type_norm")
        .agg(F.count("*").alias("n"))
    )
    cells = counts.groupBy("node").agg(F.sum("n").alias("n"))
    ((num_cells, num_requests),) = cells.agg(F.count("*"), total("n")).collect()
    dense_cells = cells.filter(
        F.col("n") * num_cells >= dense_factor * num_requests
    ).select("node")
    components = checkpointed(connected_components(_build_adjacency_edges(dense_cells)))

    cell_stats = components.groupBy("component").agg(
        F.min("node").alias("corner"), F.count("*").alias("cells")
    )
    top_type = F.min(F.struct(-F.col("n"), "complaint_type_norm"))[
        "complaint_type_norm"
    ]
    request_stats = (
        counts.join(components, "node")
        .groupBy("component", "complaint_type_norm")
        .agg(F.sum("n").alias("n"))
        .groupBy("component")
        .agg(F.sum("n").alias("n"), top_type.alias("top_complaint_type"))
    )
    return cell_stats.join(request_stats, "component").select(
        "corner.*", "cells", "n", "top_complaint_type"
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    neighbors = [
        F.struct(
            (F.col("node.cell_lat") + lat_offset).alias("cell_lat"),
            (F.col("node.cell_lon") + lon_offset).alias("cell_lon"),
        )
        for lat_offset, lon_offset in _NEIGHBOR_OFFSETS
    ]
    candidate_edges = cells.select(
        F.col("node").alias("a"), F.explode(F.array(*neighbors)).alias("b")
    )
    return candidate_edges.join(cells.toDF("b"), "b", "left_semi")
