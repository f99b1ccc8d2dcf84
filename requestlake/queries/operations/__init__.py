"""Operational metrics for requests: resolution time, backlog, recurrences and hotspots."""

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators import hotspots
from requestlake.queries.dataset import Dataset


def complaint_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous areas with unusually high request density."""
    return hotspots.complaint_hotspots(Dataset(spark, folder).clean())
