"""End-to-end run of all five pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from requestlake.plans.end_to_end import Lake
from requestlake.queries.dataset import PORTAL_READ_AT, Dataset
from requestlake.session import new_run_folder
from requestlake.sources.portal import TablePortal


def end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new data lake from the portal, and return monthly row counts for every stage."""
    portal = TablePortal(Dataset(spark, folder).portal())
    return Lake(spark, new_run_folder(spark)).run_all(portal, PORTAL_READ_AT)
