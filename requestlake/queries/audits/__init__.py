"""Data quality audits of the portal's source data and of the validation output."""

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators import profiling, quality, spelling
from requestlake.queries.dataset import Dataset
from requestlake.sources.landed_files import filter_month_files


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw field by month."""
    return profiling.raw_field_profile(Dataset(spark, folder).raw())


def raw_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, unexpected and numeric-typed fields in the raw JSON by month."""
    return profiling.raw_schema_drift(
        filter_month_files(Dataset(spark, folder).table("landed_files"))
    )


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check for each month that every portal request was ingested exactly once."""
    dataset = Dataset(spark, folder)
    return profiling.source_reconciliation(dataset.portal(), dataset.raw())


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure publication lag, and how many late-arriving requests a monthly pull misses."""
    return profiling.late_arrival_profile(Dataset(spark, folder).portal())


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what keep-first deduplication discards for each duplicate key."""
    return quality.duplicate_key_audit(Dataset(spark, folder).raw())


def flag_selection_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how dropping flagged requests would bias the distribution of complaint types."""
    return quality.flag_selection_bias(Dataset(spark, folder).clean())


def category_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group misspelled complaint types, descriptors and cities under their canonical spelling."""
    return spelling.group_spelling_variants(Dataset(spark, folder).clean())
