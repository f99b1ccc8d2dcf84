"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from requestlake.functions.text import raw_complaint_text
from requestlake.operators import sketches
from requestlake.plans.key_summaries import KeySummaries
from requestlake.queries.dataset import Dataset
from requestlake.session import new_run_folder


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the raw layer's monthly and cumulative distinct key counts."""
    summaries = KeySummaries(spark, new_run_folder(spark))
    summaries.summarize_months(Dataset(spark, folder).raw())
    return summaries.distinct_keys()


def approx_seen_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the portal's keys against a Bloom filter of the keys already seen."""
    dataset = Dataset(spark, folder)
    summaries = KeySummaries(spark, new_run_folder(spark))
    summaries.summarize_claims(dataset.raw())
    return summaries.screen(dataset.portal())


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of resolution time, per agency and month."""
    return sketches.resolution_quantiles(Dataset(spark, folder).clean())


def approx_frequent_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the texts that make up at least 0.5% of all raw records."""
    texts = Dataset(spark, folder).raw().select(raw_complaint_text().alias("text"))
    return sketches.find_frequent_texts(texts)
