"""Tests for query plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from requestlake.operators.joins import LookupTable
from requestlake.operators.numbering import add_row_numbers
from requestlake.operators.scoring import predict_requests
from requestlake.queries import ingestion, serving, validation
from requestlake.queries.dataset import Dataset
from requestlake.sources.served import ServedTables
from tests.support import get_physical_plan, collect_sorted_tuples


def largest_partition_share(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_validation_shuffles_once_after_map_side_deduplication(spark, tiny):
    plan = get_physical_plan(validation.validate(spark, tiny))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "Python" not in after_shuffle + before_shuffle


def test_monthly_volume_prunes_unused_columns(spark, tiny):
    plan = get_physical_plan(serving.monthly_volume(spark, tiny))
    scan = re.search(r"FileScan parquet \[(.*?)\]", plan)
    columns = set(re.findall(r"(\w+)#", scan[1]))
    assert columns == {"unique_key", "created_date", "source_file", "source_pos"}


def test_prediction_join_reuses_validation_partitioning(spark, tiny):
    plan = get_physical_plan(serving.requests_enriched(spark, tiny))
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning(unique_key") == 2


def test_scoring_served_requests_preserves_bucketing(spark, tiny, folder):
    data = Dataset(spark, tiny)
    table = ServedTables(spark, folder).requests
    table.overwrite(data.clean())
    predictions = predict_requests(table.read(), data.models().latest())
    assert "Exchange hashpartitioning" not in get_physical_plan(
        table.in_buckets(predictions)
    )


def test_each_raw_file_is_parsed_once(spark, tiny):
    assert (
        get_physical_plan(ingestion.read_raw_files(spark, tiny)).count("from_json") == 1
    )


@pytest.fixture
def skewed(spark):
    """Return skewed rows and their per-key lookup table.

    The rows are split evenly among a hot key, a second hot key for tests to filter out of the
    lookup, null keys and unique keys.
    """
    key_expr = (
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(8_000).selectExpr("id", key_expr)
    by_key = df.dropna().groupBy("key")
    return df, by_key.agg(F.count("*").alias("n"), F.min("id").alias("first"))


def test_small_lookup_join_avoids_shuffle(skewed):
    df, lookup_df = skewed
    assert "hashpartitioning" not in get_physical_plan(
        LookupTable(lookup_df, ["key"]).attach(df, ["id"])
    )


def test_large_lookup_join_spreads_hot_keys_and_preserves_rows(skewed, as_if_large):
    df, lookup_df = skewed
    lookup_filter = F.col("key") != -2
    joined_df = LookupTable(lookup_df, ["key"], lookup_filter).attach(
        df, ["id"], "left"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df.filter(lookup_filter).drop("n"), "key", "left")
    )
    assert largest_partition_share(joined_df) < 0.2


def test_row_numbering_spreads_skewed_group_across_partitions(spark, as_if_large):
    df = spark.range(9_000).selectExpr("if(id < 10, 'a', 'b') AS month", "-id AS key")
    numbered_df = add_row_numbers(df, "month", [F.asc("key")], "place")
    expected_rows = [("a", n - 9, n) for n in range(10)] + [
        ("b", n - 8_999, n) for n in range(8_990)
    ]
    assert collect_sorted_tuples(numbered_df) == expected_rows
    assert largest_partition_share(numbered_df) < 0.25
