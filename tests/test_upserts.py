"""Tests for upserting changed requests into the requests table."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from requestlake.operators.changes import get_latest_portal_requests, upsert_requests
from requestlake.plans.serve import merge_portal_changes
from requestlake.queries.dataset import Dataset
from requestlake.sources.served import ServedTables
from tests import support

NOW = datetime(2025, 7, 20)


def requests(spark, city, *keys_and_agencies):
    rows = (
        {"unique_key": k, "agency": agency, "city": city}
        for k, agency in keys_and_agencies
    )
    return support.make_requests_df(spark, *rows)


def test_upsert_scans_each_side_once_and_shuffles_it_at_most_once(spark, folder):
    raw_records = support.make_raw_records({}, {})
    changes = [("1", "CALM"), ("1", None), ("2", "CALM"), (None, "CALM")]
    portal_records = [
        {**support.VALID_RECORD, "row_id": n, "unique_key": key, "agency": agency}
        for n, (key, agency) in enumerate(changes)
    ]
    data = Dataset(
        spark,
        support.write_dataset(
            folder, raw_requests=raw_records, portal_requests=portal_records
        ),
    )
    table = ServedTables(spark, folder).requests
    table.overwrite(data.clean())

    def count_scans_and_shuffles(df):
        plan = support.get_physical_plan(df)
        return plan.count("FileScan"), plan.count("Exchange")

    def build_bucketed_upsert():
        source_df = get_latest_portal_requests(data.portal(), NOW)
        return table.in_buckets(upsert_requests(table.read(), source_df))

    assert count_scans_and_shuffles(build_bucketed_upsert()) == (2, 1)
    with support.configured(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert count_scans_and_shuffles(build_bucketed_upsert()) == (2, 2)
    actions_df = merge_portal_changes(data.portal(), folder, NOW)
    assert count_scans_and_shuffles(actions_df) == (2, 0)
    assert support.collect_sorted_tuples(
        actions_df, "unique_key", "agency", "action"
    ) == [
        ("0", "ROAD", "unchanged"),
        ("1", None, "updated"),
        ("2", "CALM", "inserted"),
    ]


@pytest.mark.parametrize("by_key", [True, False])
def test_null_values_compare_equal_and_null_keys_never_match(spark, by_key):
    old_df = requests(
        spark, "old", (None, "A"), (None, "B"), ("", None), ("x", "A"), ("y", None)
    )
    new_df = requests(spark, "new", (None, "A"), ("", None), ("x", None), ("z", None))

    def upsert_and_collect(target_df, source_df, *columns):
        return support.collect_sorted_tuples(
            upsert_requests(target_df, source_df, by_key), *columns, "city", "action"
        )

    assert upsert_and_collect(old_df, new_df, "unique_key", "agency") == [
        (None, "A", "new", "inserted"),
        (None, "A", "old", "unchanged"),
        (None, "B", "old", "unchanged"),
        ("", None, "old", "unchanged"),
        ("x", None, "new", "updated"),
        ("y", None, "old", "unchanged"),
        ("z", None, "new", "inserted"),
    ]
    assert upsert_and_collect(old_df, new_df.limit(0)) == [("old", "unchanged")] * 5
    assert upsert_and_collect(old_df.limit(0), new_df) == [("new", "inserted")] * 4


def test_duplicate_source_key_fails_the_write(spark, folder):
    old_df = requests(spark, "old", ("x", "A"))
    new_df = requests(spark, "new", ("x", "A"), ("x", "B"))
    with pytest.raises(PySparkException, match="unique_key is repeated"):
        ServedTables(spark, folder).requests.overwrite(upsert_requests(old_df, new_df))
