"""Tests that approximate results are within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from requestlake.operators.sketches import TAIL_QUANTILES
from requestlake.plans.key_summaries import KeySummaries
from requestlake.queries import estimates
from tests.support import (
    collect_dicts,
    expected,
    make_raw_df,
    run_duckdb_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["small", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_distinct_keys(spark, dataset):
    keys_by_month = defaultdict(list)
    cumulative_keys = set()
    sql = "SELECT file_month, unique_key FROM raw_requests WHERE unique_key IS NOT NULL"
    for month, key in collect_sorted_tuples(run_duckdb_sql(dataset, sql)):
        keys_by_month[month].append(key)
    rows = collect_sorted_tuples(estimates.approx_distinct_keys(spark, dataset))
    assert [row[0] for row in rows] == sorted(keys_by_month)
    for month, record_count, monthly_estimate, cumulative_estimate in rows:
        cumulative_keys |= set(keys_by_month[month])
        assert record_count == len(keys_by_month[month])
        assert (monthly_estimate, cumulative_estimate) == pytest.approx(
            (len(set(keys_by_month[month])), len(cumulative_keys)), rel=0.02
        )


def test_monthly_sketches_are_merged_across_runs(spark, folder):
    for month, keys in {"202501": ("", "a", "a"), "202502": ("a", "b", None)}.items():
        raw_df = make_raw_df(
            spark, *({"file_month": month, "unique_key": key} for key in keys)
        )
        KeySummaries(spark, folder).summarize_months(raw_df)
    estimates_df = KeySummaries(spark, folder).distinct_keys()
    assert collect_sorted_tuples(estimates_df) == [
        ("202501", 3, 2, 2),
        ("202502", 2, 2, 3),
    ]


def test_seen_keys(spark, dataset):
    known_keys = {
        key
        for (key,) in collect_sorted_tuples(
            expected(dataset, "dedup_keep_first"), "unique_key"
        )
    }
    portal_keys = run_duckdb_sql(
        dataset, "SELECT DISTINCT unique_key FROM portal_requests"
    ).drop_null()
    results = collect_sorted_tuples(estimates.approx_seen_keys(spark, dataset))
    assert [(key,) for key, _ in results] == collect_sorted_tuples(portal_keys)
    assert all(seen for key, seen in results if key in known_keys)
    false_positive_flags = [seen for key, seen in results if key not in known_keys]
    assert sum(false_positive_flags) <= 0.015 * len(false_positive_flags)


def test_key_filter_size_and_false_positive_rate_stay_low_for_many_keys(spark, folder):
    def make_keys_df(start):
        ids_df = spark.range(start, start + 200_000)
        return ids_df.selectExpr("string(id) AS unique_key", "'' AS created_date")

    summaries = KeySummaries(spark, folder)
    summaries.summarize_claims(make_keys_df(0))
    assert (
        100_000
        <= summaries.screen(make_keys_df(100_000)).filter("maybe_seen").count()
        <= 101_000
    )
    assert (
        sum(path.stat().st_size for path in Path(folder).rglob("*.parquet"))
        < 2 * 200_000
    )


def test_resolution_quantiles(spark, dataset):
    durations = defaultdict(list)
    for row in collect_dicts(expected(dataset, "clean_requests")):
        if row["closed_date"] and row["closed_date"] >= row["created_date"]:
            hours = (row["closed_date"] - row["created_date"]) / timedelta(hours=1)
            durations[row["agency"], f"{row['created_date']:%Y%m}"].append(hours)
    rows = collect_dicts(estimates.approx_resolution_quantiles(spark, dataset))
    assert len(rows) == len(durations)
    for row in rows:
        sorted_hours = sorted(durations[row["agency"], row["created_month"]])
        assert row["n"] == len(sorted_hours)
        for name, quantile in TAIL_QUANTILES.items():
            min_rank = bisect_left(sorted_hours, row[name] - 1e-9) + 1
            max_rank = bisect_right(sorted_hours, row[name] + 1e-9)
            tolerance = 0.005 * len(sorted_hours) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_hours)
                <= max_rank + tolerance
            )


def test_frequent_texts(spark, dataset):
    text_pairs = collect_sorted_tuples(
        expected(dataset, "normalize_text"), "complaint_type_norm", "descriptor_norm"
    )
    counts = Counter(" ".join(pair).strip() for pair in text_pairs)
    n = len(text_pairs)
    results = collect_sorted_tuples(estimates.approx_frequent_texts(spark, dataset))
    assert {text for text in counts if counts[text] >= 0.005 * n} <= {
        row[0] for row in results
    }
    for text, estimate, total in results:
        assert counts[text] >= 0.004 * n and abs(estimate - counts[text]) <= 0.001 * n
        assert total == n
