"""Tests for monitoring checks at their alert thresholds and for the observability report."""

from datetime import date, datetime, timedelta

import pytest

from requestlake.errors import NoDataError
from requestlake.frames import create_local_df
from requestlake.operators import backtests, monitoring
from requestlake.operators.monitoring import AlertThresholds, Timespan
from requestlake.plans.monitor import run_monitor
from requestlake.queries.dataset import MONITORED_AT, Dataset
from requestlake.schemas import MONITORED_FLAGS
from tests.support import (
    collect_dicts,
    expected,
    read_report,
    make_requests_df,
    collect_sorted_tuples,
)

LATEST_CREATED_DATE = datetime(2025, 3, 31, 12)
CUTOFF = datetime(2025, 3, 1, 12)


def make_requests_created_at(spark, counts):
    requests = (
        {"created_date": created_date, "complaint_type_norm": complaint_type}
        for created_date, complaint_type, count in counts
        for _ in range(count)
    )
    return make_requests_df(spark, *requests)


@pytest.mark.parametrize(
    ("recent", "baseline", "wanted"),
    [
        (75, 20, (2, 2, 0.25, True)),
        (74, 20, (2, 2, 0.2333, False)),
        (45, 20, (2, 2, -0.25, True)),
        (105, 0, (4, 0, 0.0, False)),
    ],
)
def test_volume_alerts_at_25_percent_change_in_either_direction(
    spark, recent, baseline, wanted
):
    ten_calendar_days_before_cutoff = datetime(2025, 2, 19, 23, 59)
    counts = [
        (LATEST_CREATED_DATE, "", 1),
        (CUTOFF, "", recent - 1),
        (ten_calendar_days_before_cutoff, "", baseline),
    ]
    requests = make_requests_created_at(spark, counts)
    span = Timespan.of(requests)
    result_df = monitoring.volume_check(
        monitoring.count_by_period(requests, span), span
    )
    assert collect_sorted_tuples(result_df) == [(CUTOFF, *wanted)]


def test_drift_alerts_require_both_thresholds_and_sort_by_largest_change(spark):
    share_rows = [
        ("A", 4, 5),
        ("B", 0, 1),
        ("C", 3, 0),
        ("large", 40, 42),
        ("tiny", 0.01, 0.9),
    ]
    shares_df = create_local_df(
        spark,
        share_rows,
        "complaint_type string, baseline_share double, recent_share double",
    )
    assert [
        row.complaint_type for row in monitoring.drift_alerts(shares_df).collect()
    ] == list("CAB")
    assert (
        monitoring.drift_alerts(shares_df, AlertThresholds(drift_fraction=0.05)).count()
        == 4
    )


def test_freshness_reports_negative_age_for_future_date(spark):
    requests = make_requests_created_at(spark, [(LATEST_CREATED_DATE, "", 1)])
    now = LATEST_CREATED_DATE - timedelta(seconds=432)
    assert collect_sorted_tuples(monitoring.freshness(requests, now)) == [
        (LATEST_CREATED_DATE, -0.01)
    ]


def test_drift_backtest_skips_long_gaps_without_requests(spark):
    requests = make_requests_created_at(
        spark, [(datetime(1, 1, 1), "OLD", 1), (LATEST_CREATED_DATE, "NEW", 1)]
    )
    day = date(2025, 3, 31)
    backtest_df = backtests.drift_alert_backtest(requests)
    assert collect_sorted_tuples(backtest_df) == [
        ("NEW", day, day, 1, 100.0),
        ("OLD", day, day, 1, -100.0),
    ]


def test_report_contains_all_checks(spark, tiny, folder):
    run = run_monitor(Dataset(spark, tiny).clean(), folder, MONITORED_AT)
    report = read_report(run.report_path)
    (expected_volume,) = collect_dicts(expected(tiny, "volume_check"))
    expected_drift = collect_dicts(expected(tiny, "drift_alerts"))
    expected_drift.sort(
        key=lambda alert: (-abs(alert["change_points"]), alert["complaint_type"])
    )

    sections = [
        "run_at",
        "recent_window_start",
        "freshness",
        "volume",
        "quality",
        "drift",
    ]
    assert list(report) == sections
    assert datetime.fromisoformat(report["recent_window_start"]) == expected_volume.pop(
        "cutoff"
    )
    assert report["volume"] == expected_volume
    assert set(report["quality"]) == set(MONITORED_FLAGS)
    assert report["drift"] == expected_drift != []


def test_monitor_raises_on_empty_input(spark, folder):
    with pytest.raises(NoDataError):
        run_monitor(make_requests_df(spark), folder, MONITORED_AT)
