"""Stage 5: run all health checks against a shared cutoff and write the observability report."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.errors import NoDataError
from requestlake.functions.times import timestamp_ntz_literal
from requestlake.operators import monitoring
from requestlake.operators.monitoring import (
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    Timespan,
)
from requestlake.schemas import MONITORED_FLAGS
from requestlake.session import checkpointed
from requestlake.sources.reports import collect_json_object, write_report


@dataclass(frozen=True)
class MonitorRun:
    """The report as one nested row, the time span that determined its cutoff and its path."""

    report: DataFrame
    span: Timespan
    report_path: str

    def items(self) -> DataFrame:
        """Flatten the report into one row per checked item, for use in dashboards."""
        volume = F.col("volume")
        rates = volume.baseline_daily_rate, volume.recent_daily_rate
        check_result = volume.change_fraction, volume.alert
        volume_item = _build_report_item(
            "volume", F.lit("daily_rate"), *rates, *check_result
        )
        quality_items = F.transform(
            F.map_entries("quality"),
            lambda flag: _build_report_item(
                "quality", flag.key, flag.value.baseline_pct, flag.value.recent_pct
            ),
        )

        def build_drift_item(alert: Column) -> Column:
            shares = alert.baseline_share_pct, alert.recent_share_pct
            return _build_report_item(
                "drift", alert.complaint_type, *shares, alert.change_points, True
            )

        items = F.concat(
            F.array(volume_item), quality_items, F.transform("drift", build_drift_item)
        )
        return self.report.select(F.inline(items), "recent_window_start", "freshness.*")


def run_monitor(
    requests: DataFrame,
    report_folder: str,
    now: datetime,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    flags: Sequence[str] = MONITORED_FLAGS,
) -> MonitorRun:
    """Run the freshness, volume, quality and drift checks, and write the report.

    Scans ``requests`` twice: once for the cutoff, and once for the counts shared by all checks.
    """
    span = Timespan.of(requests, thresholds)
    if span.newest is None:
        raise NoDataError("There are no clean requests to monitor.")
    counts = monitoring.count_by_complaint_type(requests, span, flags)

    latest_ts = timestamp_ntz_literal(span.newest)
    age_days = monitoring.age_in_days(latest_ts, now)
    quality = monitoring.quality_rates(counts, flags).agg(
        collect_json_object(F.col("flag_name"), F.struct("recent_pct", "baseline_pct"))
    )
    # Shares sum to 100, so the absolute threshold keeps the collected list of alerts small.
    alerts = monitoring.drift_alerts(monitoring.compare_shares(counts), thresholds)
    sortable_alert = F.struct(
        -F.abs("change_points"), F.struct(*alerts.columns).alias("alert")
    )
    drift = alerts.agg(F.sort_array(F.collect_list(sortable_alert))["alert"])
    volume = monitoring.volume_check(counts, span)
    report = checkpointed(
        volume.select(
            F.col("cutoff").alias("recent_window_start"),
            F.struct(
                latest_ts.alias("newest_record"), age_days.alias("age_days")
            ).alias("freshness"),
            F.struct(*volume.drop("cutoff").columns).alias("volume"),
            quality.scalar().alias("quality"),
            drift.scalar().alias("drift"),
        )
    )
    return MonitorRun(
        report, span, write_report(report, report_folder, "observability")
    )


def _build_report_item(
    section: str,
    name: Column,
    baseline: Column,
    recent: Column,
    change=None,
    alert=None,
):
    return F.struct(
        F.lit(section).alias("section"),
        name.alias("item"),
        baseline.cast("double").alias("baseline_value"),
        recent.cast("double").alias("recent_value"),
        F.lit(change).cast("double").alias("change_value"),
        F.lit(alert).cast("boolean").alias("alert"),
    )
