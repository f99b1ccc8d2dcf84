"""Request counts by complaint type and time, pre-aggregated so drift checks never scan requests."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.functions.numbers import total
from requestlake.functions.times import to_calendar_date
from requestlake.operators.monitoring import (
    AlertThresholds,
    Timespan,
    drift_alerts,
    compare_shares,
)
from requestlake.session import checkpointed
from requestlake.streaming.base import BatchCommitMarker, TableUpdateJob

_TOTALS_SCHEMA = "complaint_type_norm string, n bigint"
_DAILY_SCHEMA = f"day int, {_TOTALS_SCHEMA}"
_TIMESTAMP_COUNTS_SCHEMA = f"{_DAILY_SCHEMA}, created_date timestamp_ntz"
_EPOCH = date(1970, 1, 1)


class TypeCounts:
    """Total and daily counts per complaint type, plus a changelog of count deltas per timestamp.

    The changelog is read for only two days: the last day, to find the latest timestamp, and the
    cutoff day. The baseline is a type's total minus its recent count, so earlier days are not read.
    """

    def __init__(self, job: TableUpdateJob, thresholds: AlertThresholds):
        self._thresholds = thresholds
        self._daily = job.open_table("daily_counts", _DAILY_SCHEMA, key="day")
        self._totals = job.open_table("total_counts", _TOTALS_SCHEMA)
        self._moments = job.open_table(
            "moment_counts", _TIMESTAMP_COUNTS_SCHEMA, key="day"
        )

    def apply(self, changes_df: DataFrame, marker: BatchCommitMarker) -> None:
        """Apply count deltas, where ``n`` is 1 to add a request and -1 to retract it."""
        deltas_df = changes_df.withColumn(
            "day", F.unix_date(to_calendar_date("created_date"))
        )
        if marker.is_missing_from(self._moments):
            timestamp_counts_df = _sum_counts(
                deltas_df, "day", "complaint_type_norm", "created_date"
            )
            self._moments.append(
                self._moments.in_key_order(timestamp_counts_df), marker.notes
            )
        if marker.is_missing_from(self._daily):
            self._daily.merge(deltas_df, _sum_daily_counts, marker.notes)
        if marker.is_missing_from(self._totals):
            combined_df = self._totals.read().unionByName(
                deltas_df, allowMissingColumns=True
            )
            self._totals.overwrite(
                _sum_counts(combined_df, "complaint_type_norm"), marker.notes
            )

    def newest(self) -> datetime | None:
        """Return the latest creation timestamp with a nonzero net count."""
        net_counts_df = _sum_counts(
            self._moments_of(self._daily.greatest_key()), "created_date"
        )
        return net_counts_df.agg(F.max("created_date")).collect()[0][0]

    def alerts(self, end_time: datetime | None) -> DataFrame:
        """Return the drift alerts for the period ending at ``end_time``."""
        span = Timespan(None, end_time, self._thresholds)
        recent_days = self._thresholds.recent_days
        cutoff_day = (
            (end_time.date() - timedelta(recent_days) - _EPOCH).days if end_time else 0
        )
        recent_files = self._daily.files_within([(cutoff_day + 1, math.inf)])
        full_days_df = self._daily.read_files(recent_files).filter(
            F.col("day") > cutoff_day
        )
        cutoff_day_df = self._moments_of(cutoff_day).filter(
            F.col("created_date") >= span.cutoff
        )
        recent_df = (
            cutoff_day_df.drop("created_date")
            .union(full_days_df)
            .withColumnRenamed("n", "recent")
        )
        recent_count = total("recent")
        counts_df = (
            self._totals.read()
            .unionByName(recent_df, allowMissingColumns=True)
            .groupBy("complaint_type_norm")
            .agg(
                (total("n") - recent_count).alias("baseline_n"),
                recent_count.alias("recent_n"),
            )
            .filter("baseline_n + recent_n > 0")
        )
        return drift_alerts(compare_shares(checkpointed(counts_df)), self._thresholds)

    def _moments_of(self, day: int | None) -> DataFrame:
        files = self._moments.files_within([] if day is None else [(day, day)])
        return self._moments.read_files(files).filter(F.col("day") == day)


def _sum_daily_counts(rows: DataFrame) -> DataFrame:
    return _sum_counts(rows, "day", "complaint_type_norm")


def _sum_counts(rows: DataFrame, *group_columns: str) -> DataFrame:
    return rows.groupBy(*group_columns).agg(F.sum("n").alias("n")).filter("n != 0")
