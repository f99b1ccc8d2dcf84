"""Freshness, volume, quality and drift checks comparing a recent period with all earlier data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName, as_column
from requestlake.functions.numbers import (
    exact,
    percent,
    rounded_percent,
    rounded_ratio,
    total,
)
from requestlake.functions.times import (
    SECONDS_PER_DAY,
    to_calendar_date,
    days,
    timestamp_ntz_literal,
    seconds_between,
)
from requestlake.schemas import MONITORED_FLAGS
from requestlake.session import checkpointed

PERIODS = ("baseline", "recent")
SHARE_DIGITS = 3

_MICROSECONDS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class AlertThresholds:
    """Length of the recent period and the minimum changes that trigger an alert.

    A complaint type drifts if its share changes by ``drift_points`` percentage points *and* by
    ``drift_fraction`` of its baseline share. The absolute threshold alone would alert on minor
    fluctuations in common types, and the relative threshold alone on noise in rare ones.
    """

    recent_days: int = 30
    volume_fraction: float = 0.25
    drift_points: float = 1.0
    drift_fraction: float = 0.25


DEFAULT_THRESHOLDS = AlertThresholds()


@dataclass(frozen=True)
class Timespan:
    """The oldest and newest creation times. Periods are based on event time, not wall-clock time."""

    oldest: datetime | None
    newest: datetime | None
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS

    @classmethod
    def of(
        cls, requests: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
    ) -> "Timespan":
        """Compute the time span of ``requests``. Both bounds are ``None`` if it is empty."""
        (bounds,) = requests.agg(F.min("created_date"), F.max("created_date")).collect()
        return cls(*bounds, thresholds)

    @property
    def cutoff(self) -> Column:
        """The inclusive start of the recent period."""
        return timestamp_ntz_literal(self.newest) - days(self.thresholds.recent_days)


def age_in_days(timestamp: ColumnOrName, now: datetime) -> Column:
    """Return the days from ``timestamp`` to ``now``, to two decimals. Negative for future dates."""
    elapsed_micros = (
        seconds_between(timestamp, timestamp_ntz_literal(now))
        * _MICROSECONDS_PER_SECOND
    )
    micros_per_day = F.lit(SECONDS_PER_DAY * _MICROSECONDS_PER_SECOND)
    return F.when(
        elapsed_micros.isNotNull(), rounded_ratio(elapsed_micros, micros_per_day, 2)
    )


def freshness(requests: DataFrame, now: datetime) -> DataFrame:
    """Return the latest creation time and its age in days."""
    latest = requests.agg(F.max("created_date").alias("newest_record"))
    return latest.withColumn("age_days", age_in_days("newest_record", now))


def freshness_by_agency(requests: DataFrame, now: datetime) -> DataFrame:
    """Return freshness per agency and overall, so that a single stalled feed is visible."""
    agency_stats = requests.groupBy("agency").agg(
        F.count("*").alias("n"), F.max("created_date").alias("newest_record")
    )
    overall = agency_stats.agg(
        total("n").alias("n"), F.max("newest_record").alias("newest_record")
    )
    return (
        agency_stats.select(F.lit("agency").alias("scope"), "*")
        .unionByName(
            overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
        )
        .withColumn("age_days", age_in_days("newest_record", now))
    )


def count_by_period(
    requests: DataFrame,
    span: Timespan,
    by: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Count total and flagged requests for both periods in a single pass.

    The output columns ``<period>_n`` and ``<period>_<flag>`` are the input to every check below.
    """
    is_recent = F.col("created_date") >= span.cutoff
    count_aggs = []
    for period, in_period in zip(PERIODS, (~is_recent, is_recent), strict=True):
        count_aggs.append(F.count_if(in_period).alias(f"{period}_n"))
        count_aggs += [
            F.count_if(in_period & F.col(flag)).alias(f"{period}_{flag}")
            for flag in flags
        ]
    return requests.groupBy(*by).agg(*count_aggs)


def volume_change(
    baseline_days: ColumnOrName, thresholds: AlertThresholds
) -> tuple[Column, Column, Column]:
    """Return the relative daily rate change as exact numerator and denominator, and an alert flag."""
    expected = exact("baseline_n") * thresholds.recent_days
    delta = exact("recent_n") * as_column(baseline_days).cast("int") - expected
    threshold = F.lit(str(thresholds.volume_fraction)).cast("decimal(9,6)")
    return (
        delta,
        expected,
        (expected > 0) & (F.abs(delta) >= exact(expected) * threshold),
    )


def volume_check(counts: DataFrame, span: Timespan) -> DataFrame:
    """Compare the recent daily rate with the baseline rate. Never alerts on an empty baseline."""
    calendar_days = F.datediff(
        to_calendar_date(span.cutoff),
        to_calendar_date(timestamp_ntz_literal(span.oldest)),
    )
    baseline_days = F.greatest(calendar_days, F.lit(1))
    delta, expected, alert = volume_change(baseline_days, span.thresholds)
    recent_rate = F.col("recent_n") / span.thresholds.recent_days
    return _period_totals(counts).select(
        span.cutoff.alias("cutoff"),
        F.bround(recent_rate).cast("long").alias("recent_daily_rate"),
        F.bround(F.col("baseline_n") / baseline_days)
        .cast("long")
        .alias("baseline_daily_rate"),
        rounded_ratio(delta, expected, 4).alias("change_fraction"),
        alert.alias("alert"),
    )


def quality_rates(
    counts: DataFrame, flags: Sequence[str] = MONITORED_FLAGS
) -> DataFrame:
    """Return the percentage of requests with each quality flag set, per period."""

    def flagged_pct(period: str) -> Column:
        return rounded_percent(f"{period}_flagged", f"{period}_n", SHARE_DIGITS)

    return _unpivot_flags(_period_totals(counts, flags), flags).select(
        "flag_name",
        flagged_pct("recent").alias("recent_pct"),
        flagged_pct("baseline").alias("baseline_pct"),
    )


def quality_shift(
    counts: DataFrame, by: str, flags: Sequence[str] = MONITORED_FLAGS
) -> DataFrame:
    """Return each group's flag rates and its excess flagged count relative to its baseline rate."""
    expected = F.col("recent_n") * F.try_divide("baseline_flagged", "baseline_n")
    return _unpivot_flags(
        counts.filter("baseline_n > 0 AND recent_n > 0"), flags
    ).select(
        by,
        "flag_name",
        "recent_n",
        percent("recent_flagged", "recent_n").alias("recent_pct"),
        percent("baseline_flagged", "baseline_n").alias("baseline_pct"),
        (F.col("recent_flagged") - expected).alias("excess_flagged"),
    )


def count_by_complaint_type(
    requests: DataFrame, span: Timespan, flags: Sequence[str] = ()
) -> DataFrame:
    """Count both periods by complaint type and checkpoint the result for reuse across checks."""
    return checkpointed(count_by_period(requests, span, ["complaint_type_norm"], flags))


def category_shares(counts: DataFrame) -> DataFrame:
    """Return each complaint type's unrounded percentage share of each period in which it occurs."""
    period_structs = [
        F.struct(
            F.lit(period).alias("period"),
            F.col(f"{period}_n").alias("n"),
            percent(f"{period}_n", f"totals.{period}_n").alias("share_pct"),
        )
        for period in PERIODS
    ]
    return (
        _add_totals(counts)
        .select(
            F.col("complaint_type_norm").alias("complaint_type"),
            F.inline(F.array(*period_structs)),
        )
        .filter("n > 0")
    )


def compare_shares(counts: DataFrame) -> DataFrame:
    """Return each complaint type's rounded baseline and recent shares, using 0 where it is absent."""
    return _rounded_shares(_add_totals(counts))


def is_drifting(thresholds: AlertThresholds) -> Column:
    """Check the change from rounded ``baseline_share`` to ``recent_share`` against both thresholds."""
    abs_change = F.abs(F.col("recent_share") - F.col("baseline_share"))
    rel_change = F.coalesce(
        F.try_divide(abs_change, "baseline_share"), F.lit(float("inf"))
    )
    return (abs_change >= thresholds.drift_points) & (
        rel_change >= thresholds.drift_fraction
    )


def share_change() -> Column:
    """Return the recent share minus the baseline share, in percentage points."""
    return F.round(F.col("recent_share") - F.col("baseline_share"), SHARE_DIGITS)


def drift_alerts(
    shares: DataFrame,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Filter a share comparison to the drifting complaint types, largest absolute change first."""
    return (
        shares.filter(is_drifting(thresholds))
        .select(
            *by,
            "complaint_type",
            F.col("baseline_share").alias("baseline_share_pct"),
            F.col("recent_share").alias("recent_share_pct"),
            share_change().alias("change_points"),
        )
        .orderBy(*by, F.abs("change_points").desc(), "complaint_type")
    )


def detect_drift(
    requests: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the full drift check. Scans ``requests`` twice, reading only creation time and type."""
    counts = count_by_complaint_type(requests, Timespan.of(requests, thresholds))
    return drift_alerts(compare_shares(counts), thresholds)


def drift_by_borough(requests: DataFrame, span: Timespan) -> DataFrame:
    """Run the drift check for each non-sentinel borough that has requests in both periods."""
    with_borough = requests.filter(~F.col("flag_sentinel_borough"))
    counts = checkpointed(
        count_by_period(with_borough, span, ["borough_norm", "complaint_type_norm"])
    )
    period_sums = F.struct(
        *(F.sum(f"{period}_n").alias(f"{period}_n") for period in PERIODS)
    )
    borough_totals = (
        counts.groupBy("borough_norm")
        .agg(period_sums.alias("totals"))
        .filter("totals.baseline_n > 0 AND totals.recent_n > 0")
    )
    shares = _rounded_shares(
        counts.join(borough_totals, "borough_norm"), by=["borough_norm"]
    )
    return drift_alerts(shares, span.thresholds, by=["borough_norm"])


def _period_totals(counts: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    count_cols = [
        f"{period}_{suffix}" for period in PERIODS for suffix in ("n", *flags)
    ]
    return counts.agg(*(total(name).alias(name) for name in count_cols))


def _add_totals(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "totals", _period_totals(counts).select(F.struct("*")).scalar()
    )


def _rounded_shares(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    share_cols = [
        rounded_percent(f"{period}_n", f"totals.{period}_n", SHARE_DIGITS).alias(
            f"{period}_share"
        )
        for period in PERIODS
    ]
    complaint_type = F.col("complaint_type_norm").alias("complaint_type")
    return counts.select(*by, complaint_type, "baseline_n", "recent_n", *share_cols)


def _unpivot_flags(counts: DataFrame, flags: Sequence[str]) -> DataFrame:
    flag_structs = [
        F.struct(
            F.lit(flag).alias("flag_name"),
            *(
                F.col(f"{period}_{flag}").alias(f"{period}_flagged")
                for period in PERIODS
            ),
        )
        for flag in flags
    ]
    return counts.select("*", F.inline(F.array(*flag_structs)))
