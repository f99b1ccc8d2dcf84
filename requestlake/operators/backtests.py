"""Backtests that replay the monitoring checks for every historical day.

Requests are pre-aggregated by day, so the size of every window depends on the date range rather
than on the number of requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.numbers import percent, rounded_percent
from requestlake.functions.times import to_calendar_date
from requestlake.operators.monitoring import (
    DEFAULT_THRESHOLDS,
    SHARE_DIGITS,
    AlertThresholds,
    is_drifting,
    share_change,
    volume_change,
)
from requestlake.schemas import FLAG_COLUMNS
from requestlake.session import checkpointed


def daily_counts(requests: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Count total and per-flag requests by day, zero-filling gaps in the date range."""
    agg_exprs = [
        F.count("*").alias("n"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    ]
    counts = requests.groupBy(to_calendar_date("created_date").alias("day")).agg(
        *agg_exprs
    )
    return _fill_missing_days(counts)


def volume_alert_backtest(
    requests: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate the volume check for each day that has a full recent period and a baseline."""
    days_elapsed = F.datediff("day", F.min("day").over(Window.orderBy("day")))
    recent_n, baseline_n = _period_sums("n", thresholds.recent_days)
    delta, expected, alert = volume_change("baseline_days", thresholds)
    return (
        daily_counts(requests)
        .select(
            F.col("day").alias("run_day"),
            recent_n.alias("recent_n"),
            baseline_n.alias("baseline_n"),
            (days_elapsed - (thresholds.recent_days - 1))
            .cast("long")
            .alias("baseline_days"),
        )
        .filter("baseline_days > 0")
        .withColumns(
            {
                "change_fraction": delta.cast("double") / expected.cast("double"),
                "alert": alert,
            }
        )
    )


def quality_daily_series(
    requests: DataFrame,
    flags: Sequence[str] = FLAG_COLUMNS,
    trailing_days: int = DEFAULT_THRESHOLDS.recent_days,
) -> DataFrame:
    """Compute each flag's daily rate and its request-weighted rate over a trailing window."""
    trailing_n, _ = _period_sums("n", trailing_days, "flag_name")
    trailing_flagged, _ = _period_sums("flagged", trailing_days, "flag_name")
    return (
        daily_counts(requests, flags)
        .unpivot(["day", "n"], list(flags), "flag_name", "flagged")
        .select(
            F.col("day").alias("created_day"),
            "flag_name",
            "n",
            "flagged",
            percent("flagged", "n").alias("daily_pct"),
            percent(trailing_flagged, trailing_n).alias("trailing_pct"),
        )
    )


def drift_alert_backtest(
    requests: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find each complaint type's runs of consecutive days that would have raised a drift alert."""
    alerts = (
        _compute_daily_shares(requests, thresholds)
        .filter(is_drifting(thresholds))
        .withColumn("change", share_change())
    )
    # Gaps and islands: the day minus the row number is constant within a run of consecutive days.
    row_num = F.row_number().over(Window.partitionBy("complaint_type").orderBy("day"))
    return (
        alerts.withColumn("run", F.date_sub("day", row_num))
        .groupBy("complaint_type", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("alert_days"),
            F.min_by("change", F.struct(-F.abs("change"), "day")).alias(
                "peak_change_points"
            ),
        )
        .drop("run")
    )


def _compute_daily_shares(
    requests: DataFrame, thresholds: AlertThresholds
) -> DataFrame:
    """Compute baseline and recent shares per backtest day for each type that could alert."""
    recent_days = thresholds.recent_days
    counts = checkpointed(
        requests.groupBy(
            F.col("complaint_type_norm").alias("complaint_type"),
            to_calendar_date("created_date").alias("day"),
        ).agg(F.count("*").alias("n"))
    )
    daily_totals = counts.groupBy("day").agg(F.sum("n").alias("day_n"))
    recent_total, baseline_total = _period_sums("day_n", recent_days)
    run_days = (
        _fill_missing_days(daily_totals, reach=recent_days)
        .select(
            "day",
            recent_total.alias("recent_all"),
            baseline_total.alias("baseline_all"),
        )
        .filter("baseline_all > 0")
    )

    # A multi-day share never exceeds the highest daily share, so a type that stays below the
    # absolute threshold every day cannot alert. This prunes the long tail of rare spellings.
    min_share = thresholds.drift_points - 10**-SHARE_DIGITS
    candidate_types = (
        counts.join(daily_totals, "day")
        .filter(percent("n", "day_n") >= min_share)
        .select("complaint_type")
        .distinct()
    )
    calendar = run_days.agg(F.collect_list(F.struct("*"))).scalar()
    date_spine = candidate_types.withColumn("calendar", calendar).select(
        "complaint_type", F.inline("calendar")
    )
    recent_n, baseline_n = _period_sums("n", recent_days, "complaint_type")
    return (
        counts.join(candidate_types, "complaint_type", "left_semi")
        .unionByName(date_spine, allowMissingColumns=True)
        .withColumns({"recent_n": recent_n, "baseline_n": baseline_n})
        .filter(F.isnotnull("recent_all"))
        .select(
            "complaint_type",
            "day",
            rounded_percent("baseline_n", "baseline_all", SHARE_DIGITS).alias(
                "baseline_share"
            ),
            rounded_percent("recent_n", "recent_all", SHARE_DIGITS).alias(
                "recent_share"
            ),
        )
    )


def _period_sums(
    count_col: str, recent_days: int, *partition_cols: str
) -> tuple[Column, Column]:
    """Sum a column over the trailing window ending on each row's day, and over all earlier days."""
    window = Window.partitionBy(*partition_cols).orderBy(F.unix_date("day"))
    recent = F.sum(count_col).over(
        window.rangeBetween(1 - recent_days, Window.currentRow)
    )
    recent = F.coalesce(recent, F.lit(0))
    return recent, F.coalesce(F.sum(count_col).over(window), F.lit(0)) - recent


def _fill_missing_days(counts: DataFrame, reach: int | None = None) -> DataFrame:
    """Zero-fill missing days. If ``reach`` is set, each row expands to at most that many days."""
    count_cols = [name for name in counts.columns if name != "day"]
    gap = F.coalesce(
        F.datediff(F.lead("day").over(Window.orderBy("day")), "day"), F.lit(1)
    )
    num_days = gap if reach is None else F.least(gap, F.lit(reach))
    return (
        counts.withColumn("length", num_days)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .select(
            F.date_add("day", F.col("step")).alias("day"),
            *(
                F.when(F.col("step") == 0, F.col(c)).otherwise(0).alias(c)
                for c in count_cols
            ),
        )
    )
