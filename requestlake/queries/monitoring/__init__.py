"""Monitoring checks and historical backtests over the clean requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from requestlake.functions.text import complaint_text
from requestlake.operators import backtests, features, monitoring
from requestlake.operators.monitoring import Timespan
from requestlake.plans.monitor import run_monitor
from requestlake.queries.dataset import MONITORED_AT, Dataset
from requestlake.schemas import MONITORED_FLAGS
from requestlake.session import new_run_folder


def monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all checks against the same cutoff, write the report and return its items."""
    requests = _load_requests_with_created_date(
        spark, folder, "complaint_type_norm", *MONITORED_FLAGS
    )
    return run_monitor(requests, new_run_folder(spark), MONITORED_AT).items()


def freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the creation time and age of the latest request."""
    return monitoring.freshness(Dataset(spark, folder).clean(), MONITORED_AT)


def freshness_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Return freshness overall and per agency, to detect stale feeds."""
    return monitoring.freshness_by_agency(Dataset(spark, folder).clean(), MONITORED_AT)


def recent_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cutoff between the baseline and recent periods, and each period's request count."""
    counts, timespan = _compute_period_counts(spark, folder)
    return counts.select(timespan.cutoff.alias("cutoff"), "*")


def volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the recent daily request rate with the baseline rate."""
    return monitoring.volume_check(*_compute_period_counts(spark, folder))


def quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the recent rate of each monitored flag with its baseline rate."""
    counts, _ = _compute_period_counts(spark, folder, flags=MONITORED_FLAGS)
    return monitoring.quality_rates(counts)


def quality_shift_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the change in each flag's rate by agency."""
    counts, _ = _compute_period_counts(spark, folder, ["agency"], MONITORED_FLAGS)
    return monitoring.quality_shift(counts, "agency")


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complaint type's unrounded share of requests in each period."""
    return monitoring.category_shares(_compute_type_counts(spark, folder))


def share_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare baseline and recent shares per complaint type, including types in only one period."""
    return monitoring.compare_shares(_compute_type_counts(spark, folder))


def drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complaint types whose share has drifted, largest change first."""
    return monitoring.detect_drift(
        _load_requests_with_created_date(spark, folder, "complaint_type_norm")
    )


def drift_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Detect borough-level drift that is not visible in the citywide shares."""
    requests = _load_requests_with_created_date(
        spark, folder, "complaint_type_norm", "borough_norm", "flag_sentinel_borough"
    )
    return monitoring.drift_by_borough(requests, Timespan.of(requests))


def volume_alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the volume check on every past day."""
    return backtests.volume_alert_backtest(Dataset(spark, folder).clean())


def drift_alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the drift check on every past day and return alert streaks per complaint type."""
    return backtests.drift_alert_backtest(Dataset(spark, folder).clean())


def quality_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flag's daily and trailing rates as a gap-filled time series."""
    return backtests.quality_daily_series(Dataset(spark, folder).clean())


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the monthly out-of-vocabulary rate of complaint text for the latest saved model."""
    dataset = Dataset(spark, folder)
    texts = dataset.clean().select("file_month", complaint_text().alias("text"))
    return features.vocabulary_coverage(texts, dataset.models().latest().terms)


def _load_requests_with_created_date(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return Dataset(spark, folder).clean_once("created_date", *columns)


def _compute_period_counts(
    spark: SparkSession,
    folder: str,
    group_cols: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> tuple[DataFrame, Timespan]:
    requests = _load_requests_with_created_date(spark, folder, *group_cols, *flags)
    timespan = Timespan.of(requests)
    return monitoring.count_by_period(requests, timespan, group_cols, flags), timespan


def _compute_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    requests = _load_requests_with_created_date(spark, folder, "complaint_type_norm")
    return monitoring.count_by_complaint_type(requests, Timespan.of(requests))
