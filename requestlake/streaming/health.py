"""Streaming jobs that monitor volume, data quality and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from requestlake.functions.numbers import percent
from requestlake.functions.text import normalize_text
from requestlake.functions.times import to_calendar_date, days, parse_timestamp
from requestlake.operators.monitoring import DEFAULT_THRESHOLDS, AlertThresholds
from requestlake.operators.validation import (
    DEFAULT_RULES,
    LANDING_ORDER,
    ValidationRules,
    standardize_records,
    drop_missing_required,
    drop_unparseable,
    deduplicate_by_key,
)
from requestlake.schemas import MONITORED_FLAGS
from requestlake.session import checkpointed
from requestlake.sources.clean_layer import Contest
from requestlake.streaming.base import BatchCommitMarker, TableUpdateJob
from requestlake.streaming.type_counts import TypeCounts

_RATE_COLUMN_BY_FLAG = {flag: flag.replace("flag_", "pct_") for flag in MONITORED_FLAGS}

_VOLUME_SCHEMA = "created_day date, agency string, records bigint, n bigint, newest_record timestamp_ntz"
_SEEN_KEYS_SCHEMA = "created_day date, agency string, unique_key string"
_RATES_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, n bigint, "
    + ", ".join(f"{name} double" for name in _RATE_COLUMN_BY_FLAG.values())
)
_KEY_OWNERS_SCHEMA = (
    "unique_key string, created_date timestamp_ntz, complaint_type_norm string, "
    "source_file string, source_pos bigint"
)
_ALERTS_SCHEMA = (
    "complaint_type string, baseline_share_pct double, recent_share_pct double, "
    "change_points double"
)


class DailyVolumeTracker(TableUpdateJob):
    """Counts raw records and exact distinct keys by creation date and agency.

    Seen keys are stored sorted, so a batch reads only the files whose key ranges overlap its keys.
    Likewise, it rewrites only the count files that overlap its dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self.open_table(
            "counts", f"day int, {_VOLUME_SCHEMA}", key="day"
        )
        self._seen = self.open_table("seen", _SEEN_KEYS_SCHEMA, key="unique_key")

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        # Commit the seen keys last so that a replayed batch reads the same state.
        if not marker.is_missing_from(self._seen):
            return
        incoming_df = checkpointed(
            batch_df.withColumn("created", parse_timestamp("created_date"))
            .dropna(subset=["unique_key", "created"])
            .groupBy(
                to_calendar_date("created").alias("created_day"), "agency", "unique_key"
            )
            .agg(F.count("*").alias("records"), F.max("created").alias("newest_record"))
        )
        unseen_df = (
            self._not_yet_seen(incoming_df) if self._seen.exists() else incoming_df
        )
        if marker.is_missing_from(self._counts):
            new_keys_df = unseen_df.select("created_day", "agency", F.lit(1).alias("n"))
            changes_df = incoming_df.unionByName(new_keys_df, allowMissingColumns=True)
            self._counts.merge(changes_df, _aggregate_daily_volumes, marker.notes)
        self._seen.append(self._seen.in_key_order(unseen_df), marker.notes)

    def result(self) -> DataFrame:
        return self._counts.read().drop("day")

    def _not_yet_seen(self, incoming_df: DataFrame) -> DataFrame:
        seen_df = self._seen.with_keys_of(incoming_df)
        join_key = F.struct("created_day", "agency", "unique_key").alias("entry")
        seen_keys_df = seen_df.select(join_key).hint("merge")
        return checkpointed(
            incoming_df.select("*", join_key).join(seen_keys_df, "entry", "left_anti")
        )


class QualityRateTracker(TableUpdateJob):
    """Tracks quality flag rates of portal rows over sliding windows that start at each midnight.

    Rows are pre-aggregated by day, so the streaming state is one row per day. The daily aggregates
    are then exploded into their windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = DEFAULT_THRESHOLDS.recent_days,
        rules: ValidationRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self._rates = self.open_table("rates", _RATES_SCHEMA)
        self._period_days = window_days
        self._rules = rules

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        daily_df = (
            drop_unparseable(
                standardize_records(stream_df, now=None, rules=self._rules)
            )
            .groupBy(to_calendar_date("created_date").alias("day"))
            .agg(
                F.count("*").alias("n"),
                *(F.count_if(flag).alias(flag) for flag in _RATE_COLUMN_BY_FLAG),
            )
        )
        return super().writer(daily_df).outputMode("complete")

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        window_starts = F.sequence(F.date_sub("day", self._period_days - 1), "day")
        rates_df = (
            batch_df.withColumn("start", F.explode(window_starts))
            .groupBy(F.col("start").cast("timestamp_ntz").alias("window_start"))
            .agg(
                F.sum("n").alias("n"),
                *(
                    percent(F.sum(flag), F.sum("n")).alias(name)
                    for flag, name in _RATE_COLUMN_BY_FLAG.items()
                ),
            )
            .withColumn("window_end", F.col("window_start") + days(self._period_days))
        )
        self._rates.overwrite(rates_df, marker.notes)

    def result(self) -> DataFrame:
        return self._rates.read()


class DriftMonitor(TableUpdateJob):
    """Incrementally maintains drift alerts that match a full recompute over all raw records.

    A late record can supersede the stored row for its key, and requests move between the recent
    and baseline periods as the cutoff shifts. Each key's creation time and complaint type are
    therefore stored, so that a superseded row can be retracted from the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self._claims = self.open_table("claims", _KEY_OWNERS_SCHEMA, key="unique_key")
        self._alerts = self.open_table("alerts", _ALERTS_SCHEMA)
        self._counts = TypeCounts(self, thresholds)

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        if marker.is_missing_from(self._claims):
            incoming_df = deduplicate_by_key(drop_missing_required(batch_df)).select(
                "unique_key",
                parse_timestamp("created_date").alias("created_date"),
                normalize_text("complaint_type").alias("complaint_type_norm"),
                *LANDING_ORDER,
            )
            # Commit the upsert after the counts so that a replayed batch computes the same changes.
            upsert = Contest(self._claims, incoming_df)
            self._counts.apply(upsert.changes(), marker)
            upsert.settle(marker.notes)
        self._alerts.overwrite(self._counts.alerts(self._counts.newest()), marker.notes)

    def result(self) -> DataFrame:
        return self._alerts.read()


def _aggregate_daily_volumes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(
        F.unix_date("created_day").alias("day"), "created_day", "agency"
    ).agg(
        F.sum("records").alias("records"),
        F.sum("n").alias("n"),
        F.max("newest_record").alias("newest_record"),
    )
