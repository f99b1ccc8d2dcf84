"""Streaming upserts that keep one row per request key, regardless of arrival order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.functions.text import normalize_text
from requestlake.functions.times import parse_timestamp
from requestlake.operators.validation import DEFAULT_RULES, ValidationRules, claims
from requestlake.sources.clean_layer import CleanLayer, Contest
from requestlake.streaming.base import BatchCommitMarker, TableUpdateJob

_STATUS_SCHEMA = (
    "unique_key string, row_id bigint, updated_at timestamp_ntz, agency string, "
    "status_norm string, closed_date timestamp_ntz, versions bigint"
)


class ContinuousValidation(TableUpdateJob):
    """Incrementally maintains a clean layer that matches a full validation of all raw records.

    If ``now`` is not set, each batch is validated against its processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        now: datetime | None = None,
        rules: ValidationRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.layer = CleanLayer(spark, f"{self.folder}/clean")
        self.tables.append(self.layer.table)
        self._now = now
        self._rules = rules

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        if marker.is_missing_from(self.layer.table):
            now = self._now or datetime.now()
            upsert = self.layer.contest(
                claims(batch_df, now, self._rules, in_place=True)
            )
            # Commit the clean layer last so that a replayed batch computes the same changes.
            self.follow(upsert, marker)
            upsert.settle(marker.notes)

    def follow(self, upsert: Contest, marker: BatchCommitMarker) -> None:
        """Hook for subclasses to process a batch's changes before they are committed."""

    def result(self) -> DataFrame:
        return self.layer.requests()


class StatusTracker(TableUpdateJob):
    """Tracks the latest status and the number of portal rows received for each request."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = self.open_table("status", _STATUS_SCHEMA, key="unique_key")

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        if marker.is_missing_from(self._table):
            updates_df = batch_df.filter(F.isnotnull("unique_key")).withColumns(
                {
                    "status_norm": normalize_text("status"),
                    "closed_date": parse_timestamp("closed_date"),
                    "versions": F.lit(1),
                }
            )
            self._table.merge(updates_df, _get_latest_status, marker.notes)

    def result(self) -> DataFrame:
        return self._table.read()


def _get_latest_status(rows: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("updated_at", "row_id", "agency", "status_norm", "closed_date")
    )
    return (
        rows.groupBy("unique_key")
        .agg(latest.alias("latest"), F.sum("versions").alias("versions"))
        .select("unique_key", "latest.*", "versions")
    )
