"""Sessionization of reports into incidents by ZIP code, complaint type and inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from requestlake.functions import ColumnOrName
from requestlake.functions.text import normalize_text
from requestlake.functions.times import to_calendar_date, parse_timestamp
from requestlake.operators.joins import (
    LookupTable,
    broadcast_if_small,
    split_by_key_uniqueness,
)
from requestlake.session import checkpointed
from requestlake.streaming.base import BatchCommitMarker, TableUpdateJob

SESSION_GAP_HOURS = 2
MIN_REPORTS = 2
ZIP_CODE_PATTERN = r"\A[0-9]{5}\z"

_INCIDENT_GROUP_COLUMNS = ["incident_zip", "complaint_type_norm"]
_SPAN_SCHEMA = (
    "incident_zip string, complaint_type_norm string, first_created timestamp_ntz, "
    "last_created timestamp_ntz"
)
_REPORTS_SCHEMA = f"{_SPAN_SCHEMA}, slot bigint, unique_key string"
_INCIDENTS_SCHEMA = f"{_SPAN_SCHEMA}, reports bigint, slot bigint, last_slot bigint"


class IncidentTracker(TableUpdateJob):
    """Maintains exact incidents with arbitrarily late data, which can extend or merge incidents.

    Reports are stored by *slot*, a time bucket as long as the session gap. Within a slot, all
    reports of a group (ZIP code and complaint type) belong to one incident. Sessionization runs
    over slots, so even for a skewed group the sort size is bounded by the number of slots. Both
    tables are sorted by time, and a batch reads and rewrites only the files its reports can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_hours: int = SESSION_GAP_HOURS,
        min_reports: int = MIN_REPORTS,
    ):
        super().__init__(spark, folder)
        self._quiet_hours = gap_hours
        self._min_reports = min_reports
        self._reports = self.open_table("reports", _REPORTS_SCHEMA, key="slot")
        self._incidents = self.open_table(
            "incidents", _INCIDENTS_SCHEMA, key="slot", key_end="last_slot"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reports_df = stream_df.select(
            "unique_key",
            "incident_zip",
            normalize_text("complaint_type").alias("complaint_type_norm"),
            parse_timestamp("created_date").alias("created"),
        )
        is_valid = F.col("incident_zip").rlike(ZIP_CODE_PATTERN) & (
            F.col("complaint_type_norm") != ""
        )
        return super().writer(reports_df.filter(is_valid).dropna())

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        # Commit the reports last so that a replayed batch reads the same state.
        if not marker.is_missing_from(self._reports):
            return
        incoming_df = checkpointed(
            batch_df.select(*_INCIDENT_GROUP_COLUMNS, "unique_key", "created")
        )
        new_df = _deduplicate_reports(
            incoming_df.select(
                *_INCIDENT_GROUP_COLUMNS,
                self._slot("created").alias("slot"),
                "unique_key",
                F.col("created").alias("first_created"),
                F.col("created").alias("last_created"),
            )
        )
        if marker.is_missing_from(self._incidents):
            files, incidents_df = (
                self._reopen(new_df)
                if self._reports.exists()
                else ([], self._group(new_df))
            )
            self._incidents.replace_files(
                files, self._incidents.in_key_order(incidents_df), marker.notes
            )
        self._reports.append(
            self._reports.in_key_order(new_df.drop("recurs")), marker.notes
        )

    def result(self) -> DataFrame:
        incidents_df = self._incidents.read().drop("slot", "last_slot")
        return incidents_df.filter(F.col("reports") >= self._min_reports)

    def _slot(self, timestamp: ColumnOrName) -> Column:
        epoch_hour = F.unix_date(to_calendar_date(timestamp)).cast(
            "long"
        ) * 24 + F.hour(timestamp)
        return F.floor(epoch_hour / self._quiet_hours)

    def _reopen(self, new_df: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the incident files that ``new_df`` may affect, and the rows that replace them.

        A report can only extend incidents in its group that cover its slot or an adjacent one.
        Within a group, each slot belongs to at most one incident.
        """
        slot_keys = [*_INCIDENT_GROUP_COLUMNS, "slot"]
        neighbor_slots = F.explode(
            F.sequence(F.col("slot") - 1, F.col("slot") + 1)
        ).alias("slot")
        affected_slots_df = checkpointed(
            new_df.select(*_INCIDENT_GROUP_COLUMNS, neighbor_slots).distinct()
        )
        files = self._incidents.files_near(
            affected_slots_df.withColumn("last_slot", F.col("slot"))
        )
        candidates_df = self._incidents.read_files(files)

        covered_slots = F.explode(F.sequence("slot", "last_slot")).alias("slot")
        spans_df = candidates_df.select(
            *_INCIDENT_GROUP_COLUMNS,
            F.struct("slot", "last_slot").alias("span"),
            covered_slots,
        )
        spans_df = spans_df.join(
            broadcast_if_small(affected_slots_df), slot_keys, "left_semi"
        )
        stale_df = checkpointed(
            spans_df.select(*_INCIDENT_GROUP_COLUMNS, "span.*").distinct()
        )
        stale_slots_df = stale_df.select(
            *_INCIDENT_GROUP_COLUMNS, covered_slots, F.lit(True).alias("is_stale")
        )
        existing_df = self._reports.read_files(self._reports.files_near(stale_slots_df))
        slot_counts_df = existing_df.groupBy(*slot_keys).agg(F.count("*").alias("n"))
        flagged_slots_df = slot_counts_df.join(
            stale_slots_df.hint("merge"), slot_keys, "left"
        )
        stale_reports_df = LookupTable(
            flagged_slots_df, slot_keys, F.col("is_stale")
        ).attach(existing_df, ["unique_key"])
        reports_df = new_df.drop("recurs").unionByName(
            checkpointed(stale_reports_df.drop("is_stale"))
        )

        unchanged_df = candidates_df.join(
            broadcast_if_small(stale_df.select(*slot_keys)), slot_keys, "left_anti"
        )
        return files, self._group(_deduplicate_reports(reports_df)).unionByName(
            unchanged_df
        )

    def _group(self, reports_df: DataFrame) -> DataFrame:
        """Sessionize the output of ``_deduplicate_reports`` into incidents.

        An incident's time span and its count of non-recurring keys are aggregated from its slots.
        Only recurring keys are joined back to their incidents for a distinct count.
        """
        slot_keys = [*_INCIDENT_GROUP_COLUMNS, "slot"]
        is_recurring = F.col("recurs")
        group_window = Window.partitionBy(*_INCIDENT_GROUP_COLUMNS).orderBy("slot")
        incident_window = Window.partitionBy(*_INCIDENT_GROUP_COLUMNS, "incident")
        gap = F.col("first_created") - F.lag("last_created").over(group_window)
        incident_aggs = {
            "first_created": F.min("first_created").over(incident_window),
            "last_created": F.max("last_created").over(incident_window),
            "reports": F.sum("reports").over(incident_window),
            "is_counted": F.sum("n").over(incident_window) == 0,
        }
        # Keep the slots with recurring keys, or only the first slot if the incident has none.
        is_first = F.col("slot") == self._slot("first_created")
        has_recurring = F.col("n") > 0
        slots_df = checkpointed(
            reports_df.groupBy(*slot_keys)
            .agg(
                *_build_time_span_aggs(),
                F.count_if(~is_recurring).alias("reports"),
                F.count_if(is_recurring).alias("n"),
            )
            .withColumn(
                "opens", gap > F.make_dt_interval(hours=F.lit(self._quiet_hours))
            )
            .withColumn("incident", F.count_if("opens").over(group_window))
            .withColumns(incident_aggs)
            .filter((F.col("is_counted") & is_first) | has_recurring)
            .drop("opens", "incident", "is_counted")
        )
        recounted_df = (
            LookupTable(slots_df, slot_keys, wanted=has_recurring)
            .attach(
                reports_df.filter(is_recurring).select(*slot_keys, "unique_key"),
                ["unique_key"],
            )
            .groupBy(*_INCIDENT_GROUP_COLUMNS, "first_created", "last_created")
            .agg((F.max("reports") + F.count_distinct("unique_key")).alias("reports"))
        )
        return (
            slots_df.filter(~has_recurring)
            .drop("slot", "n")
            .unionByName(recounted_df)
            .withColumn("slot", self._slot("first_created"))
            .withColumn("last_slot", self._slot("last_created"))
        )


def _deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Return one row per group, slot and key.

    ``recurs`` flags keys that appear in multiple slots of a group. Reports whose key is already
    unique are not shuffled.
    """
    unique_df, duplicates_df = split_by_key_uniqueness(reports_df, "unique_key")
    is_recurring = (
        F.count("*").over(Window.partitionBy(*_INCIDENT_GROUP_COLUMNS, "unique_key"))
        > 1
    )
    deduplicated_df = checkpointed(
        duplicates_df.groupBy(*_INCIDENT_GROUP_COLUMNS, "slot", "unique_key")
        .agg(*_build_time_span_aggs())
        .withColumn("recurs", is_recurring)
    )
    return unique_df.withColumn("recurs", F.lit(False)).unionByName(deduplicated_df)


def _build_time_span_aggs() -> tuple[Column, Column]:
    first = F.min("first_created")
    last = F.max("last_created")
    return first.alias("first_created"), last.alias("last_created")
