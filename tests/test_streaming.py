"""Tests that streaming jobs match batch results despite out-of-order data, restarts and failures."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from requestlake.errors import NoModelError
from requestlake.plans.end_to_end import Lake
from requestlake.plans.ingest import ingest_range
from requestlake.queries.dataset import RAW_PULLED_AT, Dataset
from requestlake.schemas import PORTAL_SCHEMA
from requestlake.sources.files import HadoopFolder
from requestlake.sources.models import ModelFolder
from requestlake.sources.portal import TablePortal
from requestlake.sources.tables import VersionedTable
from requestlake.streaming.base import BatchCommitMarker, TableUpdateJob
from requestlake.streaming.health import (
    DailyVolumeTracker,
    DriftMonitor,
    QualityRateTracker,
)
from requestlake.streaming.incidents import IncidentTracker
from requestlake.streaming.landing import ContinuousIngest, RawFileMonitor
from requestlake.streaming.routing import (
    AgencyRouter,
    AgreementTracker,
    union_requests_and_predictions,
)
from requestlake.streaming.upserts import ContinuousValidation, StatusTracker
from tests.support import (
    VALID_RECORD,
    make_arrow_table,
    assert_same_rows,
    configured,
    expected,
    make_df,
    make_raw_df,
    collect_sorted_tuples,
)

DELIVERIES = 3
PORTAL = ["portal_requests"]
RAW = ["raw_requests"]
PREDICTIONS = ["past_predictions"]

# Maps each reference SQL query to (source tables, job class, factory for extra job arguments).
STREAMING_JOBS = {
    "stream_ingest": (PORTAL, ContinuousIngest, lambda data: ()),
    "stream_raw_file_manifest": (["landed_files"], RawFileMonitor, lambda data: ()),
    "clean_requests": (RAW, ContinuousValidation, lambda data: (RAW_PULLED_AT,)),
    "stream_status_upsert": (PORTAL, StatusTracker, lambda data: ()),
    "stream_daily_volume": (RAW, DailyVolumeTracker, lambda data: ()),
    "stream_quality_windows": (PORTAL, QualityRateTracker, lambda data: ()),
    "drift_alerts": (RAW, DriftMonitor, lambda data: ()),
    "stream_agency_routing": (PORTAL, AgencyRouter, lambda data: (data.models(),)),
    "stream_prediction_agreement": (
        PORTAL + PREDICTIONS,
        AgreementTracker,
        lambda data: (),
    ),
    "stream_incident_sessions": (PORTAL, IncidentTracker, lambda data: ()),
}


class LandingDirectory:
    """A streaming source directory that tests append Parquet files to."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def deliver(self, table_name, arrow_table):
        table_dir = self._folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
        return Dataset(self._spark, self._folder).stream(table_name)


def fail_after_first_write(patch):
    original_publish = HadoopFolder.publish_text

    def publish_then_fail(folder, name, text):
        original_publish(folder, name, text)
        raise OSError("Stopped by the test.")

    patch.setattr(HadoopFolder, "publish_text", publish_then_fail)


@pytest.mark.parametrize("answer", STREAMING_JOBS)
def test_result_is_independent_of_batching_and_restarts(
    spark, awkward, tmp_path, monkeypatch, answer
):
    table_names, job_type, get_job_args = STREAMING_JOBS[answer]
    landing_dir = LandingDirectory(spark, tmp_path)
    rng = random.Random(1)
    tables = {name: pq.read_table(f"{awkward}/{name}.parquet") for name in table_names}
    shuffled_indices = {
        name: rng.sample(range(len(table)), len(table))
        for name, table in tables.items()
    }

    def create_job():
        return job_type(spark, tmp_path / "job", *get_job_args(Dataset(spark, awkward)))

    for batch_index in range(DELIVERIES):
        batches = {
            name: tables[name].take(shuffled_indices[name][batch_index::DELIVERIES])
            for name in table_names
        }
        streams = [landing_dir.deliver(name, batch) for name, batch in batches.items()]
        stream_df = (
            union_requests_and_predictions(*streams) if len(streams) > 1 else streams[0]
        )
        if batch_index == 1 and issubclass(job_type, TableUpdateJob):
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_first_write(patch)
                create_job().catch_up(stream_df)
            create_job().compact()
        result_df = create_job().catch_up(stream_df)
    assert_same_rows(result_df, expected(awkward, answer))


def test_streaming_and_batch_ingest_share_the_raw_layer(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    landing_dir = LandingDirectory(spark, tmp_path)
    batch_row, late_row = (
        {**VALID_RECORD, "row_id": n, "unique_key": str(n)} for n in (8, 3)
    )
    next_month_row = {
        **late_row,
        "unique_key": "4",
        "created_date": "2025-02-01T00:00:00.000",
    }
    portal = TablePortal(make_df(spark, [batch_row], PORTAL_SCHEMA))
    ingest_range(portal, lake.folder("raw"), datetime(2025, 1, 1), datetime(2025, 2, 1))
    for rows in ([batch_row, late_row], [next_month_row]):
        job = ContinuousIngest(spark, lake.root)
        job.catch_up(
            landing_dir.deliver(*PORTAL, make_arrow_table(rows, PORTAL_SCHEMA))
        )

    requests_df = lake.validate(RAW_PULLED_AT).requests
    actual = collect_sorted_tuples(
        requests_df, "file_month", "unique_key", "source_pos"
    )
    assert actual == [("202501", "3", 3), ("202501", "8", 0), ("202502", "4", 3)]
    assert list(job.layer.manifest()) == ["202501"]


def make_dated_records(spark, keys_and_days, file_stamp):
    """Build a DataFrame with both raw and portal columns from (key, day offset) pairs."""
    records = []
    for key, day_offset in keys_and_days:
        created = datetime(2024, 1, 1) + timedelta(day_offset)
        month = f"{created:%Y%m}"
        timestamp = created.isoformat(timespec="milliseconds")
        lineage = {"file_month": month, "source_file": f"311_{month}_{file_stamp}.json"}
        records.append({"unique_key": key, "created_date": timestamp, **lineage})
    portal_exprs = (
        "source_pos AS row_id",
        "CAST(created_date AS timestamp_ntz) AS updated_at",
    )
    return make_raw_df(spark, *records).selectExpr("*", *portal_exprs)


@pytest.mark.parametrize(
    "job_type",
    [
        ContinuousValidation,
        StatusTracker,
        DriftMonitor,
        DailyVolumeTracker,
        AgreementTracker,
        IncidentTracker,
    ],
)
def test_small_batch_reads_and_rewrites_few_files(spark, folder, monkeypatch, job_type):
    def make_batch(keys_and_days, file_stamp):
        df = make_dated_records(spark, keys_and_days, file_stamp)
        if job_type is AgreementTracker:
            prediction_exprs = (
                "unique_key",
                "agency AS predicted_agency",
                "'m' AS model_file",
            )
            return union_requests_and_predictions(df, df.selectExpr(*prediction_exprs))
        if job_type is IncidentTracker:
            return df.selectExpr(
                "*", "updated_at AS created", "'LEAK' AS complaint_type_norm"
            )
        return df if job_type is StatusTracker else df.drop("row_id", "updated_at")

    def list_data_files():
        return {name for table in job.tables for name in table.files()}

    job = job_type(spark, folder)
    history = [(f"{n:04}", n * 0.3) for n in range(1200)]
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        job.absorb(make_batch([("", 100), *history], "b"), BatchCommitMarker(0))
    files_before = list_data_files()
    scanned_files = set()
    original_read_files = VersionedTable.read_files

    def spy_read_files(table, names):
        scanned_files.update(names)
        return original_read_files(table, names)

    monkeypatch.setattr(VersionedTable, "read_files", spy_read_files)
    ten_rows = [("", 100), ("0150", 45), *((f"200{n}", 360) for n in range(8))]
    job.absorb(make_batch(ten_rows, "a"), BatchCommitMarker(1))
    assert len(files_before) > 60
    assert 0 < len(scanned_files & files_before) <= 10
    assert len(files_before - list_data_files()) <= 4


def test_earlier_record_replaces_row_and_later_duplicate_rewrites_no_files(
    spark, folder
):
    job = ContinuousValidation(spark, folder, RAW_PULLED_AT)
    month_by_key = {"a": "202502", "b": "202502", "c": "202503"}
    initial_records = (
        {"unique_key": key, "file_month": month} for key, month in month_by_key.items()
    )
    job.absorb(make_raw_df(spark, *initial_records), BatchCommitMarker(0))
    march_files = job.layer.requests(["202503"]).inputFiles()

    late_records = {"unique_key": "a"}, {"unique_key": "b", "created_date": "junk"}
    job.absorb(
        make_raw_df(spark, *late_records, {"unique_key": "c", "file_month": "202504"}),
        BatchCommitMarker(1),
    )
    job.absorb(
        make_raw_df(spark, {"unique_key": "b", "file_month": "202505"}),
        BatchCommitMarker(2),
    )
    assert collect_sorted_tuples(job.result(), "unique_key", "file_month") == [
        ("a", "202501"),
        ("c", "202503"),
    ]
    assert job.layer.requests(["202503"]).inputFiles() == march_files


def test_late_report_merges_incidents_across_month_boundary(
    spark, tmp_path, as_if_large
):
    landing_dir = LandingDirectory(spark, tmp_path)
    job = IncidentTracker(spark, tmp_path / "job")
    start = datetime(2025, 1, 31, 21)

    def process_reports(*keys_and_hours):
        rows = (
            {
                "unique_key": key,
                "created_date": (start + timedelta(hours=hours)).isoformat(
                    timespec="milliseconds"
                ),
                "incident_zip": "00123",
                "complaint_type": "Leak",
            }
            for key, hours in keys_and_hours
        )
        stream_df = landing_dir.deliver(
            "portal_requests", make_arrow_table(rows, PORTAL_SCHEMA)
        )
        incidents = collect_sorted_tuples(
            job.catch_up(stream_df), "first_created", "last_created", "reports"
        )
        hour = timedelta(hours=1)
        return [
            ((first - start) / hour, (last - start) / hour, n)
            for first, last, n in incidents
        ]

    separate_incidents = [(-30, -29, 2), (0, 1, 2), (5, 6, 2)]
    assert (
        process_reports(
            ("x", -30), ("y", -29), ("a", 0), ("b", 1), ("a", 5), ("c", 6), ("z", 9)
        )
        == separate_incidents
    )
    assert process_reports(("d", 3)) == [(-30, -29, 2), (0, 6, 4)]
    assert process_reports((None, 8)) == [(-30, -29, 2), (0, 6, 4)]


def test_routing_without_model_fails_before_stream_starts(spark, tiny, folder):
    with pytest.raises(NoModelError):
        job = AgencyRouter(spark, folder, ModelFolder(spark, folder))
        job.start(Dataset(spark, tiny).stream("portal_requests"))
