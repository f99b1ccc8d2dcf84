"""Queries and jobs that ingest requests from the portal into the raw layer."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.functions.times import to_calendar_date, parse_timestamp
from requestlake.operators import windows
from requestlake.plans.ingest import (
    SAMPLE_SIZE,
    ingest_range,
    ingest_trailing_year,
    pull_recent_sample,
)
from requestlake.queries.dataset import PORTAL_READ_AT, RAW_PULLED_AT, Dataset
from requestlake.session import new_run_folder
from requestlake.sources.portal import TablePortal, created_between
from requestlake.sources.raw_layer import RawLayer
from requestlake.sources.recorded_portal import RecordedPortal
from requestlake.sources.web_source import PAGE_SIZE

SLICE_COLUMNS = (
    "row_id",
    "unique_key",
    "created_date",
    "agency",
    "complaint_type",
    "descriptor",
    "borough",
)

logger = logging.getLogger(__name__)


def source_slice(
    spark: SparkSession,
    folder: str,
    agency: str = "TENB",
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 4, 1),
    limit: int = 100,
    offset: int = 20,
) -> DataFrame:
    """Fetch one page of an agency's requests in a date range, newest first."""
    in_range = created_between(start, end) & parse_timestamp("created_date").isNotNull()
    predicate = (F.col("agency") == agency) & in_range
    return _load_portal(spark, folder).slice(
        predicate, SLICE_COLUMNS, limit=limit, offset=offset
    )


def recent_sample(
    spark: SparkSession, folder: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Preview the portal's latest requests without ingesting them."""
    return _load_portal(spark, folder).newest(size)


def recent_sample_job(
    spark: SparkSession, folder: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Ingest the latest requests separately from the monthly data, and read them back."""
    return pull_recent_sample(
        _load_portal(spark, folder), f"{new_run_folder(spark)}/samples", size
    )


def month_windows(spark: SparkSession, folder: str) -> DataFrame:
    """List the month windows that cover each agency's date range in the portal."""
    created_day = to_calendar_date(parse_timestamp("created_date"))
    agency_ranges = (
        Dataset(spark, folder)
        .portal()
        .groupBy("agency")
        .agg(
            F.min(created_day).cast("timestamp_ntz").alias("range_start"),
            F.date_add(F.max(created_day), 1).cast("timestamp_ntz").alias("range_end"),
        )
    )
    return windows.split_into_month_windows(agency_ranges)


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Split the requested ranges into month windows, and count the rows and pages of each."""
    dataset = Dataset(spark, folder)
    return windows.backfill_plan(
        dataset.table("pull_ranges"), dataset.portal(), dataset.raw(), PAGE_SIZE
    )


def window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the request fields for every month window of the trailing year."""
    year_windows = windows.list_month_windows(
        spark, *windows.get_trailing_range(PORTAL_READ_AT)
    )
    return _load_portal(spark, folder).scan(year_windows)


def land_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the trailing year, using the portal's row IDs as positions to avoid a shuffle."""
    year_windows = windows.list_month_windows(
        spark, *windows.get_trailing_range(PORTAL_READ_AT)
    )
    layer = RawLayer(spark, new_run_folder(spark))
    layer.land(
        _load_portal(spark, folder)
        .scan(year_windows)
        .withColumnRenamed("row_id", "source_pos"),
        year_windows,
    )
    return layer.records().drop("source_file")


def trailing_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the trailing year into an empty raw layer, and return the ingestion log."""
    return ingest_trailing_year(
        _load_portal(spark, folder), new_run_folder(spark), PORTAL_READ_AT
    )


def ingest_trailing_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the trailing year into an empty raw layer, and read the layer back."""
    raw_folder = new_run_folder(spark)
    ingest_trailing_year(_load_portal(spark, folder), raw_folder, PORTAL_READ_AT)
    return RawLayer(spark, raw_folder).records()


def live_portal_pull(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the trailing year from recorded API responses, stopping before an incomplete month."""
    portal = RecordedPortal(Dataset(spark, folder).table("portal_responses"))
    raw_folder, (start, end) = new_run_folder(spark), windows.get_trailing_range(
        PORTAL_READ_AT
    )
    failed_windows = portal.incomplete(windows.list_month_windows(spark, start, end))
    if failed_windows:
        logger.warning(
            "Stopping before %s, of which a page never came",
            failed_windows[0].file_month,
        )
    ingest_range(
        portal, raw_folder, start, failed_windows[0].start if failed_windows else end
    )
    return RawLayer(spark, raw_folder).records().drop("source_file")


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the trailing year as of two dates into one raw layer, and return the second log."""
    portal = _load_portal(spark, folder)
    raw_folder = new_run_folder(spark)
    ingest_trailing_year(portal, raw_folder, RAW_PULLED_AT)
    return ingest_trailing_year(portal, raw_folder, PORTAL_READ_AT).drop(
        "existing_file"
    )


def ingest_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume ingesting the trailing year, skipping the months in the existing raw layer."""
    start, end = windows.get_trailing_range(PORTAL_READ_AT)
    existing_records = Dataset(spark, folder).raw()
    return ingest_range(
        _load_portal(spark, folder), new_run_folder(spark), start, end, existing_records
    )


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse JSON array files into records with their source file and position."""
    return Dataset(spark, folder).landed_records()


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw layer with the records parsed from raw JSON files, under one schema."""
    dataset = Dataset(spark, folder)
    return dataset.raw().unionByName(dataset.landed_records())


def _load_portal(spark: SparkSession, folder: str) -> TablePortal:
    return TablePortal(Dataset(spark, folder).portal())
