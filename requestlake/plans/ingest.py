"""Stage 1: ingest requests from the portal into the raw layer."""

import logging
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.operators.windows import (
    TRAILING_DAYS,
    list_month_windows,
    get_trailing_range,
)
from requestlake.scratch import ScratchSpace
from requestlake.sources.portal import Portal
from requestlake.sources.raw_layer import RawLayer, land_sample

SAMPLE_SIZE = 5

_INGEST_LOG_SCHEMA = (
    "file_month string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "action string, existing_file string"
)

logger = logging.getLogger(__name__)


def ingest_range(
    portal: Portal,
    raw_folder: str,
    start: datetime,
    end: datetime,
    existing_records: DataFrame | None = None,
    months_per_write: int | None = None,
) -> DataFrame:
    """Ingest the missing months of ``[start, end)`` and return one log row per month.

    The job is safe to interrupt and resume at any point. ``existing_records`` holds raw records
    stored elsewhere, whose months are also skipped. By default, a web service source is committed
    month by month and a table source in a single write; ``months_per_write`` overrides this.
    """
    layer = RawLayer(portal.spark, raw_folder)
    existing_files = {
        month: entry["source_file"] for month, entry in layer.manifest().items()
    }
    if existing_records is not None:
        existing_files |= dict(
            existing_records.groupBy("file_month").agg(F.min("source_file")).collect()
        )

    windows = list_month_windows(portal.spark, start, end)
    missing = [window for window in windows if window.file_month not in existing_files]
    for batch in batched(
        missing, months_per_write or portal.months_per_write or len(missing) or 1
    ):
        with ScratchSpace(portal.spark) as scratch:
            layer.land(portal.working_in(scratch).pull(batch), batch)
        logger.info("Landed %s", ", ".join(window.file_month for window in batch))

    log_rows = [
        (
            *window,
            "landed" if window in missing else "skipped",
            existing_files.get(window.file_month),
        )
        for window in windows
    ]
    new_records = layer.pulled([window.file_month for window in missing])
    row_counts = new_records.groupBy("file_month").agg(
        F.count("*").alias("rows_landed")
    )
    log_df = create_local_df(portal.spark, log_rows, _INGEST_LOG_SCHEMA)
    return log_df.join(row_counts, "file_month", "left").fillna({"rows_landed": 0})


def ingest_trailing_year(
    portal: Portal,
    raw_folder: str,
    now: datetime,
    days: int = TRAILING_DAYS,
    months_per_write: int | None = None,
) -> DataFrame:
    """Ingest the year ending at the last midnight before ``now``."""
    start, end = get_trailing_range(now, days)
    return ingest_range(
        portal, raw_folder, start, end, months_per_write=months_per_write
    )


def pull_recent_sample(
    portal: Portal, sample_folder: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Ingest the latest requests with all columns as a smoke test. Validation never reads them."""
    latest_requests = portal.newest(size)
    rank = (F.col("slice_pos") + 1).cast("int").alias("sample_rank")
    return land_sample(
        latest_requests.select(rank, "*").drop("slice_pos"), sample_folder
    )
