"""Splitting date ranges into calendar-month windows for ingestion."""

from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.functions.numbers import total
from requestlake.functions.times import (
    to_calendar_date,
    timestamp_ntz_literal,
    month_key,
    parse_timestamp,
)

TRAILING_DAYS = 365

_WINDOW_COLUMNS = ("file_month", "window_start", "window_end")


class MonthWindow(NamedTuple):
    """A half-open interval ``[start, end)`` within one calendar month."""

    file_month: str
    start: datetime
    end: datetime


def get_trailing_range(
    now: datetime, days: int = TRAILING_DAYS
) -> tuple[datetime, datetime]:
    """Return the range of the last ``days`` full days. Today is excluded as it is incomplete."""
    midnight = datetime.combine(now.date(), time.min)
    return midnight - timedelta(days=days), midnight


def split_into_month_windows(
    ranges: DataFrame, start_col: str = "range_start", end_col: str = "range_end"
) -> DataFrame:
    """Split each half-open range at month boundaries. Empty or unbounded ranges produce no rows."""
    months = F.sequence(
        F.trunc(to_calendar_date(start_col), "month"),
        F.trunc(to_calendar_date(end_col), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_start = F.col("_month").cast("timestamp_ntz")
    month_end = F.add_months("_month", 1).cast("timestamp_ntz")
    return (
        ranges.withColumn(
            "_month", F.explode(F.when(F.col(start_col) < F.col(end_col), months))
        )
        .withColumns(
            {
                "file_month": month_key("_month"),
                "window_start": F.greatest(start_col, month_start),
                "window_end": F.least(end_col, month_end),
            }
        )
        .filter(F.col("window_start") < F.col("window_end"))
        .drop("_month", start_col, end_col)
    )


def list_month_windows(
    spark: SparkSession, start: datetime, end: datetime
) -> list[MonthWindow]:
    """Return the month windows of a single range in chronological order."""
    bounds = timestamp_ntz_literal(start).alias("range_start"), timestamp_ntz_literal(
        end
    ).alias("range_end")
    windows = split_into_month_windows(spark.range(1, numPartitions=1).select(*bounds))
    return sorted(MonthWindow(*row) for row in windows.collect())


def backfill_plan(
    ranges: DataFrame, portal_rows: DataFrame, landed: DataFrame, page_size: int
) -> DataFrame:
    """Count the rows and pages to fetch per range and month window, and flag landed months.

    Pagination ends on a partial or empty page, so each fetch takes its full pages plus one.
    """
    windows = split_into_month_windows(ranges)
    row_counts = _count_rows_per_window(
        windows.select(*_WINDOW_COLUMNS).distinct(), portal_rows
    )
    landed_months = (
        landed.select("file_month").distinct().withColumn("already_landed", F.lit(True))
    )
    return (
        windows.join(row_counts, list(_WINDOW_COLUMNS), "left")
        .join(landed_months, "file_month", "left")
        .fillna({"already_landed": False, "source_rows": 0})
        .select("range_id", *_WINDOW_COLUMNS, "already_landed", "source_rows")
        .withColumn("pages", F.floor(F.col("source_rows") / page_size) + 1)
    )


def _count_rows_per_window(windows: DataFrame, portal_rows: DataFrame) -> DataFrame:
    """Count rows per window without a range join.

    A window consists of whole hours plus at most two partial ones. Rows are pre-aggregated by hour,
    except in hours containing a window boundary, where they are grouped by exact timestamp.
    """

    def to_epoch_hour(timestamp_col: str):
        return F.unix_date(to_calendar_date(timestamp_col)).cast("long") * 24 + F.hour(
            timestamp_col
        )

    bounds = F.explode(
        F.array(to_epoch_hour("window_start"), to_epoch_hour("window_end"))
    ).alias("hour")
    boundary_hours = windows.select(bounds, F.lit(True).alias("is_cut")).distinct()
    timestamp_counts = (
        portal_rows.groupBy(parse_timestamp("created_date").alias("created"))
        .count()
        .withColumn("hour", to_epoch_hour("created"))
    )
    bucket_counts = (
        timestamp_counts.join(boundary_hours, "hour", "left")
        .groupBy("hour", F.when(F.col("is_cut"), F.col("created")).alias("instant"))
        .agg(F.min("created").alias("created"), F.sum("count").alias("count"))
        .withColumn("file_month", month_key("created"))
    )
    in_window = (F.col("created") >= F.col("window_start")) & (
        F.col("created") < F.col("window_end")
    )
    return (
        bucket_counts.join(windows, "file_month")
        .filter(in_window)
        .groupBy(*_WINDOW_COLUMNS)
        .agg(total("count").alias("source_rows"))
    )
