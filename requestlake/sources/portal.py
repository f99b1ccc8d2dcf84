"""The portal interface for pulling requests, and its table-backed implementation."""

import operator
from collections.abc import Sequence
from copy import copy
from datetime import datetime
from functools import reduce
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlake.functions.times import parse_timestamp, format_portal_timestamp
from requestlake.operators.numbering import add_row_numbers
from requestlake.operators.windows import MonthWindow
from requestlake.schemas import REQUEST_FIELDS
from requestlake.scratch import ScratchSpace
from requestlake.session import checkpointed

# Up to this many rows, a single-task top-k is cheapest. Deeper pages use a distributed sort.
_MAX_TOP_K_ROWS = 100_000


class Portal(Protocol):
    """The interface that ingestion jobs require from a source of requests."""

    spark: SparkSession
    # Preferred number of months per commit, or None to commit all missing months at once.
    months_per_write: int | None

    def pull(self, windows: Sequence[MonthWindow]) -> DataFrame:
        """Return ``file_month``, ``source_pos`` and the request fields for each window's rows."""

    def newest(self, count: int) -> DataFrame:
        """Return the most recently created rows with all columns and a zero-based ``slice_pos``."""

    def working_in(self, scratch: ScratchSpace) -> Self:
        """Return a portal that may use ``scratch``. Read its pulls before ``scratch`` is closed."""
        return self


class TablePortal(Portal):
    """A portal backed by a table or export with the request fields and the portal's ``row_id``."""

    # A single scan covers all months, and Spark retries only the failed tasks.
    months_per_write = None

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self._rows = rows
        self._store = checkpointed

    def working_in(self, scratch: ScratchSpace) -> Self:
        """Return a copy that stores sorted pulls as Parquet, far smaller than a checkpoint."""
        portal = copy(self)
        portal._store = scratch.store
        return portal

    def slice(
        self,
        where: Column | str | None = None,
        columns: Sequence[str] | None = None,
        order: Sequence[Column] | None = None,
        limit: int = 5,
        offset: int = 0,
    ) -> DataFrame:
        """Fetch one page, newest first by default. ``slice_pos`` is the position across all pages.

        ``row_id`` is the final tiebreaker, so consecutive pages neither overlap nor leave gaps.
        """
        order = [
            *(order or [F.desc("created_date"), F.asc_nulls_last("unique_key")]),
            "row_id",
        ]
        df = self._rows if where is None else self._rows.filter(where)
        if offset + limit > _MAX_TOP_K_ROWS:
            numbered_df = add_row_numbers(
                df.withColumn("_all", F.lit(0)), "_all", order, "slice_pos"
            )
            page_df = numbered_df.filter(
                F.col("slice_pos").between(offset, offset + limit - 1)
            )
        else:
            position = F.row_number().over(Window.orderBy(*order)).cast("long") + (
                offset - 1
            )
            page_df = (
                df.orderBy(*order)
                .offset(offset)
                .limit(limit)
                .withColumn("slice_pos", position)
            )
        return page_df.select("slice_pos", *(columns or self._rows.columns))

    def newest(self, count: int) -> DataFrame:
        """Return the most recently created rows, excluding those without a valid date."""
        return self.slice(
            where=parse_timestamp("created_date").isNotNull(), limit=count
        )

    def scan(self, windows: Sequence[MonthWindow]) -> DataFrame:
        """Return the rows created within the windows, with ``file_month``, in arbitrary order."""
        # Drop the bounds shared by adjacent windows to merge them into one range for pushdown.
        starts = {window.start for window in windows}
        ends = {window.end for window in windows}
        predicates = map(created_between, sorted(starts - ends), sorted(ends - starts))
        return with_file_month(
            self._rows.filter(reduce(operator.or_, predicates, F.lit(False)))
        )

    def pull(self, windows: Sequence[MonthWindow]) -> DataFrame:
        """Scan the windows and number each month's records in key order."""
        order = [F.asc_nulls_last("unique_key"), F.asc("row_id")]
        numbered_df = add_row_numbers(
            self.scan(windows), "file_month", order, "source_pos", self._store
        )
        return numbered_df.select("file_month", "source_pos", *REQUEST_FIELDS)


def with_file_month(portal_df: DataFrame) -> DataFrame:
    """Derive ``file_month`` from ``created_date``, dropping rows without a valid date."""
    month = F.concat(
        F.substring("created_date", 1, 4), F.substring("created_date", 6, 2)
    )
    valid_df = portal_df.filter(parse_timestamp("created_date").isNotNull())
    return valid_df.select("row_id", month.alias("file_month"), *REQUEST_FIELDS)


def created_between(start: datetime, end: datetime) -> Column:
    """Build a predicate for ``created_date`` in the half-open range ``[start, end)``.

    Comparing strings allows predicate pushdown, and valid timestamps sort chronologically as text.
    """
    created_date = F.col("created_date")
    return (created_date >= format_portal_timestamp(start)) & (
        created_date < format_portal_timestamp(end)
    )
