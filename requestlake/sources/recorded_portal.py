"""A portal that replays API responses logged by a fetcher outside the cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.errors import PortalError
from requestlake.frames import create_local_df
from requestlake.functions.json_arrays import parse_request_array
from requestlake.operators.joins import broadcast_if_small
from requestlake.operators.windows import MonthWindow
from requestlake.session import checkpointed
from requestlake.sources.portal import Portal

_WINDOWS_SCHEMA = (
    "file_month string, window_start timestamp_ntz, window_end timestamp_ntz"
)
_WINDOW_COLUMNS = ["window_start", "window_end"]


class RecordedPortal(Portal):
    """Reassembles month windows from logged pages, using the pagination rules of a live pull.

    A response is valid if its status is 200 and its body is one complete JSON array of objects.
    The latest valid response for each page is used. A window spans from offset 0 to its first
    short page, and is complete if no page in between is missing. ``page_size`` defaults to the
    largest page limit in the log, which excludes small lookups.
    """

    months_per_write = None

    def __init__(self, responses_df: DataFrame, page_size: int | None = None):
        self.spark = responses_df.sparkSession
        page_limit = (
            page_size or responses_df.agg(F.max("page_limit")).collect()[0][0] or 1
        )
        offset = F.col("page_offset")
        is_page = (
            (F.col("page_limit") == page_limit)
            & (offset >= 0)
            & (offset % page_limit == 0)
        )
        self._pages = checkpointed(
            responses_df.filter(is_page & (F.col("http_status") == 200)).select(
                "response_id",
                *_WINDOW_COLUMNS,
                offset,
                parse_request_array("body").alias("records"),
            )
        )
        latest_response = F.max(
            F.struct("response_id", F.size("records").alias("length"))
        )
        window_spec = Window.partitionBy(_WINDOW_COLUMNS)
        last_offset = F.min(F.when(F.col("length") < page_limit, offset)).over(
            window_spec
        )
        page_count = F.count("*").over(window_spec)
        self._chosen = checkpointed(
            self._pages.filter(F.isnotnull("records"))
            .groupBy(*_WINDOW_COLUMNS, offset)
            .agg(latest_response.alias("latest"))
            .select(*_WINDOW_COLUMNS, offset, "latest.*")
            .withColumn("last_offset", last_offset)
            .filter(offset <= F.col("last_offset"))
            .withColumn("is_complete", page_count * page_limit > F.col("last_offset"))
            .filter("is_complete")
        )

    def incomplete(self, windows: Sequence[MonthWindow]) -> list[MonthWindow]:
        """Return the windows that are missing at least one page."""
        complete_bounds = set(
            map(tuple, self._chosen.select(*_WINDOW_COLUMNS).distinct().collect())
        )
        return [
            window
            for window in windows
            if (window.start, window.end) not in complete_bounds
        ]

    def pull(self, windows: Sequence[MonthWindow]) -> DataFrame:
        """Return the windows' records, numbered in the order the API returned them."""
        if incomplete_months := [
            window.file_month for window in self.incomplete(windows)
        ]:
            raise PortalError(
                f"The portal never answered some pages of {', '.join(incomplete_months)}."
            )
        windows_df = F.broadcast(create_local_df(self.spark, windows, _WINDOWS_SCHEMA))
        selected_df = self._chosen.join(windows_df, _WINDOW_COLUMNS).select(
            "response_id", "file_month"
        )
        return (
            self._pages.join(broadcast_if_small(selected_df), "response_id")
            .select(
                "file_month",
                "page_offset",
                F.posexplode("records").alias("place", "record"),
            )
            .selectExpr("file_month", "page_offset + place AS source_pos", "record.*")
        )
