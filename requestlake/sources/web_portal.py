"""A portal that pulls requests from the SODA web API."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.functions.times import format_portal_timestamp
from requestlake.operators.windows import MonthWindow
from requestlake.schemas import RECORD_SCHEMA, REQUEST_FIELDS
from requestlake.session import checkpointed
from requestlake.sources.portal import Portal
from requestlake.sources.web_source import SodaSource

# ":id" is the API's internal row ID, used as a tiebreaker to keep the sort order deterministic.
ORDER_BY_KEY = "unique_key,:id"
ORDER_BY_CREATED_DESC = "created_date DESC,unique_key,:id"


class WebPortal(Portal):
    """Fetches pages on the executors, using at most ``connections`` concurrent connections.

    ``options`` are passed to the data source, for example ``token``, ``page_size``, ``pause`` and
    ``timeout``.
    """

    # Pulls are slow and can fail, so commit each month as soon as it is complete.
    months_per_write = 1

    def __init__(
        self,
        spark: SparkSession,
        endpoint: str,
        connections: int = 4,
        source: type[SodaSource] = SodaSource,
        **options,
    ):
        self.spark = spark
        self._connections = connections
        self._format = source.name()
        self._options = {"endpoint": endpoint, **options}
        spark.dataSource.register(source)

    def slice(
        self,
        where: str | None = None,
        columns: Sequence[str] | None = None,
        order: str = ORDER_BY_CREATED_DESC,
        limit: int = 5,
        offset: int = 0,
    ) -> DataFrame:
        """Fetch one page, by default with every field that appears in any of its rows.

        The clauses are written in SoQL and evaluated server-side.
        """
        clauses = {"select": columns and ",".join(columns), "order": order}
        schema = "served map<string,string>"
        page_df = checkpointed(
            self._load({"": where}, schema, limit=limit, offset=offset, **clauses)
        )
        fields_df = page_df.select(F.explode(F.map_keys("served"))).distinct()
        field_names = columns or sorted(name for (name,) in fields_df.collect())
        field_columns = (
            F.try_element_at("served", F.lit(name)).alias(name) for name in field_names
        )
        return page_df.select(F.col("row_offset").alias("slice_pos"), *field_columns)

    def newest(self, count: int) -> DataFrame:
        """Return the most recently created rows."""
        return self.slice(where="created_date IS NOT NULL", limit=count)

    def pull(self, windows: Sequence[MonthWindow]) -> DataFrame:
        """Paginate through each window in key order, selecting only the request fields."""
        filters = {window.file_month: build_window_filter(window) for window in windows}
        records_df = self._load(
            filters,
            RECORD_SCHEMA,
            select=",".join(REQUEST_FIELDS),
            order=ORDER_BY_KEY,
            lanes=self._connections,
        )
        column_mapping = {"filter_label": "file_month", "row_offset": "source_pos"}
        return records_df.withColumnsRenamed(column_mapping)

    def _load(self, filters: dict, fields_ddl: str, **options) -> DataFrame:
        options = {**options, **self._options, "filters": json.dumps(filters)}
        return (
            self.spark.read.format(self._format)
            .schema(f"filter_label string, row_offset bigint, {fields_ddl}")
            .options(
                **{name: value for name, value in options.items() if value is not None}
            )
            .load()
        )


def build_window_filter(window: MonthWindow) -> str:
    """Build a SoQL filter on ``created_date`` for a half-open window."""
    start = format_portal_timestamp(window.start)
    end = format_portal_timestamp(window.end)
    return f"created_date >= '{start}' AND created_date < '{end}'"
