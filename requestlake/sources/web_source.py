"""A Spark data source for portals that serve JSON pages through the public SODA protocol.

Registered under the format name ``soda``. Options:

``endpoint``   URL of the dataset; required.
``token``      Application token, which raises the rate limit.
``filters``    JSON object of label -> ``$where`` clause. Each is paginated separately, and its
               label is returned in the column ``filter_label``.
``select``     ``$select`` clause. All columns by default.
``order``      ``$order`` clause. It must define a total order, or pages can overlap.
``offset``     Rows to skip per filter.
``limit``      Maximum rows to read per filter.
``page_size``  Rows per request.
``lanes``      Number of partitions. Partition ``i`` reads pages ``i``, ``i + lanes``, ... of
               every filter.
``pause``      Delay in seconds between a task's requests. It doubles with each retry.
``attempts``   Maximum attempts per page if the service is rate limiting, is unavailable or does
               not return a JSON array.
``timeout``    Request timeout in seconds.

The column ``row_offset`` holds a row's position in its filter's results, and ``served`` is a map
of all its fields. Other columns are read by name. Values are strings, with nested values
serialized as JSON.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator
from http import HTTPStatus
from http.client import HTTPException
from itertools import chain, repeat
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# Pagination defaults that stay within public portals' limits, and the app token header.
PAGE_SIZE = 50_000
REQUEST_DELAY_SECONDS = 0.5
TIMEOUT_SECONDS = 60
MAX_ATTEMPTS = 4
TOKEN_HEADER = "X-App-Token"

Transport = Callable[[Request, float], bytes]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PagedReader(DataSourceReader):
    """Fetches pages on the executors. Each partition reads a filter until it gets a short page."""

    def __init__(self, schema: StructType, options: dict, transport: Transport):
        self._columns = schema.names
        self._transport = transport
        self._endpoint = options["endpoint"]
        self._headers = {TOKEN_HEADER: options["token"]} if options.get("token") else {}
        self._filters = json.loads(options.get("filters", '{"": null}'))
        self._clauses = {
            "$select": options.get("select"),
            "$order": options.get("order", ":id"),
        }
        self._first = int(options.get("offset", 0))
        self._end = (
            self._first + int(options["limit"]) if "limit" in options else sys.maxsize
        )
        self._page_size = int(options.get("page_size", PAGE_SIZE))
        self._lanes = int(options.get("lanes", 1))
        self._pause = float(options.get("pause", REQUEST_DELAY_SECONDS))
        self._timeout = float(options.get("timeout", TIMEOUT_SECONDS))
        self._attempts = int(options.get("attempts", MAX_ATTEMPTS))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(index) for index in range(self._lanes)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        start = self._first + partition.value * self._page_size
        delays = chain([0], repeat(self._pause))
        for label, where in self._filters.items():
            for offset in range(start, self._end, self._lanes * self._page_size):
                if delay := next(delays):
                    time.sleep(delay)
                limit = min(self._page_size, self._end - offset)
                rows = self._page(where, offset, limit)
                if rows:
                    yield self._to_batch(rows, label, offset)
                if len(rows) < limit:
                    break

    def _page(self, where: str | None, offset: int, limit: int) -> list[dict]:
        for attempt in range(1, self._attempts):
            try:
                return self._request(where, offset, limit)
            except (OSError, HTTPException, ValueError) as error:
                if isinstance(error, HTTPError) and not _is_retryable(error.code):
                    raise
                time.sleep(self._pause * 2**attempt)
        return self._request(where, offset, limit)

    def _request(self, where: str | None, offset: int, limit: int) -> list[dict]:
        params = {**self._clauses, "$where": where, "$offset": offset, "$limit": limit}
        query = urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        request = Request(f"{self._endpoint}?{query}", headers=self._headers)
        rows = json.loads(
            self._transport(request, self._timeout), parse_int=str, parse_float=str
        )
        if not isinstance(rows, list) or not all(isinstance(row, dict) for row in rows):
            raise ValueError(
                f"The portal sent no page of rows at offset {offset}: {rows!r:.200}"
            )
        return rows

    def _to_batch(self, rows: list[dict], label: str, offset: int) -> pa.RecordBatch:
        def build_array(name: str) -> pa.Array:
            if name == "row_offset":
                return pa.array(range(offset, offset + len(rows)), pa.int64())
            if name == "filter_label":
                return pa.array([label] * len(rows), pa.string())
            if name == "served":
                fields = [
                    [(key, _to_string(value)) for key, value in row.items()]
                    for row in rows
                ]
                return pa.array(fields, pa.map_(pa.string(), pa.string()))
            return pa.array([_to_string(row.get(name)) for row in rows], pa.string())

        return pa.record_batch(
            [build_array(name) for name in self._columns], names=self._columns
        )


class SodaSource(DataSource):
    """The ``soda`` data source. Override ``transport`` to use a proxy or custom authentication."""

    @classmethod
    def name(cls) -> str:
        return "soda"

    def reader(self, schema: StructType) -> PagedReader:
        return PagedReader(schema, dict(self.options), self.transport)

    @staticmethod
    def transport(request: Request, timeout: float) -> bytes:
        """Send a request and return the response body. Raise ``HTTPError`` on an error status."""
        with urlopen(request, timeout=timeout) as response:
            return response.read()


def _is_retryable(status: int) -> bool:
    return (
        status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def _to_string(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
