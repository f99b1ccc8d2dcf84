"""Tests for month windows, portal sources and ingestion into the raw layer."""

import json
import re
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requestlake.errors import PortalError
from requestlake.operators.windows import list_month_windows, get_trailing_range
from requestlake.plans.end_to_end import Lake
from requestlake.plans.ingest import ingest_range, pull_recent_sample
from requestlake.queries.dataset import Dataset
from requestlake.queries.ingestion import live_portal_pull
from requestlake.schemas import PORTAL_SCHEMA, REQUEST_FIELDS, RESPONSES_SCHEMA
from requestlake.sources import web_source
from requestlake.sources.portal import TablePortal
from requestlake.sources.raw_layer import RawLayer
from requestlake.sources.recorded_portal import RecordedPortal
from requestlake.sources.web_portal import WebPortal, build_window_filter
from tests.support import hash_files, make_df, get_physical_plan, collect_sorted_tuples

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (1, 2, 3, 4))
datetime_strategy = st.datetimes(datetime(2023, 1, 1), datetime(2026, 1, 1))


@pytest.fixture
def portal(spark):
    rows = [
        ("9", "2025-01-31T23:59:59.999"),
        (None, "2025-01-05T00:00:00.000"),
        ("10", "2025-01-20T00:00:00.000"),
        ("11", "2025-01-32T00:00:00.000"),
        ("12", "2025-03-01T00:00:00.000"),
        ("13", "2025-04-01T00:00:00.000"),
    ]
    records = (
        {"row_id": row_id, "unique_key": key, "created_date": created_date}
        for row_id, (key, created_date) in enumerate(rows)
    )
    return TablePortal(make_df(spark, records, PORTAL_SCHEMA))


def landed(spark, folder):
    return collect_sorted_tuples(
        RawLayer(spark, folder).records(), "file_month", "source_pos", "unique_key"
    )


QUARTER_ROWS = [
    ("202501", 0, "10"),
    ("202501", 1, "9"),
    ("202501", 2, None),
    ("202503", 0, "12"),
]


def test_trailing_year_excludes_current_day():
    now = datetime(2025, 8, 12, 19)
    assert get_trailing_range(now) == (datetime(2024, 8, 12), datetime(2025, 8, 12))


@settings(max_examples=10, deadline=None, database=None)
@given(datetime_strategy, datetime_strategy)
def test_month_windows_cover_range_without_gaps_or_overlaps(spark, start, end):
    windows = list_month_windows(spark, start, end)
    assert sum((w.end - w.start for w in windows), timedelta()) == max(
        end - start, timedelta()
    )
    assert all(window.file_month == f"{window.start:%Y%m}" for window in windows)
    for earlier, later in pairwise(windows):
        assert (
            earlier.end
            == later.start
            == datetime(later.start.year, later.start.month, 1)
        )


def test_ingest_is_idempotent_including_empty_months(spark, portal, folder):
    first_log = ingest_range(portal, folder, JANUARY, APRIL)
    file_hashes = hash_files(folder)
    second_log = ingest_range(portal, folder, JANUARY, APRIL)

    assert [
        n for _, n in collect_sorted_tuples(first_log, "file_month", "rows_landed")
    ] == [3, 0, 1]
    for month, action, file_name in collect_sorted_tuples(
        second_log, "file_month", "action", "existing_file"
    ):
        assert action == "skipped"
        assert re.fullmatch(rf"311_{month}_\d{{8}}T\d{{6}}Z\.json", file_name)
    assert hash_files(folder) == file_hashes
    assert landed(spark, folder) == QUARTER_ROWS


def test_partially_ingested_month_is_skipped_and_recorded_in_manifest(
    spark, portal, folder
):
    ingest_range(portal, folder, JANUARY, datetime(2025, 1, 10))
    ingest_range(portal, folder, JANUARY, APRIL)
    assert landed(spark, folder) == [("202501", 0, None), ("202503", 0, "12")]
    assert (
        RawLayer(spark, folder).manifest()["202501"]["window_end"]
        == "2025-01-10T00:00:00"
    )


def test_month_is_not_committed_when_write_fails(spark, portal, folder, monkeypatch):
    def pull_with_march_failure(windows):
        error_col = F.when(F.col("file_month") == "202503", F.raise_error("lost"))
        return TablePortal.pull(portal, windows).withColumn(
            "city", error_col.cast("string")
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(portal, "pull", pull_with_march_failure)
        ingest_range(portal, folder, JANUARY, APRIL, months_per_write=1)
    log = ingest_range(portal, folder, JANUARY, APRIL)
    actions = [
        action for _, action in collect_sorted_tuples(log, "file_month", "action")
    ]
    assert actions == ["skipped", "skipped", "landed"]
    assert landed(spark, folder) == QUARTER_ROWS


def test_scan_pushes_down_window_filter_and_prunes_columns(spark, tiny):
    scan = TablePortal(Dataset(spark, tiny).portal()).scan(
        list_month_windows(spark, MARCH, APRIL)
    )
    plan = get_physical_plan(scan)
    assert "GreaterThanOrEqual(created_date,2025-03-01T00:00:00.000)" in plan
    assert "resolution_note" not in plan


def test_pagination_has_no_gaps_or_overlaps(spark, awkward):
    portal = TablePortal(Dataset(spark, awkward).portal())
    tied_rows_query = {
        "where": "unique_key = '78'",
        "columns": ["row_id"],
        "order": [F.asc("unique_key")],
    }
    pages = [
        collect_sorted_tuples(portal.slice(**tied_rows_query, limit=7, offset=offset))
        for offset in (0, 7, 14)
    ]
    assert [row for page in pages for row in page] == collect_sorted_tuples(
        portal.slice(**tied_rows_query, limit=21)
    )
    assert (
        collect_sorted_tuples(portal.slice(**tied_rows_query, limit=10**7, offset=7))[
            :7
        ]
        == pages[1]
    )


def test_each_sample_is_written_under_a_unique_name(portal, folder):
    for _ in range(2):
        sample = pull_recent_sample(portal, folder, size=2)
        assert collect_sorted_tuples(sample, "sample_rank", "unique_key") == [
            (1, "13"),
            (2, "12"),
        ]
    assert len(list(Path(folder).glob("311_sample_*.json"))) == 2


def read_pages(monkeypatch, rows, failures=(), **options):
    """Run the reader on stubbed rows and return the rows read, HTTP requests and sleep times."""
    http_requests, sleeps, failures = [], [], list(failures)

    def transport(request, timeout):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        http_requests.append(
            {**query, "token": request.get_header("X-app-token"), "timeout": timeout}
        )
        if failures:
            raise HTTPError(request.full_url, failures.pop(0), "Refused", {}, None)
        return json.dumps(
            rows[int(query["$offset"]) :][: int(query["$limit"])]
        ).encode()

    monkeypatch.setattr(web_source.time, "sleep", sleeps.append)
    schema = StructType().add("row_offset", "long").add("unique_key", "string")
    reader = web_source.PagedReader(
        schema, {"endpoint": "https://x.invalid", **options}, transport
    )
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return (
        sorted(row for batch in batches for row in collect_sorted_tuples(batch)),
        http_requests,
        sleeps,
    )


def test_pagination_stops_on_short_page_and_sleeps_between_requests(monkeypatch):
    rows = [{"unique_key": 7}, {}, {"unique_key": "b"}, {"unique_key": True}]
    actual, http_requests, sleeps = read_pages(monkeypatch, rows, page_size="2")
    assert actual == [(0, "7"), (1, None), (2, "b"), (3, "true")]
    assert [
        (request["$offset"], request["token"], request["timeout"])
        for request in http_requests
    ] == [(offset, None, 60) for offset in "024"]
    assert sleeps == [0.5, 0.5]


def test_pages_of_a_slice_are_split_across_partitions(monkeypatch):
    rows = [{"unique_key": str(key)} for key in range(30)]
    # The token is a dummy value.
    options = {
        "page_size": "4",
        "lanes": "3",
        "offset": "3",
        "limit": "22",
        "token": "test-token",
    }
    actual, http_requests, _ = read_pages(monkeypatch, rows, **options)
    assert actual == [(key, str(key)) for key in range(3, 25)]
    assert [request["token"] for request in http_requests] == ["test-token"] * 6


def test_each_task_throttles_requests_across_filters(monkeypatch):
    filters = json.dumps({"first": "a", "second": "b"})
    _, http_requests, sleeps = read_pages(
        monkeypatch, [{}] * 7, page_size="2", lanes="3", filters=filters
    )
    assert (len(http_requests), sleeps) == (12, [0.5] * (12 - 3))


def test_retries_only_transient_http_errors_up_to_limit(monkeypatch):
    actual, _, sleeps = read_pages(monkeypatch, [{}], failures=[429, 503])
    assert (actual, sleeps) == ([(0, None)], [1.0, 2.0])
    for failures in ([403], [503] * 4):
        with pytest.raises(HTTPError):
            read_pages(monkeypatch, [{}], failures)


def make_stub_source(pages, broken=False):
    """Return a stub source class that serves ``pages``, keyed by filter, and is pickled by value."""
    fields = ",".join(REQUEST_FIELDS)

    class CannedSource(web_source.SodaSource):
        @staticmethod
        def transport(request, timeout):
            if broken:
                raise HTTPError(request.full_url, 503, "Service Unavailable", {}, None)
            query = dict(parse_qsl(urlsplit(request.full_url).query))
            if query.get("$select", fields) != fields:
                raise ValueError(query)
            rows = pages[query["$where"]][int(query["$offset"]) :]
            return json.dumps(rows[: int(query["$limit"])]).encode()

    return CannedSource


def test_web_portal_ingest_succeeds_on_rerun_after_service_error(spark, folder):
    month_start = "'2025-0{}-01T00:00:00.000'"
    clause = f"created_date >= {month_start} AND created_date < {month_start}"
    pages = {
        clause.format(1, 2): [{"unique_key": key} for key in "abcde"],
        clause.format(2, 3): [],
    }

    def ingest(source):
        portal = WebPortal(
            spark, "https://x.invalid", source=source, page_size=1, pause=0
        )
        return ingest_range(portal, folder, JANUARY, MARCH)

    with pytest.raises(Exception, match="503"):
        ingest(make_stub_source(pages, broken=True))
    assert RawLayer(spark, folder).manifest() == {}
    ingest(make_stub_source(pages))
    assert landed(spark, folder) == [
        ("202501", position, key) for position, key in enumerate("abcde")
    ]


def test_months_ingested_before_a_failure_stay_committed(spark, folder):
    first, second, *_ = list_month_windows(spark, *get_trailing_range(APRIL))
    pages = {
        build_window_filter(window): [{"unique_key": "a"}] for window in (first, second)
    }
    portal = WebPortal(
        spark, "https://x.invalid", connections=1, source=make_stub_source(pages)
    )
    with pytest.raises(Exception, match="KeyError"):
        Lake(spark, folder).run_all(portal, APRIL)
    assert landed(spark, f"{folder}/raw") == [("202404", 0, "a"), ("202405", 0, "a")]


def test_web_sample_preserves_unknown_columns(spark, folder):
    records = [
        {"unique_key": "a", "channel": "web"},
        {"unique_key": "b", ":geo.x": {"at": "1"}},
    ]
    source = make_stub_source({"created_date IS NOT NULL": records})
    sample = pull_recent_sample(
        WebPortal(spark, "https://x.invalid", source=source), folder
    )
    assert sample.columns == ["sample_rank", ":geo.x", "channel", "unique_key"]
    assert collect_sorted_tuples(sample) == [
        (1, None, "web", "a"),
        (2, '{"at": "1"}', None, "b"),
    ]


def test_replaying_recorded_responses_matches_live_pull(spark, folder):
    # Synthetic responses as (month, offset, HTTP status, keys), in arrival order.
    responses = [
        (1, 0, 200, "x"),
        (1, 0, 200, "ab"),
        (1, 0, 503, "yz"),
        (1, 2, 200, "c"),
        (1, 2, 200, None),
        (1, 4, 200, "z"),
        (2, 0, 200, ""),
        (3, 0, 429, "de"),
        (3, 2, 200, "f"),
    ]
    rows = (
        {
            "response_id": response_id,
            "window_start": datetime(2025, month, 1),
            "window_end": datetime(2025, month + 1, 1),
            "page_limit": 2,
            "page_offset": offset,
            "http_status": status,
            "body": (
                "<html>"
                if keys is None
                else json.dumps([{"unique_key": key} for key in keys])
            ),
        }
        for response_id, (month, offset, status, keys) in enumerate(responses)
    )
    portal = RecordedPortal(make_df(spark, rows, RESPONSES_SCHEMA))
    with pytest.raises(PortalError, match="202503"):
        ingest_range(portal, folder, JANUARY, APRIL, months_per_write=1)
    assert landed(spark, folder) == [
        ("202501", position, key) for position, key in enumerate("abc")
    ]
    assert list(RawLayer(spark, folder).manifest()) == ["202501", "202502"]


def test_recorded_year_is_ingested_with_contiguous_positions(spark, tiny):
    by_month = live_portal_pull(spark, tiny).groupBy("file_month")
    month_stats = collect_sorted_tuples(
        by_month.agg(F.count_distinct("source_pos"), F.max("source_pos"), F.count("*"))
    )
    assert len(month_stats) > 6 and all(
        distinct_count == max_pos + 1 == row_count
        for _, distinct_count, max_pos, row_count in month_stats
    )
