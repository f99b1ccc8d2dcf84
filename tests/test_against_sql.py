"""Tests comparing every query that can be expressed in SQL with its DuckDB equivalent."""

from contextlib import nullcontext
from pathlib import Path
from threading import Lock

import pytest

from requestlake import queries
from requestlake.queries.catalog import discover_queries
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    configured,
    expected,
    run_cases_concurrently,
)

QUERIES = discover_queries()
SQL_FILES = {path.stem for path in Path(queries.__file__).parent.glob("*/*.sql")}

# Most SQL files are named after their query. The rest are shared by several queries.
SQL_FILE_BY_QUERY = {name: name for name in QUERIES if name in SQL_FILES} | {
    "ingest_trailing_year_job": "numbered_year",
    "validate": "clean_requests",
    "validation_job": "clean_requests",
    "write_report": "file_quality_stats",
    "stream_validation": "clean_requests",
    "stream_drift_alerts": "drift_alerts",
}
NONDETERMINISTIC_COLUMNS = {
    "ingest_trailing_year_job": ["source_file"],
    "clean_layer_upkeep_job": ["data_files"],
}
# Sessions share one catalog, so queries that register names in it must run serially.
QUERY_LOCKS = {"serving_job": Lock()}

SETTINGS_PROFILES = {
    "usual": {},
    "as_if_large": LARGE_SCALE_SETTINGS,
    "lenient": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
}
CASES = [
    *((name, "small", "usual") for name in SQL_FILE_BY_QUERY),
    *((name, "awkward", "as_if_large") for name in SQL_FILE_BY_QUERY),
    *(
        (name, "awkward", "lenient")
        for name in SQL_FILE_BY_QUERY
        if name.endswith("_job")
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small, awkward):
    dataset_dirs = {"small": small, "awkward": awkward}

    def assert_matches_sql(session, case):
        name, dataset, profile = case
        with configured(session, SETTINGS_PROFILES[profile]), QUERY_LOCKS.get(
            name, nullcontext()
        ):
            result_df = QUERIES[name](session, dataset_dirs[dataset]).drop(
                *NONDETERMINISTIC_COLUMNS.get(name, ())
            )
            assert_same_rows(
                result_df, expected(dataset_dirs[dataset], SQL_FILE_BY_QUERY[name])
            )

    yield from run_cases_concurrently(request, spark, assert_matches_sql)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_equivalent_sql(comparisons, case):
    comparisons[case].result()
