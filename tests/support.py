"""Helpers for building small test inputs and comparing results."""

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from requestlake.operators.joins import BROADCAST_BYTES, ROWS_PER_SALT
from requestlake.queries.dataset import TABLE_SCHEMAS
from requestlake.queries.equivalents import build_equivalent_sql
from requestlake.schemas import RAW_SCHEMA, REQUESTS_SCHEMA

# Exercise large-scale code paths on small data: disable broadcasts and lower the salting threshold.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES.name: "-1",
    ROWS_PER_SALT.name: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

VALID_RECORD = {
    "created_date": "2025-01-15T08:30:00.000",
    "closed_date": "2025-01-15T10:00:00.000",
    "agency": "ROAD",
    "complaint_type": "Pothole",
    "descriptor": "Deep",
    "borough": "North",
    "incident_zip": "00123",
    "city": "Quay",
    "status": "Closed",
    "latitude": "40.7",
    "longitude": "-73.9",
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_records(*records):
    """Build raw records that default to valid values and to ingestion in the given order."""
    rows = []
    for position, record in enumerate(records):
        month = record.get("file_month", "202501")
        file_name = f"311_{month}_a.json"
        lineage = {
            "file_month": month,
            "source_file": file_name,
            "source_pos": position,
        }
        rows.append({"unique_key": str(position), **VALID_RECORD, **lineage, **record})
    return rows


def make_raw_df(spark, *records):
    return make_df(spark, make_raw_records(*records), RAW_SCHEMA)


def make_requests_df(spark, *requests):
    """Build a DataFrame of clean requests, populating only ``unique_key`` and the given columns."""
    rows = ({"unique_key": str(key), **request} for key, request in enumerate(requests))
    return make_df(spark, rows, f"{REQUESTS_SCHEMA}, file_month string")


def write_dataset(dataset_dir, **tables):
    """Write lists of dicts as a Parquet dataset. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{dataset_dir}/{name}.parquet",
        )
    return str(dataset_dir)


def run_duckdb_sql(dataset_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def expected(dataset_dir, sql_name):
    """Return the expected result by running one of the package's ``.sql`` files in DuckDB."""
    return run_duckdb_sql(dataset_dir, build_equivalent_sql(sql_name))


def collect_dicts(result):
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(result, *columns):
    """Collect rows as tuples in a deterministic order, optionally selecting only some columns."""
    rows = [
        tuple(row[name] for name in columns or row) for row in collect_dicts(result)
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, reference):
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    actual, reference = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, reference)
    )
    assert actual.column_names == reference.column_names, (
        actual.column_names,
        reference.column_names,
    )
    assert actual.num_rows == reference.num_rows, (actual.num_rows, reference.num_rows)
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, reference = actual.sort_by(sort_keys), reference.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        reference_col = reference[name].cast(actual[name].type)
        assert actual_col.is_null().equals(
            reference_col.is_null()
        ), f"{name} is null in other rows"
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col, reference_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(reference_col):
            pairs = zip(actual.to_pylist(), reference.to_pylist(), strict=True)
            raise AssertionError(
                next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )


def read_report(path):
    """Load a JSON report, replacing the ``files`` directory name with the entries stored there."""
    report = json.loads(Path(path).read_text())
    if "files" in report:
        parts = Path(path).with_name(report["files"]).glob("part-*")
        entries = [
            json.loads(line)
            for part in parts
            for line in part.read_bytes().splitlines()
        ]
        report["files"] = sorted(entries, key=lambda entry: entry["source_file"])
    return report


def hash_files(directory):
    """Map every file under a directory to the SHA-256 digest of its content."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: hashlib.sha256(path.read_bytes()).digest() for path in files}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action):
    """Return the total size of the shuffle files that an action writes in a local session.

    Spark may delete them at any time, so they are polled while the action runs.
    """
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_manager.localDirsString())
    sizes = {}
    done = Event()

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def poll_file_sizes(existing_files):
        is_final_poll = False
        while not is_final_poll:
            is_final_poll = done.wait(0.05)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_file_sizes, list_shuffle_files())
        try:
            action()
        finally:
            done.set()
        poll_future.result()
    return sum(sizes.values())


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_cases_concurrently(request, spark, check):
    """Yield a dict mapping each selected ``case`` to the future of ``check(session, case)``.

    Intended for module-scoped fixtures. Runs one case per core, since a single case leaves most
    cores idle.
    """
    items = (item for item in request.session.items if item.module is request.module)
    cases = (
        item.callspec.params["case"] for item in items if "case" in item.fixturenames
    )
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        yield {case: pool.submit(check, spark.newSession(), case) for case in cases}
        pool.shutdown(cancel_futures=True)


def _sort_key(row):
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    non_floats = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_floats, floats
