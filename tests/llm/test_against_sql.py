"""Compare corpus queries that can be expressed in SQL with their reference SQL on DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from requestlake.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "benchmark_overlap", "archived_pages"]
)
def test_query_matches_reference_sql(spark, small, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(queries.get_reference_sql(name)))
    assert_same_rows(getattr(queries, name)(spark, small), expected)
