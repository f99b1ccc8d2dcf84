"""Tests for the serving tables, SQL queries, the end-to-end pipeline and the CLI."""

from pathlib import Path

import pytest
from pyspark.errors import ParseException

from requestlake.cli import main
from requestlake.errors import NoModelError
from requestlake.operators.training import TrainingSettings
from requestlake.plans import serve
from requestlake.plans.end_to_end import Lake
from requestlake.queries.dataset import PORTAL_READ_AT, Dataset
from requestlake.queries.serving import served_catalog_job
from requestlake.schemas import REQUEST_COLUMNS
from requestlake.sources.models import ModelFolder
from requestlake.sources.portal import TablePortal
from requestlake.sources.served import ServedTables
from tests.support import (
    assert_same_rows,
    collect_dicts,
    expected,
    hash_files,
    get_physical_plan,
    collect_sorted_tuples,
    write_dataset,
)


@pytest.fixture
def data(spark, tiny):
    return Dataset(spark, tiny)


@pytest.fixture(scope="module")
def served(spark, tiny, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("served"))
    data = Dataset(spark, tiny)
    return folder, [
        serve.run_serving(data.clean(), data.models(), folder) for _ in range(2)
    ]


def test_rebuild_overwrites_both_tables_across_sessions(spark, served, data):
    folder, runs = served
    request_count = data.clean().count()
    assert (
        runs
        == [serve.ServingRun(data.models().names()[-1], request_count, request_count)]
        * 2
    )

    session = spark.newSession()
    assert session.table("requests").columns == list(REQUEST_COLUMNS)
    assert (
        session.table("requests_enriched").dropna(subset="model_file").count()
        == request_count
    )
    assert "Exchange" not in get_physical_plan(session.table("requests_enriched"))


def test_serving_without_model_fails_before_writing(spark, data, folder):
    with pytest.raises(NoModelError):
        serve.run_serving(data.clean(), ModelFolder(spark, f"{folder}/models"), folder)
    assert hash_files(folder) == {}


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW requests",
        "INSERT INTO predictions SELECT * FROM predictions",
        "WITH p AS (SELECT * FROM predictions) INSERT OVERWRITE predictions SELECT * FROM p",
        "SELECT 1); DROP VIEW requests; (SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "FROM predictions -- ;\n INSERT INTO predictions SELECT *;",
        "BEGIN DROP VIEW requests; END",
        "EXECUTE IMMEDIATE 'DROP VIEW requests'",
        "EXPLAIN EXECUTE IMMEDIATE 'DROP VIEW requests'",
    ],
)
def test_run_query_rejects_statements_with_side_effects(spark, served, statement):
    serve.register_served_tables(spark, served[0])
    with pytest.raises(ParseException):
        serve.run_query(spark, statement)


@pytest.mark.parametrize(
    ("statement", "sign"),
    [
        ("SELECT count(*) > 0 FROM requests; -- total; all of them", "True"),
        ("SELECT ';--' /* ; */ ;;", ";--"),
        ("DESCRIBE predictions;", "predicted_agency"),
        ("-- what is there?\nSHOW TABLES", "requests_enriched"),
        ("EXPLAIN SELECT * FROM requests", "Physical Plan"),
    ],
)
def test_run_query_accepts_trailing_semicolons_and_metadata_commands(
    spark, served, statement, sign
):
    serve.register_served_tables(spark, served[0])
    assert sign in str(serve.run_query(spark, statement).collect())


def test_catalog_describes_columns_and_other_sessions_see_updates(
    spark, data, tiny, folder
):
    enriched = expected(tiny, "serving_job")
    catalog_rows = collect_dicts(served_catalog_job(spark, tiny).orderBy("column_pos"))
    expected_columns = {
        "requests": list(REQUEST_COLUMNS),
        "predictions": ["unique_key", "predicted_agency", "model_file"],
        "requests_enriched": enriched.column_names,
    }
    for name, columns in expected_columns.items():
        assert [
            row["column_name"] for row in catalog_rows if row["object_name"] == name
        ] == columns
    dtypes = dict(spark.table("requests_enriched").dtypes)
    for row in catalog_rows:
        column = enriched[row["column_name"]]
        expected_stats = dtypes[row["column_name"]], len(column), column.null_count
        assert (row["data_type"], row["n_rows"], row["null_values"]) == expected_stats

    session = spark.newSession()
    serve.run_serving(data.clean().limit(5), data.models(), folder)
    table_count = session.sql("SHOW TABLES").count()
    assert session.table("requests_enriched").count() == 5
    merged_df = serve.merge_portal_changes(data.portal(), folder, PORTAL_READ_AT)
    assert session.table("requests_enriched").count() == merged_df.count()
    assert session.sql("SHOW TABLES").count() == table_count


def test_run_query_supports_ordering_comments_and_parameters(spark, served):
    serve.register_served_tables(spark, served[0])
    sql = """WITH sizes AS (SELECT agency, count(*) AS n FROM requests GROUP BY agency)
             SELECT n FROM sizes WHERE n > :least ORDER BY n DESC -- largest first
             ;"""
    counts = [n for (n,) in serve.run_query(spark, sql, least=10).collect()]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 10


def test_default_queries_run_when_no_query_is_given(spark, data, tiny):
    serve.register_temp_views(data.clean(), data.predictions())
    results = serve.answer(spark)
    assert list(results) == [
        "monthly_volume",
        "top_complaint_types",
        "agreement_by_agency",
    ]
    for name, result_df in results.items():
        assert_same_rows(result_df, expected(tiny, name))


def test_backfill_predictions_is_idempotent(data, folder):
    model_store = data.models()
    first_df = serve.backfill_predictions(data.clean(), model_store.latest(), folder)
    second_df = serve.backfill_predictions(
        data.clean(), model_store.load(model_store.names()[0]), folder
    )
    assert collect_sorted_tuples(first_df.drop("action")) == collect_sorted_tuples(
        second_df.drop("action")
    )
    assert set(
        collect_sorted_tuples(first_df, "action")
        + collect_sorted_tuples(second_df, "action")
    ) == {("inserted",), ("kept",)}


def test_merge_portal_changes_is_idempotent(spark, data, folder):
    table = ServedTables(spark, folder).requests
    table.overwrite(data.clean())
    serve.merge_portal_changes(data.portal(), folder, PORTAL_READ_AT)
    merged_df = table.read()
    rerun_df = serve.merge_portal_changes(data.portal(), folder, PORTAL_READ_AT)
    assert set(collect_sorted_tuples(rerun_df, "action")) == {("unchanged",)}
    assert_same_rows(table.read(), merged_df)


def test_rebuilding_one_prediction_set_preserves_the_others(spark, data, folder):
    model_store = data.models()
    prediction_sets = ServedTables(spark, folder).prediction_sets
    old_model, new_model = (model_store.load(name) for name in model_store.names()[:2])
    rows_before = collect_sorted_tuples(
        serve.write_prediction_sets(data.clean(), [old_model, new_model], folder)
    )
    old_model_files = prediction_sets.read([old_model.name]).inputFiles()
    assert (
        collect_sorted_tuples(
            serve.write_prediction_sets(data.clean(), [new_model], folder)
        )
        == rows_before
    )
    assert prediction_sets.read([old_model.name]).inputFiles() == old_model_files


def test_resuming_a_partial_run_stores_each_row_exactly_once(
    spark, data, tiny, tmp_path
):
    lake = Lake(spark, tmp_path / "lake", training=TrainingSettings(min_class_rows=100))
    lake.ingest(TablePortal(data.portal()), PORTAL_READ_AT)
    lake.validate(PORTAL_READ_AT)
    monthly_stats = collect_dicts(
        lake.run_all(TablePortal(data.portal()), PORTAL_READ_AT)
    )

    raw_rows = [
        {**r, "source_file": r["file_month"]}
        for r in collect_dicts(expected(tiny, "numbered_year"))
    ]
    dataset_dir = write_dataset(tmp_path, raw_requests=raw_rows)
    clean_rows = collect_dicts(expected(dataset_dir, "periods"))
    usable_rows = collect_dicts(expected(dataset_dir, "training_set"))
    expected_rows_by_metric = {
        "rows_landed": raw_rows,
        "rows_clean": clean_rows,
        "rows_scored": clean_rows,
        "rows_usable": usable_rows,
        "rows_recent": [row for row in clean_rows if row["recent"]],
    }
    assert len(monthly_stats) == 13
    for stats in monthly_stats:
        assert stats["is_test"] == (stats["file_month"] >= "202507")
        for metric, rows in expected_rows_by_metric.items():
            assert stats[metric] == sum(
                row["file_month"] == stats["file_month"] for row in rows
            )
    assert sum(stats["rows_right"] for stats in monthly_stats) > 0.9 * len(usable_rows)
    report_paths = sorted(Path(lake.folder("reports")).glob("*.json"))
    report_types = [path.name.split("_")[0] for path in report_paths]
    assert report_types == ["enrichment", "observability", "quality", "quality"]


def test_cli_runs_builtin_job(spark, tiny, folder):
    assert main(["job", "monthly_volume", tiny, "--output", f"{folder}/out"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{folder}/out"), expected(tiny, "monthly_volume")
    )
