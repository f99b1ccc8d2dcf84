"""Queries that build, maintain and run SQL over the serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.functions.text import complaint_text
from requestlake.operators import analytics, scoring
from requestlake.plans import serve
from requestlake.queries.dataset import (
    MONITORED_AT,
    PORTAL_READ_AT,
    TEXT_COLUMNS,
    Dataset,
)
from requestlake.session import new_run_folder
from requestlake.sources.served import ServedTables

AGREEMENT_BY_BOROUGH_SQL = """
SELECT borough_norm,
       count(*) AS n,
       count(predicted_agency) AS n_predicted,
       count_if(prediction_matches) AS n_matching,
       100D * count(*) / sum(count(*)) OVER () AS pct_of_requests,
       (SELECT count(*) FROM predictions) AS predictions_total
FROM requests_enriched
GROUP BY borough_norm
"""

LONG_OPEN_REQUESTS_SQL = """
SELECT agency, predicted_agency, count(*) AS n, min(created_date) AS oldest
FROM requests_enriched
WHERE closed_date IS NULL AND datediff(CAST(:today AS DATE), CAST(created_date AS DATE)) > :days
GROUP BY agency, predicted_agency
"""


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the requests serving table, which omits lineage columns, and read it back."""
    table = ServedTables(spark, new_run_folder(spark)).requests
    table.overwrite(Dataset(spark, folder).clean())
    return table.read()


def predict_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's predicted agency and probability from the latest saved model."""
    dataset = Dataset(spark, folder)
    texts = _load_request_texts(dataset).select(
        "unique_key", complaint_text().alias("text")
    )
    return scoring.predict(texts, dataset.models().latest()).drop("text")


def latest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest saved model's file name and its prediction count per agency."""
    dataset = Dataset(spark, folder)
    predictions = scoring.predict_requests(
        _load_request_texts(dataset), dataset.models().latest()
    )
    return predictions.groupBy("model_file", "predicted_agency").agg(
        F.count("*").alias("n")
    )


def predictions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest saved model's predictions for all requests and read the table back."""
    dataset = Dataset(spark, folder)
    table = ServedTables(spark, new_run_folder(spark)).predictions
    table.overwrite(
        scoring.predict_requests(
            _load_request_texts(dataset), dataset.models().latest()
        )
    )
    return table.read()


def serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both serving tables with the latest saved model and return the enriched view."""
    dataset = Dataset(spark, folder)
    serve.run_serving(dataset.clean(), dataset.models(), new_run_folder(spark))
    return spark.table("requests_enriched")


def served_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the serving tables and describe them from a session that shares only the catalog."""
    serving_job(spark, folder)
    columns_df = serve.describe_served_tables(spark.newSession())
    return create_local_df(spark, columns_df.collect(), columns_df.schema.toDDL())


def requests_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view that joins requests to their stored predictions."""
    dataset = Dataset(spark, folder)
    return serve.register_temp_views(dataset.clean(), dataset.predictions())


def adhoc_sql_job(
    spark: SparkSession, folder: str, sql: str = AGREEMENT_BY_BOROUGH_SQL
) -> DataFrame:
    """Run a SQL query over the three serving views. Defaults to prediction agreement by borough."""
    requests_enriched(spark, folder)
    return serve.answer(spark, sql)["query"]


def adhoc_sql(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Run a parameterized query that counts long-open requests by assigned and predicted agency."""
    requests_enriched(spark, folder)
    return serve.run_query(
        spark, LONG_OPEN_REQUESTS_SQL, today=f"{MONITORED_AT:%Y-%m-%d}", days=days
    )


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per month, with the month-over-month change."""
    return analytics.monthly_volume(Dataset(spark, folder).clean())


def top_complaint_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent complaint types."""
    return analytics.top_complaint_types(Dataset(spark, folder).clean())


def agreement_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the agreement rate of stored predictions for the ten largest agencies."""
    dataset = Dataset(spark, folder)
    return analytics.agreement_by_agency(
        analytics.enrich(dataset.clean(), dataset.predictions())
    )


def request_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute counts and agreement by month, borough and agency, with all subtotals."""
    dataset = Dataset(spark, folder)
    return analytics.request_summary_cube(
        analytics.enrich(dataset.clean(), dataset.predictions())
    )


def score_missing_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the predictions table by scoring only requests without a prediction."""
    dataset = Dataset(spark, folder)
    served_folder = new_run_folder(spark)
    ServedTables(spark, served_folder).predictions.overwrite(dataset.predictions())
    return serve.backfill_predictions(
        dataset.clean(), dataset.models().latest(), served_folder
    )


def misrouting_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests for which the latest model predicts another agency with high confidence."""
    dataset = Dataset(spark, folder)
    return scoring.find_misrouted_requests(
        _load_request_texts(dataset, "agency"), dataset.models().latest()
    )


def portal_changes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current portal snapshot into the requests serving table."""
    dataset = Dataset(spark, folder)
    served_folder = new_run_folder(spark)
    ServedTables(spark, served_folder).requests.overwrite(dataset.clean())
    return serve.merge_portal_changes(dataset.portal(), served_folder, PORTAL_READ_AT)


def _load_request_texts(dataset: Dataset, *extra_cols: str) -> DataFrame:
    return dataset.clean_once("unique_key", *TEXT_COLUMNS, *extra_cols)
