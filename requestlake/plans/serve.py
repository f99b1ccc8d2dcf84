"""Stage 4: publish requests and predictions as SQL tables, and keep both up to date."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.errors import NoDataError
from requestlake.operators import analytics
from requestlake.operators.changes import (
    TRACKED_COLUMNS,
    get_latest_portal_requests,
    upsert_requests,
)
from requestlake.operators.joins import join_by_request
from requestlake.operators.scoring import AgencyModel, predict_requests
from requestlake.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    shuffle_without_redundant_norms,
)
from requestlake.schemas import LINEAGE_COLUMNS
from requestlake.session import checkpointed
from requestlake.sources.models import ModelStore
from requestlake.sources.served import ENRICHED_QUERY, ServedTables

# Logical plan node names of Spark's read-only metadata commands.
_METADATA_COMMAND_PATTERN = re.compile("Show|Describe|Explain")
# Commands that execute during analysis, and so have side effects even under EXPLAIN.
_EAGER_COMMAND_PATTERN = re.compile("ExecuteImmediate|Call")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServingRun:
    """The served model's file name and the row count of each table."""

    model_file: str
    request_rows: int
    prediction_rows: int


def run_serving(
    requests: DataFrame, models: ModelStore, served_folder: str
) -> ServingRun:
    """Overwrite both tables from the clean requests and the latest model, and publish them."""
    model = models.latest()
    served = ServedTables(requests.sparkSession, served_folder)
    served.requests.overwrite(
        shuffle_without_redundant_norms(requests, served.requests.in_buckets)
    )
    stored_requests = served.requests.read()
    served.predictions.overwrite(predict_requests(stored_requests, model))
    predictions = served.predictions.read()
    served.publish()
    run = ServingRun(model.name, stored_requests.count(), predictions.count())
    logger.info(
        "Serving %d requests and %d predictions", run.request_rows, run.prediction_rows
    )
    return run


def register_served_tables(spark: SparkSession, served_folder: str) -> None:
    """Register the stored tables as session-scoped temp views."""
    served = ServedTables(spark, served_folder)
    if not served.requests.exists():
        raise NoDataError(f"Nothing has been served from {served_folder} yet.")
    register_temp_views(served.requests.read(), served.predictions.read())


def register_temp_views(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Register both DataFrames as temp views, and return the ``requests_enriched`` view."""
    requests.drop(*LINEAGE_COLUMNS).createOrReplaceTempView("requests")
    predictions.createOrReplaceTempView("predictions")
    requests.sparkSession.sql(
        f"CREATE OR REPLACE TEMP VIEW requests_enriched AS {ENRICHED_QUERY}"
    )
    return requests.sparkSession.table("requests_enriched")


def answer(
    spark: SparkSession, sql: str | None = None, **parameters
) -> dict[str, DataFrame]:
    """Run ``sql`` against the served tables, or the three default queries if it is omitted."""
    if sql:
        return {"query": run_query(spark, sql, **parameters)}
    requests = spark.table("requests")
    return {
        "monthly_volume": analytics.monthly_volume(requests),
        "top_complaint_types": analytics.top_complaint_types(requests),
        "agreement_by_agency": analytics.agreement_by_agency(
            spark.table("requests_enriched")
        ),
    }


def run_query(spark: SparkSession, sql: str, **parameters) -> DataFrame:
    """Run a read-only query with optional ``:name`` parameters, or SHOW, DESCRIBE or EXPLAIN.

    Anything other than those metadata commands must parse under Spark's query grammar, so a
    statement with side effects raises a ``ParseException`` before it runs.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan = parser.parsePlan(sql)
    node_name = plan.nodeName()
    explained_node_name = (
        plan.logicalPlan().nodeName() if node_name == "ExplainCommand" else ""
    )
    if not _METADATA_COMMAND_PATTERN.match(node_name) or _EAGER_COMMAND_PATTERN.search(
        explained_node_name
    ):
        sql = _validate_query(parser, sql)
    return spark.sql(sql, args=parameters or None)


def _validate_query(parser, statement: str) -> str:
    """Validate a query and strip trailing semicolons, which the query grammar does not accept."""
    try:
        parser.parseQuery(statement)
    except ParseException as error:
        if error.getMessageParameters().get("error") != "';'":
            raise
        return _validate_query(parser, statement.rpartition(";")[0])
    return statement


def describe_served_tables(spark: SparkSession) -> DataFrame:
    """List the columns, data types and null counts of each served table in this session."""

    def describe_table(table_name: str) -> DataFrame:
        schema_rows = run_query(spark, f"DESCRIBE {table_name}").collect()
        column_stats = [
            F.struct(
                F.lit(table_name).alias("object_name"),
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_pos"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(column)).alias("null_values"),
            )
            for position, (column, data_type, _) in enumerate(schema_rows)
        ]
        return (
            spark.table(table_name)
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    return reduce(
        DataFrame.union,
        map(describe_table, ("requests", "predictions", "requests_enriched")),
    )


def backfill_predictions(
    requests: DataFrame, model: AgencyModel, served_folder: str
) -> DataFrame:
    """Score the requests that have no stored prediction, and drop orphaned predictions.

    Returns the updated table, with an ``action`` of ``kept`` or ``inserted``.
    """
    served = ServedTables(requests.sparkSession, served_folder)
    table = served.predictions
    existing_df = table.read()
    texts = requests.select("unique_key", "complaint_type_norm", "descriptor_norm")
    joined_df = checkpointed(join_by_request(texts, existing_df, "left"))
    retained_df = joined_df.filter(F.isnotnull("model_file")).select(
        *existing_df.columns
    )
    table.overwrite(
        retained_df.union(
            predict_requests(joined_df.filter(F.isnull("model_file")), model)
        )
    )
    served.republish()

    existing_keys = existing_df.select("unique_key", F.lit("kept").alias("action"))
    return join_by_request(table.read(), existing_keys, "left").fillna(
        {"action": "inserted"}
    )


def write_prediction_sets(
    requests: DataFrame, models: Sequence[AgencyModel], served_folder: str
) -> DataFrame:
    """Overwrite only the given models' prediction partitions, and return the whole table."""
    table = ServedTables(requests.sparkSession, served_folder).prediction_sets
    if models:
        model_names = [model.name for model in models]
        table.replace_partitions(predict_requests(requests, *models), model_names)
    return table.read()


def merge_portal_changes(
    portal_rows: DataFrame,
    served_folder: str,
    now: datetime,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the portal's current state into the served requests. Nothing is deleted.

    Returns the tracked columns as stored after the upsert, with the ``action`` taken on each key.
    """
    served = ServedTables(portal_rows.sparkSession, served_folder)
    table = served.requests
    existing_df = table.read()
    table.overwrite(
        upsert_requests(
            existing_df, get_latest_portal_requests(portal_rows, now, rules)
        )
    )
    served.republish()
    tracked_df = existing_df.select("unique_key", *TRACKED_COLUMNS)
    return upsert_requests(tracked_df, table.read(), by_key=False)
