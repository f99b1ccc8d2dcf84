"""The serving layer: tables that analysts query."""

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from requestlake.schemas import PREDICTIONS_SCHEMA, REQUESTS_SCHEMA
from requestlake.sources.tables import BucketedTable, VersionedTable

ENRICHED_QUERY = """
SELECT /*+ MERGE(predictions) */ *, agency = predicted_agency AS prediction_matches
FROM requests LEFT JOIN predictions USING (unique_key)
"""


class ServedTables:
    """Stores requests and predictions separately, so retraining never rewrites validated data.

    Both tables hold at most one row per request and share the same bucketing, so the enriched view
    joins them without a shuffle. ``prediction_sets`` holds full prediction sets for multiple
    models, partitioned by model.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._origin = f"Served from {folder}"
        self.requests = BucketedTable(
            spark, f"{folder}/requests", REQUESTS_SCHEMA, "unique_key"
        )
        self.predictions = BucketedTable(
            spark, f"{folder}/predictions", PREDICTIONS_SCHEMA, "unique_key"
        )
        self.prediction_sets = VersionedTable(
            spark, f"{folder}/prediction_sets", PREDICTIONS_SCHEMA, ("model_file",)
        )

    def publish(self) -> None:
        """Point ``requests``, ``predictions`` and ``requests_enriched`` at the current files.

        These are permanent views in the current database, visible to every session that shares the
        catalog for as long as the catalog exists. This session's temporary views with the same
        names are dropped.
        """
        tables = {"requests": self.requests, "predictions": self.predictions}
        queries = {name: table.query() for name, table in tables.items()}
        for name, query in {**queries, "requests_enriched": ENRICHED_QUERY}.items():
            self._spark.catalog.dropTempView(name)
            statement = f"CREATE OR REPLACE VIEW {name} COMMENT :origin AS {query}"
            self._spark.sql(statement, args={"origin": self._origin})
        for table in tables.values():
            table.unregister_replaced()

    def republish(self) -> None:
        """Refresh the catalog views, but only if they were published from this folder."""
        catalog = self._spark.catalog
        try:
            published_origin = catalog.getTable(
                f"{catalog.currentDatabase()}.requests"
            ).description
        except AnalysisException:
            return
        if published_origin == self._origin:
            self.publish()
