"""Streaming agency predictions and their agreement with the city's actual assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from requestlake.functions.numbers import percent, total
from requestlake.functions.text import raw_complaint_text
from requestlake.functions.times import month_key, parse_timestamp
from requestlake.operators.analytics import prediction_matches
from requestlake.operators.joins import broadcast_if_small
from requestlake.operators.scoring import predict
from requestlake.session import checkpointed
from requestlake.sources.models import ModelStore
from requestlake.streaming.base import BatchCommitMarker, TableUpdateJob

_ROUTES_SCHEMA = (
    "row_id bigint, unique_key string, predicted_agency string, model_file string, "
    "prediction_matches boolean"
)
_ARRIVALS_SCHEMA = (
    "unique_key string, created_month string, agency string, model_file string, "
    "predicted_agency string, n bigint, side string"
)
_AGREEMENT_SCHEMA = "model_file string, created_month string, n bigint, n_matching bigint, pct_match double"


class AgencyRouter(TableUpdateJob):
    """Predicts an agency for each incoming portal row, loading the latest model for each batch."""

    def __init__(self, spark: SparkSession, folder: str, model_store: ModelStore):
        super().__init__(spark, folder)
        self._models = model_store
        self._routes = self.open_table("routes", _ROUTES_SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Fail fast if there is no model, rather than inside the first batch.
        self._models.latest()
        text = raw_complaint_text().alias("text")
        return super().writer(stream_df.select("row_id", "unique_key", "agency", text))

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        if marker.is_missing_from(self._routes):
            model = self._models.latest()
            routes_df = predict(checkpointed(batch_df), model, key="row_id").select(
                "*", F.lit(model.name).alias("model_file"), prediction_matches()
            )
            self._routes.append(routes_df, marker.notes)

    def result(self) -> DataFrame:
        return self._routes.read()


def union_requests_and_predictions(
    portal_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Union both streams, tagged by ``side``, into the input for ``AgreementTracker``."""
    requests_df = portal_df.select(
        F.lit("request").alias("side"),
        "unique_key",
        month_key(parse_timestamp("created_date")).alias("created_month"),
        "agency",
    ).dropna(subset=["unique_key", "created_month"])
    tagged_predictions_df = predictions_df.withColumn("side", F.lit("prediction"))
    return requests_df.unionByName(tagged_predictions_df, allowMissingColumns=True)


class AgreementTracker(TableUpdateJob):
    """Joins requests to predictions and counts the pairs that agree, by model and month.

    Either side of the join can arrive arbitrarily late, so both are stored, with identical rows
    collapsed into a count. A pair is counted in the batch that completes it, and only the files
    whose key ranges overlap that batch's keys are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._arrivals = self.open_table(
            "arrivals", _ARRIVALS_SCHEMA, "side", key="unique_key"
        )
        self._counts = self.open_table("counts", _AGREEMENT_SCHEMA)

    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        # Commit the arrivals table last so that a replayed batch reads the same join state.
        if not marker.is_missing_from(self._arrivals):
            return
        new_df = checkpointed(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("n"))
        )
        if marker.is_missing_from(self._counts):
            match_count = F.when(prediction_matches(), F.col("n")).alias("n_matching")
            pairs_df = self._completed_pairs(new_df).select(
                "model_file", "created_month", "n", match_count
            )
            counts_df = (
                pairs_df.unionByName(self._counts.read().drop("pct_match"))
                .groupBy("model_file", "created_month")
                .agg(total("n").alias("n"), total("n_matching").alias("n_matching"))
                .withColumn("pct_match", percent("n_matching", "n"))
            )
            self._counts.overwrite(counts_df, marker.notes)
        self._arrivals.append(self._arrivals.in_key_order(new_df), marker.notes)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _completed_pairs(self, new_df: DataFrame) -> DataFrame:
        def select_requests(df: DataFrame) -> DataFrame:
            columns = "unique_key", "created_month", "agency", "n"
            return df.filter("side = 'request'").select(*columns)

        def select_predictions(df: DataFrame) -> DataFrame:
            columns = (
                "unique_key",
                "model_file",
                "predicted_agency",
                F.col("n").alias("copies"),
            )
            return df.filter("side = 'prediction'").select(*columns)

        def join_sides(left_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            joined_df = left_df.join(broadcast_if_small(incoming_df), "unique_key")
            return joined_df.withColumn("n", F.col("n") * F.col("copies"))

        existing_df = self._arrivals.read_files(self._arrivals.files_near(new_df))
        new_prediction_pairs_df = join_sides(
            select_requests(existing_df.unionByName(new_df)), select_predictions(new_df)
        )
        return new_prediction_pairs_df.unionByName(
            join_sides(select_predictions(existing_df), select_requests(new_df))
        )
