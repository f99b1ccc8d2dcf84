"""The enriched requests view and the standard analytics queries built on it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.numbers import rounded_percent
from requestlake.functions.times import month_label
from requestlake.operators.joins import join_by_request
from requestlake.schemas import FLAG_COLUMNS

TOP_N = 10


def prediction_matches() -> Column:
    """Check whether the predicted agency equals the actual agency. Null if either is null."""
    return (F.col("agency") == F.col("predicted_agency")).alias("prediction_matches")


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions of the max ``model_file``, with no fallback to older models."""
    latest_model = predictions.agg(F.max("model_file")).scalar()
    return predictions.filter(F.col("model_file") == latest_model)


def enrich(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join requests to their predictions. The join key must be unique on both sides."""
    return join_by_request(requests, predictions, "left").select(
        "*", prediction_matches()
    )


def monthly_volume(requests: DataFrame) -> DataFrame:
    """Count requests by creation month, with the change from the previous non-empty month."""
    monthly_counts = requests.groupBy(month_label("created_date").alias("month")).agg(
        F.count("*").alias("complaints")
    )
    change = F.col("complaints") - F.lag("complaints").over(Window.orderBy("month"))
    return monthly_counts.withColumn("change_vs_prev", change).orderBy("month")


def top_complaint_types(requests: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the most frequent normalized complaint types."""
    counts = requests.groupBy("complaint_type_norm").agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), "complaint_type_norm").limit(top_n)


def agreement_by_agency(enriched: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute the match rate for the largest agencies. Missing predictions count as mismatches."""
    match_count = F.count_if("prediction_matches")
    return (
        enriched.groupBy("agency")
        .agg(
            F.count("*").alias("n"),
            rounded_percent(match_count, F.count("*"), 2).alias("pct_match"),
        )
        .orderBy(F.desc("n"), F.asc_nulls_last("agency"))
        .limit(top_n)
    )


def request_summary_cube(enriched: DataFrame) -> DataFrame:
    """Count requests for every combination of month, borough and agency, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions. Requests are pre-aggregated at the
    finest grain, so only the aggregated rows are expanded into the eight grouping sets.
    """
    dimensions = ("created_month", "borough_norm", "agency")
    measures = {
        "n": F.count("*"),
        "n_closed": F.count("closed_date"),
        "n_flagged": F.count_if(F.greatest(*FLAG_COLUMNS)),
        "n_matching": F.count_if("prediction_matches"),
    }
    return (
        enriched.withColumn("created_month", month_label("created_date"))
        .groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("rolled_up", *dimensions, *measures)
    )
