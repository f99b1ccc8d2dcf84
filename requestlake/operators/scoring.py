"""Batch inference for a linear text model using joins and aggregations, once per distinct text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.functions.numbers import safe_divide
from requestlake.functions.text import complaint_text
from requestlake.operators.features import (
    deduplicate_texts,
    compute_term_tfidf,
    get_text_key_columns,
    l2_norm,
    add_text_id,
)
from requestlake.operators.joins import LookupTable
from requestlake.session import checkpointed

REVIEW_CONFIDENCE = 0.9

# Sentinel term for intercepts in the weight table. Real terms are never empty.
INTERCEPT_TERM = ""


@dataclass(frozen=True)
class AgencyModel:
    """A TF-IDF logistic regression model. ``terms`` has the columns ``term, idf, weights``.

    Intercepts and weights follow the order of ``labels``. Missing values are treated as zero.
    """

    labels: Sequence[str]
    intercepts: Sequence[float | None]
    terms: DataFrame
    name: str | None = None

    def label_array(self) -> Column:
        """Return the labels as an array literal."""
        return F.lit(list(self.labels)).cast("array<string>")

    def place_of(self, label_col: str) -> Column:
        """Return the zero-based index of the label in column ``label_col``."""
        return (F.array_position(self.label_array(), F.col(label_col)) - 1).cast("int")

    def weight_table(self) -> DataFrame:
        """Return the model as ``label, term, weight`` rows, with intercepts under the empty term."""
        row = (INTERCEPT_TERM, self.intercepts)
        schema = "term string, weights array<double>"
        intercepts = create_local_df(self.terms.sparkSession, [row], schema)
        weight = F.coalesce(F.get("weights", "place"), F.lit(0.0))
        return (
            intercepts.unionByName(self.terms.drop("idf"))
            .select("*", F.posexplode(self.label_array()).alias("place", "label"))
            .select("label", "term", weight.alias("weight"))
        )


def score_texts(texts: DataFrame, model: AgencyModel) -> DataFrame:
    """Compute ``text_id``, class ``scores`` and ``predicted_agency`` for deduplicated rows.

    Ties resolve to the first label. A text with no known terms is scored on the intercepts alone.
    """
    intercepts = dict(enumerate(model.intercepts))
    norm = l2_norm()
    scores = [
        safe_divide(F.expr(f"sum(value * get(weights, {index}))"), norm)
        + (intercepts.get(index) or 0)
        for index in range(len(model.labels))
    ]
    best_index = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    return (
        compute_term_tfidf(texts, model.terms)
        .groupBy(*get_text_key_columns(texts))
        .agg(F.array(*scores).cast("array<double>").alias("scores"))
        .withColumn("predicted_agency", F.get(model.label_array(), best_index))
    )


def probability(score: Column) -> Column:
    """Convert one of a row's ``scores`` to a probability using a numerically stable softmax."""
    max_score = F.array_max("scores")
    exp_sum = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
    )
    return F.exp(score - max_score) / exp_sum


def predict(
    df: DataFrame,
    model: AgencyModel,
    key: str = "unique_key",
    texts: DataFrame | None = None,
) -> DataFrame:
    """Add ``predicted_agency`` and its ``confidence`` to a DataFrame with a ``text`` column.

    ``df`` is scanned twice unless its distinct ``texts`` are provided.
    """
    scored = score_texts(deduplicate_texts(df if texts is None else texts), model)
    predictions = scored.withColumn(
        "confidence", probability(F.array_max("scores"))
    ).drop("scores")
    return (
        LookupTable(predictions, ["text_id"])
        .attach(add_text_id(df), [key])
        .drop("text_id")
    )


def predict_requests(requests: DataFrame, *models: AgencyModel) -> DataFrame:
    """Return one prediction per request and model, using two scans for any number of models."""
    request_texts = requests.select("unique_key", complaint_text().alias("text"))
    model_predictions = (
        score_texts(deduplicate_texts(request_texts), model)
        .withColumn("model_file", F.lit(model.name).cast("string"))
        .drop("scores")
        for model in models
    )
    return (
        LookupTable(reduce(DataFrame.union, model_predictions), ["text_id"])
        .attach(add_text_id(request_texts), ["unique_key"])
        .select("unique_key", "predicted_agency", "model_file")
    )


def find_misrouted_requests(
    requests: DataFrame, model: AgencyModel, min_confidence: float = REVIEW_CONFIDENCE
) -> DataFrame:
    """Return requests confidently predicted as another agency, with the top contributing term.

    Only requests whose actual agency is one of the model's labels are considered.
    """
    request_texts = requests.filter(
        F.array_contains(model.label_array(), F.col("agency"))
    ).select("unique_key", "agency", complaint_text().alias("text"))
    text_agency_pairs = checkpointed(deduplicate_texts(request_texts, "agency"))
    mismatches = (
        score_texts(text_agency_pairs, model)
        .withColumns(
            {
                "confidence": probability(F.array_max("scores")),
                "agency_probability": probability(
                    F.get("scores", model.place_of("agency"))
                ),
            }
        )
        .filter(F.col("predicted_agency") != F.col("agency"))
        .filter(F.col("confidence") >= min_confidence)
        .drop("scores", "n")
    )
    # Keep the other pairs too, without their text, because hot key detection needs their counts.
    all_pairs = add_text_id(text_agency_pairs).join(
        mismatches, ["text_id", "agency"], "left"
    )
    is_mismatch = F.isnotnull("predicted_agency")
    explained = _add_top_contributing_term(
        all_pairs.filter(is_mismatch), model
    ).unionByName(all_pairs.filter(~is_mismatch).drop("text"), allowMissingColumns=True)
    return (
        LookupTable(explained, ["text_id", "agency"], wanted=is_mismatch)
        .attach(add_text_id(request_texts), ["unique_key"])
        .select(
            "unique_key",
            "agency",
            "predicted_agency",
            "confidence",
            "agency_probability",
            "deciding_term",
        )
    )


def _add_top_contributing_term(mismatches: DataFrame, model: AgencyModel) -> DataFrame:
    """Add ``deciding_term``, the term that most favors the predicted agency over the actual one."""

    def get_weight(label_col: str) -> Column:
        return F.coalesce(F.get("weights", model.place_of(label_col)), F.lit(0.0))

    contribution = F.col("value") * (
        get_weight("predicted_agency") - get_weight("agency")
    )
    top_contributor = F.min(
        F.when(F.isnotnull("value"), F.struct(-contribution, "term"))
    )
    return (
        compute_term_tfidf(mismatches, model.terms)
        .groupBy(*get_text_key_columns(mismatches))
        .agg(top_contributor["term"].alias("deciding_term"))
    )
