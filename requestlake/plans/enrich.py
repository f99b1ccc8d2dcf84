"""Stage 3: train the agency classifier on earlier months, test it on the latest and save it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.operators.classifier import fit_classifier
from requestlake.operators.evaluation import (
    SCORE_DIGITS,
    class_scores,
    classification_report,
    model_outcomes,
    overall_scores,
)
from requestlake.operators.scoring import AgencyModel
from requestlake.operators.training import (
    DEFAULT_SETTINGS,
    TEST,
    TrainingSet,
    TrainingSettings,
    filter_trainable_rows,
)
from requestlake.session import checkpointed
from requestlake.sources.models import ModelFolder
from requestlake.sources.reports import collect_json_object, write_report


@dataclass(frozen=True)
class EnrichmentRun:
    """The saved model, its training set, a one-row summary and the report path."""

    model: AgencyModel
    training_set: TrainingSet
    summary: DataFrame
    report_path: str


def run_enrichment(
    requests: DataFrame,
    model_folder: str,
    report_folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> EnrichmentRun:
    """Fit on a sample of the training months, save the model, and evaluate the saved copy."""
    training_data = TrainingSet.of(filter_trainable_rows(requests), settings)
    fitted_model = fit_classifier(training_data.sampled_examples(), settings)
    model = ModelFolder(requests.sparkSession, model_folder).save(fitted_model)
    class_metrics = checkpointed(
        class_scores(model_outcomes(training_data.examples(TEST), model))
    )

    kept_classes = (
        training_data.classes()
        .filter("kept")
        .agg(F.sort_array(F.collect_list("agency")))
    )
    row_counts = {
        "train_rows_available": training_data.train_rows,
        "train_rows_sampled": min(training_data.train_rows, settings.sample_rows),
        "test_rows": training_data.test_rows,
    }
    summary = overall_scores(class_metrics, digits=SCORE_DIGITS).select(
        *(F.lit(count).cast("long").alias(name) for name, count in row_counts.items()),
        F.lit(training_data.test_months).cast("array<string>").alias("test_months"),
        kept_classes.scalar().alias("classes_kept"),
        "accuracy",
        "macro_f1",
        F.lit(model.name).alias("model_file"),
    )
    report = summary.withColumn(
        "details", _aggregate_classification_report(class_metrics).scalar()
    )
    report = report.select(*summary.columns, "details.*")
    return EnrichmentRun(
        model, training_data, summary, write_report(report, report_folder, "enrichment")
    )


def _aggregate_classification_report(class_metrics: DataFrame) -> DataFrame:
    is_class = F.col("row_kind") == "class"
    scores = F.struct("precision", "recall", "f1", "support")
    per_class = collect_json_object(F.when(is_class, F.col("label")), scores).alias(
        "per_class"
    )
    averages = collect_json_object(F.when(~is_class, F.col("row_kind")), scores).alias(
        "averages"
    )
    return classification_report(class_metrics).agg(F.struct(per_class, averages))
