"""Data preparation, feature extraction, training and evaluation for the agency classifier."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.functions.numbers import percent
from requestlake.functions.text import complaint_text
from requestlake.operators import features
from requestlake.operators.classifier import fit_classifier
from requestlake.operators.scoring import AgencyModel, predict
from requestlake.operators.training import (
    DEFAULT_SETTINGS,
    TEST,
    TRAIN,
    TrainingSet,
    filter_trainable_rows,
)
from requestlake.plans.enrich import run_enrichment
from requestlake.queries.dataset import TEXT_COLUMNS, Dataset
from requestlake.session import checkpointed, new_run_folder
from requestlake.sources.models import ModelFolder

# Sample sizes for a full training run and a trial run.
SAMPLE_SIZES = (DEFAULT_SETTINGS.sample_rows, 1_000)

_TRAINING_COLUMNS = ("unique_key", "file_month", "agency", *TEXT_COLUMNS)


def text_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's input text for each request."""
    return (
        Dataset(spark, folder)
        .clean()
        .select("unique_key", complaint_text().alias("text"))
    )


def text_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each request's text into unigrams and bigrams."""
    return features.explode_ngrams(checkpointed(text_feature(spark, folder)))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that have both an agency and a text."""
    return filter_trainable_rows(Dataset(spark, folder).clean())


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's train/test assignment and its number of trainable requests."""
    examples = _build_aggregated_training_set(spark, folder).examples()
    return examples.groupBy("file_month", "split").agg(F.sum("n").alias("n"))


def collapse_rare(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests and distinct agencies per split and label."""
    examples = _build_aggregated_training_set(spark, folder).examples()
    return examples.groupBy("split", "label").agg(
        F.sum("n").alias("n"), F.count_distinct("agency").alias("agencies")
    )


def kept_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each agency's row count per split, and whether it is frequent enough to be a class."""
    training_data = _build_aggregated_training_set(spark, folder)
    train_share = percent("train_rows", F.lit(training_data.train_rows))
    return training_data.classes().withColumn("train_share_pct", train_share)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text, split and label of each trainable request."""
    return (
        _build_row_level_training_set(spark, folder)
        .requests()
        .drop("complaint_type_norm")
    )


def training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic uniform sample of the training rows for each of ``SAMPLE_SIZES``."""
    training_data = _build_row_level_training_set(spark, folder)
    columns = "unique_key", "file_month", "label"
    samples = (
        training_data.sample(size).select(
            F.lit(size).cast("long").alias("sample_size"), *columns
        )
        for size in SAMPLE_SIZES
    )
    return reduce(DataFrame.union, samples)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary built from all training rows."""
    return _build_train_vocabulary(_build_aggregated_training_set(spark, folder))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each distinct text."""
    training_data = _build_aggregated_training_set(spark, folder)
    texts = features.deduplicate_texts(training_data.examples())
    documents = texts.select("text", F.col("text").alias("complaint_text"))
    return features.tfidf_features(
        documents, texts, _build_train_vocabulary(training_data)
    )


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for both splits, fitting vocabulary and IDF on training rows only."""
    training_data = _build_row_level_training_set(spark, folder)
    documents = training_data.requests().select("unique_key", "split", "text")
    texts = features.deduplicate_texts(training_data.examples())
    weights = features.tfidf_features(
        documents, texts, _build_train_vocabulary(training_data)
    )
    return weights.select("unique_key", "term", "split", "weight")


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on all training rows, and return its weights.

    The empty term ``''`` denotes an intercept.
    """
    return _fit_and_save_model(spark, folder).weight_table()


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model, and list its stored terms with their IDF and number of weights."""
    num_classes = F.array_size("weights").cast("long").alias("classes")
    return _fit_and_save_model(spark, folder).terms.select("term", "idf", num_classes)


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the agency of each request in the held-out months."""
    training_data = _build_row_level_training_set(spark, folder)
    model = fit_classifier(training_data.examples(TRAIN))
    predictions = predict(
        training_data.requests(TEST), model, texts=training_data.examples(TEST)
    )
    return predictions.select("unique_key", "file_month", "label", "predicted_agency")


def enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the classifier with its report, and return the report's summary."""
    run_folder = new_run_folder(spark)
    requests = Dataset(spark, folder).clean_once(*_TRAINING_COLUMNS)
    return run_enrichment(
        requests, f"{run_folder}/models", f"{run_folder}/reports"
    ).summary


def _build_aggregated_training_set(spark: SparkSession, folder: str) -> TrainingSet:
    return TrainingSet.of(training_rows(spark, folder))


def _build_row_level_training_set(spark: SparkSession, folder: str) -> TrainingSet:
    return TrainingSet.of(checkpointed(training_rows(spark, folder)))


def _build_train_vocabulary(training_data: TrainingSet) -> DataFrame:
    return features.build_vocabulary(
        features.deduplicate_texts(training_data.examples(TRAIN))
    ).drop("footprint")


def _fit_and_save_model(spark: SparkSession, folder: str) -> AgencyModel:
    fitted_model = fit_classifier(
        _build_aggregated_training_set(spark, folder).examples(TRAIN)
    )
    return ModelFolder(spark, new_run_folder(spark)).save(fitted_model)
