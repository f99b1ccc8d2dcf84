"""Streaming jobs that read a table as a stream and run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from requestlake.queries.dataset import RAW_PULLED_AT, Dataset
from requestlake.session import new_run_folder
from requestlake.streaming.health import (
    DailyVolumeTracker,
    DriftMonitor,
    QualityRateTracker,
)
from requestlake.streaming.incidents import IncidentTracker
from requestlake.streaming.landing import ContinuousIngest, RawFileMonitor
from requestlake.streaming.routing import (
    AgencyRouter,
    AgreementTracker,
    union_requests_and_predictions,
)
from requestlake.streaming.upserts import ContinuousValidation, StatusTracker


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest incoming portal rows into the raw layer and read it back."""
    job = ContinuousIngest(spark, new_run_folder(spark))
    return job.catch_up(Dataset(spark, folder).stream("portal_requests"))


def stream_raw_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a manifest of incoming raw files."""
    job = RawFileMonitor(spark, new_run_folder(spark))
    return job.catch_up(Dataset(spark, folder).stream("landed_files"))


def stream_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate incoming raw records and incrementally update the clean layer."""
    job = ContinuousValidation(spark, new_run_folder(spark), RAW_PULLED_AT)
    return job.catch_up(Dataset(spark, folder).stream("raw_requests"))


def stream_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest known status of each request."""
    job = StatusTracker(spark, new_run_folder(spark))
    return job.catch_up(Dataset(spark, folder).stream("portal_requests"))


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily request counts per agency."""
    job = DailyVolumeTracker(spark, new_run_folder(spark))
    return job.catch_up(Dataset(spark, folder).stream("raw_requests"))


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain quality flag rates over 30-day sliding windows."""
    job = QualityRateTracker(spark, new_run_folder(spark))
    return job.catch_up(Dataset(spark, folder).stream("portal_requests"))


def stream_drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the current drift alerts for complaint types."""
    job = DriftMonitor(spark, new_run_folder(spark))
    return job.catch_up(Dataset(spark, folder).stream("raw_requests"))


def stream_agency_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Predict an agency for each incoming portal row."""
    dataset = Dataset(spark, folder)
    job = AgencyRouter(spark, new_run_folder(spark), dataset.models())
    return job.catch_up(dataset.stream("portal_requests"))


def stream_prediction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Match the prediction stream to the request stream and track monthly agreement."""
    dataset = Dataset(spark, folder)
    combined_stream = union_requests_and_predictions(
        dataset.stream("portal_requests"), dataset.stream("past_predictions")
    )
    return AgreementTracker(spark, new_run_folder(spark)).catch_up(combined_stream)


def stream_incident_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize incoming requests into incidents."""
    job = IncidentTracker(spark, new_run_folder(spark))
    return job.catch_up(Dataset(spark, folder).stream("portal_requests"))
