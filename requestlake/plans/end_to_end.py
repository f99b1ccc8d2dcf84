"""The five-stage pipeline over one root folder. Each stage reads only persisted upstream output."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.errors import NoDataError
from requestlake.operators.joins import join_by_request
from requestlake.operators.monitoring import DEFAULT_THRESHOLDS, AlertThresholds
from requestlake.operators.training import DEFAULT_SETTINGS, TrainingSettings
from requestlake.operators.validation import DEFAULT_RULES, ValidationRules
from requestlake.plans.enrich import EnrichmentRun, run_enrichment
from requestlake.plans.ingest import (
    SAMPLE_SIZE,
    ingest_trailing_year,
    pull_recent_sample,
)
from requestlake.plans.monitor import MonitorRun, run_monitor
from requestlake.plans.serve import (
    ServingRun,
    answer,
    register_served_tables,
    run_serving,
)
from requestlake.plans.validate import (
    ValidationRun,
    maintain_clean_layer,
    run_validation,
)
from requestlake.sources.clean_layer import CleanLayer
from requestlake.sources.models import ModelFolder
from requestlake.sources.portal import Portal
from requestlake.sources.raw_layer import RawLayer
from requestlake.sources.served import ServedTables
from requestlake.sources.split_files import read_split_folder


@dataclass(frozen=True)
class Lake:
    """A root folder with ``raw``, ``samples``, ``clean``, ``models``, ``served`` and ``reports``.

    Ingestion skips data that has already landed and every later stage replaces its output
    atomically, so any stage, or the whole pipeline, is safe to rerun after an interruption.
    """

    spark: SparkSession
    root: str
    rules: ValidationRules = DEFAULT_RULES
    training: TrainingSettings = DEFAULT_SETTINGS
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS

    def folder(self, name: str) -> str:
        """Return the path of a folder under the lake root."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def sample(self, portal: Portal, size: int = SAMPLE_SIZE) -> DataFrame:
        """Ingest a small sample of the latest requests to check portal connectivity."""
        return pull_recent_sample(portal, self.folder("samples"), size)

    def ingest(
        self, portal: Portal, now: datetime, months_per_write: int | None = None
    ) -> DataFrame:
        """Ingest the missing months of the trailing year."""
        raw_path = self.folder("raw")
        return ingest_trailing_year(
            portal, raw_path, now, months_per_write=months_per_write
        )

    def validate(self, now: datetime, json_folder: str | None = None) -> ValidationRun:
        """Rebuild the clean months found in the raw layer, or in a folder of JSON array files."""
        validation_args = self.folder("clean"), self.folder("reports"), now, self.rules
        if json_folder is not None:
            records, manifest = read_split_folder(self.spark, json_folder)
            return run_validation(records, *validation_args, manifest)
        raw_layer = RawLayer(self.spark, self.folder("raw"))
        if not raw_layer.exists():
            raise NoDataError(f"Nothing has landed in {self.folder('raw')} yet.")
        return run_validation(raw_layer.records(), *validation_args)

    def tidy(self) -> DataFrame:
        """Compact the clean layer's small files, expire replaced ones, and summarize each month."""
        return maintain_clean_layer(self.spark, self.folder("clean"))

    def enrich(self) -> EnrichmentRun:
        """Train, evaluate and save a new model."""
        models_path = self.folder("models")
        reports_path = self.folder("reports")
        return run_enrichment(
            self._clean_requests(), models_path, reports_path, self.training
        )

    def serve(self) -> ServingRun:
        """Publish the clean requests with the latest model's predictions."""
        model_folder = ModelFolder(self.spark, self.folder("models"))
        return run_serving(self._clean_requests(), model_folder, self.folder("served"))

    def monitor(self, now: datetime) -> MonitorRun:
        """Run health checks on the served requests."""
        requests = ServedTables(self.spark, self.folder("served")).requests.read()
        return run_monitor(requests, self.folder("reports"), now, self.thresholds)

    def query(self, sql: str | None = None, **parameters) -> dict[str, DataFrame]:
        """Run ``sql`` against the served tables, or the standard queries if it is omitted."""
        register_served_tables(self.spark, self.folder("served"))
        return answer(self.spark, sql, **parameters)

    def run_all(
        self, portal: Portal, now: datetime, months_per_write: int | None = None
    ) -> DataFrame:
        """Run the five stages in order and return monthly row counts per stage for reconciliation."""
        self.ingest(portal, now, months_per_write)
        validation = self.validate(now)
        enrichment = self.enrich()
        self.serve()
        return self._account(validation, enrichment, self.monitor(now))

    def _clean_requests(self) -> DataFrame:
        return CleanLayer(self.spark, self.folder("clean")).requests()

    def _account(
        self, validation: ValidationRun, enrichment: EnrichmentRun, monitor: MonitorRun
    ) -> DataFrame:
        training_set = enrichment.training_set
        file_month = F.split_part("source_file", F.lit("_"), F.lit(2)).alias(
            "file_month"
        )
        landed_counts = validation.file_stats.groupBy(file_month).agg(
            F.sum("rows_in").alias("rows_landed")
        )
        predictions = ServedTables(self.spark, self.folder("served")).predictions.read()
        scored = join_by_request(validation.requests, predictions, "left")
        stage_counts = (
            join_by_request(
                scored, training_set.requests().select("unique_key", "label"), "left"
            )
            .groupBy("file_month")
            .agg(
                F.count("*").alias("rows_clean"),
                F.count("label").alias("rows_usable"),
                F.col("file_month").isin(*training_set.test_months).alias("is_test"),
                F.count("predicted_agency").alias("rows_scored"),
                F.count_if(F.col("created_date") >= monitor.span.cutoff).alias(
                    "rows_recent"
                ),
                F.count_if(F.col("label") == F.col("predicted_agency")).alias(
                    "rows_right"
                ),
            )
        )
        return (
            landed_counts.join(stage_counts, "file_month", "left")
            .fillna(0)
            .fillna(False)
        )
