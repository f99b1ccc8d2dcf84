"""A folder of Parquet tables exported from a city's portal and from earlier runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from requestlake import schemas
from requestlake.operators.analytics import get_latest_predictions
from requestlake.operators.validation import clean_requests
from requestlake.session import checkpointed, tune_partition_sizes
from requestlake.sources.files import HadoopFolder
from requestlake.sources.landed_files import explode_file_records, parse_files
from requestlake.sources.models import ModelTables

# Reference timestamps of the export: raw layer ingestion, monitoring run and portal snapshot.
# Queries use these instead of the current time, so their results are deterministic.
RAW_PULLED_AT = datetime(2025, 7, 20, 9)
MONITORED_AT = datetime(2025, 7, 23)
PORTAL_READ_AT = datetime(2025, 8, 12, 19)

TABLE_SCHEMAS = {
    "portal_requests": schemas.PORTAL_SCHEMA,
    "portal_responses": schemas.RESPONSES_SCHEMA,
    "raw_requests": schemas.RAW_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "past_predictions": schemas.PREDICTIONS_SCHEMA,
    "saved_models": schemas.MODELS_SCHEMA,
    "model_terms": schemas.MODEL_TERMS_SCHEMA,
    "pull_ranges": schemas.PULL_RANGES_SCHEMA,
}

# Cap the micro-batch size to limit the work lost if a stream stops while processing a backlog.
MAX_BATCH_BYTES = 2**40

TEXT_COLUMNS = ("complaint_type_norm", "descriptor_norm")


class Dataset:
    """Reader for a folder in which each table is a file or subfolder named ``<name>.parquet``.

    Opening a large dataset tunes the session's partition sizes for its request tables, see
    ``tune_partition_sizes``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        request_tables = "raw_requests.parquet", "portal_requests.parquet"
        tune_partition_sizes(
            spark,
            max(map(HadoopFolder(spark, self._folder).total_bytes, request_tables)),
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its fixed schema."""
        reader = self._spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self._folder}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. The glob allows a single file where Spark expects a folder."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")

    def portal(self) -> DataFrame:
        """Read the portal's rows."""
        return self.table("portal_requests")

    def raw(self) -> DataFrame:
        """Read the raw layer."""
        return self.table("raw_requests")

    def landed_records(self) -> DataFrame:
        """Parse the records of the raw files stored as JSON text."""
        return explode_file_records(parse_files(self.table("landed_files")))

    def clean(self) -> DataFrame:
        """Validate the raw layer on the fly."""
        return clean_requests(self.raw(), RAW_PULLED_AT)

    def clean_once(self, *columns: str) -> DataFrame:
        """Checkpoint the given columns of the clean requests, so that reuse does not revalidate."""
        return checkpointed(self.clean().select(*columns))

    def predictions(self) -> DataFrame:
        """Read the latest stored prediction set."""
        return get_latest_predictions(self.table("past_predictions"))

    def models(self) -> ModelTables:
        """Return the store of saved models."""
        return ModelTables(self.table("saved_models"), self.table("model_terms"))
