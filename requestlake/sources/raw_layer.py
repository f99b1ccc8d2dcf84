"""The raw layer: unmodified portal records, stored as append-only JSON partitioned by month."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requestlake.frames import create_empty_df
from requestlake.operators.windows import MonthWindow
from requestlake.schemas import RAW_SCHEMA, RECORD_SCHEMA
from requestlake.sources.files import HadoopFolder, format_utc_now
from requestlake.sources.tables import VersionedTable

# File naming for landed months and samples.
MONTH_FILE_TEMPLATE = "311_{month}_{stamp}.json"
SAMPLE_PREFIX = "311_sample"

_STREAMED_SCHEMA = f"row_id bigint, file_month string, {RECORD_SCHEMA}"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class RawLayer:
    """Stores batch-pulled months and their manifest alongside streamed rows.

    A month's records and manifest entry are committed atomically. Streamed rows have no entry, so
    they never mark a month as pulled. A pull and a stream may write concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = VersionedTable(
            spark, folder, RAW_SCHEMA, ("file_month", "source_file"), file_format="json"
        )
        self.stream_folder = HadoopFolder(spark, f"{folder}/streamed")

    def exists(self) -> bool:
        """Return whether a pull or a stream has landed anything, even an empty month."""
        return self._table.exists() or self._has_stream()

    def manifest(self) -> dict[str, dict[str, str]]:
        """Return the file name and window bounds of each landed month, including empty months."""
        return self._table.notes()

    def records(self) -> DataFrame:
        """Read all records with lineage. Within a month, streamed rows sort after pulled rows."""
        streamed_df = with_source_file(self.streamed(), "stream")
        return self.pulled().unionByName(
            streamed_df.withColumnRenamed("row_id", "source_pos")
        )

    def pulled(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the pulled records, optionally restricted to the given months."""
        return self._table.read(months)

    def streamed(self) -> DataFrame:
        """Read the rows committed by the stream, including the portal's ``row_id``."""
        schema = StructType.fromDDL(_STREAMED_SCHEMA)
        if not self._has_stream():
            return create_empty_df(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .json(self.stream_folder.path)
            .select(*schema.names)
        )

    def land(self, records_df: DataFrame, windows: Sequence[MonthWindow]) -> None:
        """Append the records pulled for ``windows``, each month under a UTC-timestamped name."""
        timestamp = format_utc_now()
        manifest_entries = {
            window.file_month: {
                "source_file": MONTH_FILE_TEMPLATE.format(
                    month=window.file_month, stamp=timestamp
                ),
                "window_start": window.start.isoformat(),
                "window_end": window.end.isoformat(),
            }
            for window in windows
        }
        self._table.append(with_source_file(records_df, timestamp), manifest_entries)

    def _has_stream(self) -> bool:
        return self.stream_folder.has("_spark_metadata")


def with_source_file(records_df: DataFrame, file_tag: str) -> DataFrame:
    """Add a ``source_file`` column built from each record's ``file_month`` and ``file_tag``."""
    prefix, suffix = MONTH_FILE_TEMPLATE.format(month="|", stamp=file_tag).split("|")
    return records_df.withColumn(
        "source_file", F.concat(F.lit(prefix), "file_month", F.lit(suffix))
    )


def land_sample(sample_df: DataFrame, folder: str) -> DataFrame:
    """Write a sample with all its columns under a UTC-timestamped name and read it back."""
    spark = sample_df.sparkSession
    samples_folder = HadoopFolder(spark, folder)
    path = samples_folder.child(samples_folder.stamped_name(SAMPLE_PREFIX, ".json"))
    sample_df.write.options(**_MICROSECOND_TIMESTAMP_OPTIONS).json(path)
    return (
        spark.read.schema(sample_df.schema)
        .options(**_MICROSECOND_TIMESTAMP_OPTIONS)
        .json(path)
    )
