"""Read and parse raw folders in which each file is a single JSON array of requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.functions.json_arrays import parse_request_array

# Monthly files are named 311_<yyyyMM>_<timestamp>.json. Samples and backups do not match.
MONTH_FILE_PREFIX = "311_2"
MONTH_FILE_SUFFIX = ".json"

MANIFEST_SCHEMA = (
    "file_name string, body_bytes bigint, file_state string, file_month string, "
    "records bigint, missing_key bigint, missing_created bigint"
)


def read_folder(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read one ``file_name, body`` row per non-empty file, in batch or streaming mode."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
    )


def filter_month_files(files_df: DataFrame) -> DataFrame:
    """Filter to the monthly files to validate and add ``file_month`` from the file name."""
    return files_df.filter(_is_month_file()).withColumn(
        "file_month", _extract_file_month()
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace each file body with a ``parsed`` array of records, or null if it is malformed.

    Files that do not match the monthly naming pattern are not parsed and get a null ``file_month``.
    """
    return files_df.select(
        "file_name",
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.when(_is_month_file(), _extract_file_month()).alias("file_month"),
        F.when(_is_month_file(), parse_request_array("body")).alias("parsed"),
    )


def explode_file_records(
    parsed_df: DataFrame, first_position: Column | int = 0
) -> DataFrame:
    """Explode each parsed array into raw records with their source file and position."""
    # Exploding the column directly would make Spark infer a filter that parses every body again.
    exploded = F.posexplode(F.coalesce("parsed", F.array())).alias(
        "source_pos", "record"
    )
    return parsed_df.select("*", exploded).select(
        "file_month",
        F.col("file_name").alias("source_file"),
        (F.col("source_pos").cast("long") + first_position).alias("source_pos"),
        "record.*",
    )


def build_file_manifest(parsed_df: DataFrame) -> DataFrame:
    """Classify each file as ignored, unreadable, empty or ok, and count missing required fields."""

    def count_nulls(field: str) -> Column:
        return F.array_size(
            F.filter("parsed", lambda record: record[field].isNull())
        ).cast("long")

    file_state = (
        F.when(F.isnull("file_month"), "ignored")
        .when(F.isnull("parsed"), "unreadable")
        .when(F.array_size("parsed") == 0, "empty")
        .otherwise("ok")
    )
    return parsed_df.select(
        "file_name",
        "body_bytes",
        file_state.alias("file_state"),
        "file_month",
        F.array_size("parsed").cast("long").alias("records"),
        count_nulls("unique_key").alias("missing_key"),
        count_nulls("created_date").alias("missing_created"),
    )


def _is_month_file() -> Column:
    file_name = F.col("file_name")
    return file_name.startswith(MONTH_FILE_PREFIX) & file_name.endswith(
        MONTH_FILE_SUFFIX
    )


def _extract_file_month() -> Column:
    return F.split_part("file_name", F.lit("_"), F.lit(2))
