"""Queries for individual validation steps and end-to-end validation jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.operators import quality, validation
from requestlake.operators.validation import LANDING_ORDER
from requestlake.plans import validate as jobs
from requestlake.queries.dataset import (
    PORTAL_READ_AT,
    RAW_PULLED_AT,
    TEXT_COLUMNS,
    Dataset,
)
from requestlake.schemas import NORM_COLUMNS
from requestlake.session import checkpointed, new_run_folder
from requestlake.sources.clean_layer import CleanLayer
from requestlake.sources.reports import get_listing_path

STALE_MONTHS = ("202503", "202507")


def drop_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records that have both a key and a creation date."""
    return validation.drop_missing_required(Dataset(spark, folder).raw())


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw records that have the required fields, keeping the first ingested per key."""
    return validation.deduplicate_by_key(drop_missing_required(spark, folder))


def dedup_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the newly landed records and drop keys that already exist in the raw layer."""
    dataset = Dataset(spark, folder)
    deduped_df = validation.deduplicate_by_key(
        validation.drop_missing_required(dataset.landed_records())
    )
    return validation.drop_existing_keys(
        deduped_df, validation.get_dedup_keys(dataset.raw())
    ).select(*deduped_df.columns)


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed created and closed timestamps of every raw record."""
    typed_df = validation.coerce_timestamps(Dataset(spark, folder).raw())
    return typed_df.select(*LANDING_ORDER, "created_date", "closed_date")


def coerce_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed latitude and longitude of every raw record."""
    typed_df = validation.coerce_coordinates(Dataset(spark, folder).raw())
    return typed_df.select(*LANDING_ORDER, "latitude", "longitude")


def drop_unparseable(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamps of the raw records with a parseable creation date."""
    return validation.drop_unparseable(coerce_timestamps(spark, folder))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized text fields of every raw record."""
    normalized_df = validation.add_normalized_text(Dataset(spark, folder).raw())
    return normalized_df.select(*LANDING_ORDER, *NORM_COLUMNS)


def flag_sentinel_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Flag requests whose borough is missing or a placeholder."""
    return validate(spark, folder).select(
        "unique_key", "borough", "flag_sentinel_borough"
    )


def flag_missing_descriptor(spark: SparkSession, folder: str) -> DataFrame:
    """Flag requests whose descriptor is missing or a placeholder."""
    return validate(spark, folder).select(
        "unique_key", "descriptor", "flag_missing_descriptor"
    )


def flag_future_created(spark: SparkSession, folder: str) -> DataFrame:
    """Flag requests whose creation date is later than the validation time."""
    return validate(spark, folder).select(
        "unique_key", "created_date", "flag_future_created"
    )


def flag_closed_before_created(spark: SparkSession, folder: str) -> DataFrame:
    """Flag requests whose closed date precedes their creation date."""
    date_cols = "created_date", "closed_date"
    return validate(spark, folder).select(
        "unique_key", *date_cols, "flag_closed_before_created"
    )


def flag_missing_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Flag requests with a missing or invalid coordinate."""
    coord_cols = "latitude", "longitude"
    return validate(spark, folder).select(
        "unique_key", *coord_cols, "flag_missing_coords"
    )


def flag_out_of_bounds_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Flag requests whose coordinates are outside the city bounds."""
    coord_cols = "latitude", "longitude"
    return validate(spark, folder).select(
        "unique_key", *coord_cols, "flag_out_of_bounds_coords"
    )


def validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean requests without writing them."""
    return Dataset(spark, folder).clean()


def write_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean layer and count the requests in each monthly Parquet partition."""
    clean_df = CleanLayer(spark, _write_clean_layer(spark, folder)).requests()
    return clean_df.groupBy("file_month").agg(F.count("*").alias("n"))


def read_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean layer and read back the training columns from all monthly partitions."""
    clean_df = CleanLayer(spark, _write_clean_layer(spark, folder)).requests()
    return clean_df.select("unique_key", "file_month", "agency", *TEXT_COLUMNS)


def validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean layer and the quality report, then read the layer back."""
    run_folder = new_run_folder(spark)
    raw_df = Dataset(spark, folder).raw()
    return jobs.run_validation(
        raw_df, f"{run_folder}/clean", f"{run_folder}/reports", RAW_PULLED_AT
    ).requests


def raw_folder_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation job on a folder of JSON array files, some of which are malformed."""
    run_folder = new_run_folder(spark)
    files_df = Dataset(spark, folder).table("landed_files")
    result = jobs.validate_raw_folder(
        files_df, f"{run_folder}/clean", f"{run_folder}/reports", PORTAL_READ_AT
    )
    return result.requests


def file_quality_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records read, dropped, kept and flagged by validation for each raw file."""
    raw_df = Dataset(spark, folder).raw()
    return quality.file_quality_stats(raw_df, validation.claims(raw_df, RAW_PULLED_AT))


def quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the per-file quality counts across the entire raw layer."""
    return quality.compute_quality_totals(file_quality_stats(spark, folder))


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality report and return its per-file and total counts."""
    stats = checkpointed(file_quality_stats(spark, folder))
    jobs.write_quality_report(stats, new_run_folder(spark))
    return quality.build_quality_table(stats)


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality report and read the per-file counts back from its JSON output."""
    stats = checkpointed(file_quality_stats(spark, folder))
    report_path = jobs.write_quality_report(stats, new_run_folder(spark))
    return spark.read.schema(stats.schema).json(get_listing_path(report_path, "files"))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the dropped records and return them with their rejection reasons."""
    rejected_df = jobs.quarantine_rejects(
        Dataset(spark, folder).raw(), new_run_folder(spark)
    )
    rejection_cols = *quality.REJECTION_REASONS, "claimed_file", "claimed_pos"
    return rejected_df.select(
        *LANDING_ORDER, "unique_key", "created_date", *rejection_cols
    )


def incremental_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate newly landed files, append them to the clean layer and return the new requests."""
    clean_folder = _write_clean_layer(spark, folder)
    landed_df = Dataset(spark, folder).landed_records()
    return jobs.validate_increment(landed_df, clean_folder, PORTAL_READ_AT)


def refresh_clean_months(
    spark: SparkSession, folder: str, months: Collection[str] = STALE_MONTHS
) -> DataFrame:
    """Rebuild stale clean-layer partitions from the portal and compare row counts for all months."""
    clean_folder = _write_clean_layer(spark, folder)
    portal_df = Dataset(spark, folder).portal()
    return jobs.refresh_months(portal_df, clean_folder, months, PORTAL_READ_AT)


def clean_layer_upkeep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate twice, append the landed files, run table maintenance and count the stored rows."""
    dataset = Dataset(spark, folder)
    run_folder = new_run_folder(spark)
    for _ in range(2):
        jobs.run_validation(
            dataset.raw(), f"{run_folder}/clean", f"{run_folder}/reports", RAW_PULLED_AT
        )
    jobs.validate_increment(
        dataset.landed_records(), f"{run_folder}/clean", PORTAL_READ_AT
    )
    return jobs.maintain_clean_layer(spark, f"{run_folder}/clean")


def _write_clean_layer(spark: SparkSession, folder: str) -> str:
    clean_folder = new_run_folder(spark)
    key_owners = validation.claims(Dataset(spark, folder).raw(), RAW_PULLED_AT)
    CleanLayer(spark, clean_folder).add(key_owners)
    return clean_folder
