"""Stage 2: build and maintain the clean layer, accounting for every record."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.errors import NoDataError
from requestlake.functions.numbers import total
from requestlake.operators.changes import rebuild_months_from_portal
from requestlake.operators.quality import (
    COUNTERS,
    file_quality_stats,
    get_rejected_records,
)
from requestlake.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    claims,
    drop_existing_keys,
)
from requestlake.schemas import FLAG_COLUMNS
from requestlake.session import checkpointed
from requestlake.sources.clean_layer import CleanLayer
from requestlake.sources.files import HadoopFolder, format_utc_now
from requestlake.sources.landed_files import (
    build_file_manifest,
    explode_file_records,
    parse_files,
)
from requestlake.sources.raw_layer import with_source_file
from requestlake.sources.reports import write_report

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationRun:
    """The stored clean requests, the counts per raw file and the report path."""

    requests: DataFrame
    file_stats: DataFrame
    report_path: str


def run_validation(
    raw: DataFrame,
    clean_folder: str,
    report_folder: str,
    now: datetime,
    rules: ValidationRules = DEFAULT_RULES,
    manifest: DataFrame | None = None,
) -> ValidationRun:
    """Rebuild the clean layer for the months in ``raw``, and write their quality report.

    Other months are unchanged, and their keys take precedence during deduplication. Only records
    with potentially duplicate keys are shuffled. The report's counts of retained records are
    computed from the stored data.
    """
    layer = CleanLayer(raw.sparkSession, clean_folder)
    month_rows = (
        raw.select("file_month").distinct().collect() if layer.table.exists() else []
    )
    layer.rebuild(
        claims(raw, now, rules, in_place=True), [month for (month,) in month_rows]
    )
    file_stats = checkpointed(file_quality_stats(raw, layer.claims()))
    report_path = write_quality_report(file_stats, report_folder, manifest)
    return ValidationRun(layer.requests(), file_stats, report_path)


def validate_raw_folder(
    files: DataFrame,
    clean_folder: str,
    report_folder: str,
    now: datetime,
    rules: ValidationRules = DEFAULT_RULES,
) -> ValidationRun:
    """Validate JSON array files, given as ``file_name, body``. The report lists unreadable ones."""
    parsed_files = checkpointed(parse_files(files))
    records = explode_file_records(parsed_files)
    manifest = build_file_manifest(parsed_files)
    return run_validation(records, clean_folder, report_folder, now, rules, manifest)


def write_quality_report(
    file_stats: DataFrame, report_folder: str, manifest: DataFrame | None = None
) -> str:
    """Write a report with ``run_at``, ``totals``, an ``unreadable_files`` count and ``files``."""
    entries = file_stats.withColumn("readable", F.lit(True))
    if manifest is not None:
        files_without_records = manifest.filter(
            "file_state IN ('empty', 'unreadable')"
        ).selectExpr("file_name AS source_file", "file_state = 'empty' AS readable")
        entries = entries.unionByName(files_without_records, allowMissingColumns=True)
    summary = entries.agg(
        F.count_if(~F.col("readable")).alias("unreadable_files"),
        F.struct(*(total(name).alias(name) for name in COUNTERS)).alias("totals"),
    )
    return write_report(
        summary, report_folder, "quality", files=entries.fillna(0, list(COUNTERS))
    )


def validate_increment(
    records: DataFrame,
    clean_folder: str,
    now: datetime,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Append records whose keys no earlier run has seen, and return the inserted requests.

    Requests and seen keys are committed atomically, so retrying after a failure or reprocessing
    the same records neither loses nor duplicates rows.
    """
    layer = CleanLayer(records.sparkSession, clean_folder)
    incoming_df = checkpointed(claims(records, now, rules))
    return layer.add(
        drop_existing_keys(incoming_df, layer.table.with_keys_of(incoming_df))
    )


def maintain_clean_layer(spark: SparkSession, clean_folder: str) -> DataFrame:
    """Compact small files, expire replaced ones, and return monthly stats from a direct read.

    Files are deleted only after their replacements are published, so an interruption loses no
    data. Only files written by this run are deleted. Unused files from earlier runs are counted
    in a warning, and ``CleanLayer.table.unused_files()`` lists them.
    """
    layer = CleanLayer(spark, clean_folder)
    if not layer.table.exists():
        raise NoDataError(f"There is no clean layer in {clean_folder}.")
    layer.table.compact()
    layer.table.expire()
    if unused_files := layer.table.unused_files():
        logger.warning(
            "%d replaced files of earlier runs are still in %s",
            len(unused_files),
            clean_folder,
        )
    by_month = layer.plain_read().groupBy("file_month")
    return by_month.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("unique_key").alias("distinct_keys"),
        F.count_distinct("source_file").alias("source_files"),
        F.count_if(F.greatest(*FLAG_COLUMNS)).alias("flagged_rows"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        F.count_distinct("file_path").alias("data_files"),
    )


def quarantine_rejects(raw: DataFrame, quarantine_folder: str) -> DataFrame:
    """Quarantine the full rejected records with their rejection reasons, and read them back."""
    spark = raw.sparkSession
    rejected_df = get_rejected_records(raw)
    quarantine = HadoopFolder(spark, quarantine_folder)
    path = quarantine.child(quarantine.stamped_name("rejected"))
    rejected_df.write.parquet(path)
    return spark.read.schema(rejected_df.schema).parquet(path)


def refresh_months(
    portal_rows: DataFrame,
    clean_folder: str,
    months: Collection[str],
    now: datetime,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild stale months of the clean layer from the portal, and compare monthly row counts."""
    layer = CleanLayer(portal_rows.sparkSession, clean_folder)
    existing_df = layer.requests()
    refreshed_df = rebuild_months_from_portal(
        portal_rows, existing_df, months, now, rules
    )
    layer.replace_months(with_source_file(refreshed_df, format_utc_now()), months)

    is_after = F.col("after")
    return (
        existing_df.withColumn("after", F.lit(False))
        .unionByName(layer.requests().withColumn("after", F.lit(True)))
        .groupBy("file_month")
        .agg(
            F.col("file_month").isin(*months).alias("replaced"),
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            F.count_if(is_after & F.isnotnull("closed_date")).alias("closed_after"),
        )
    )
