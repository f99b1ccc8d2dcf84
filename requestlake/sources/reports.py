"""Run reports: JSON documents with UTC-timestamped names. Existing reports are never modified."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.sources.files import HadoopFolder


def write_report(
    report_df: DataFrame, folder: str, report_type: str, **listings: DataFrame
) -> str:
    """Write the single-row ``report_df``, plus ``run_at``, to ``<report_type>_<timestamp>.json``.

    A listing is a report section whose size grows with the data. Executors write it as JSON Lines
    to the folder ``<report_type>_<timestamp>.<section>``, which the report references under the
    section's key.
    """
    reports_folder = HadoopFolder(report_df.sparkSession, folder)
    stem = reports_folder.stamped_name(report_type)
    for section, listing_df in listings.items():
        listing_df.write.json(
            reports_folder.child(f"{stem}.{section}"), ignoreNullFields=False
        )
    run_at = F.lit(datetime.now(UTC).isoformat()).alias("run_at")
    listing_refs = (F.lit(f"{stem}.{section}").alias(section) for section in listings)
    json_options = {"ignoreNullFields": "false", "pretty": "true"}
    ((report_json,),) = report_df.select(
        F.to_json(F.struct(run_at, *listing_refs, "*"), json_options)
    ).collect()
    reports_folder.publish_text(f"{stem}.json", f"{report_json}\n")
    return reports_folder.child(f"{stem}.json")


def get_listing_path(report_path: str, section: str) -> str:
    """Return the path of the folder that holds a report's listing for ``section``."""
    return f"{report_path.removesuffix('.json')}.{section}"


def collect_json_object(key: Column, value: Column) -> Column:
    """Aggregate a small number of rows into a JSON object sorted by key, skipping null keys."""
    entries = F.collect_list(F.when(key.isNotNull(), F.struct(key, value)))
    return F.map_from_entries(F.sort_array(entries))
