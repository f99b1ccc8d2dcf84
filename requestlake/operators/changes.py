"""Sync stored requests with the portal's current state through upserts and month rebuilds."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.times import month_key, parse_timestamp
from requestlake.operators.joins import join_by_request
from requestlake.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    standardize_records,
    drop_existing_keys,
    deduplicate_by_key,
)
from requestlake.schemas import REQUEST_FIELDS

# A request counts as changed if it was re-dated, closed, reopened or reassigned.
TRACKED_COLUMNS = ("created_date", "closed_date", "agency", "status_norm")


def get_latest_portal_requests(
    portal_rows: DataFrame, now: datetime, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the most recently updated valid row for each key, as a standardized request."""
    latest = deduplicate_by_key(
        _filter_valid_rows(portal_rows), [F.desc("updated_at"), F.desc("row_id")]
    )
    return standardize_records(latest.select(*REQUEST_FIELDS), now, rules)


def rebuild_months_from_portal(
    portal_rows: DataFrame,
    existing: DataFrame,
    months: Collection[str],
    now: datetime,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild ``months`` from the portal, excluding keys stored in months not being rebuilt.

    Each key is deduplicated to its earliest portal row, whose ``row_id`` becomes ``source_pos``.
    """
    # String prefix filters are pushed down to the scan; a filter on the parsed month would not be.
    in_months = F.lit(False)
    for month in months:
        in_months |= F.col("created_date").startswith(f"{month[:4]}-{month[4:]}-")
    candidates = deduplicate_by_key(
        _filter_valid_rows(portal_rows.filter(in_months)), ["row_id"]
    ).select(
        *REQUEST_FIELDS,
        month_key(parse_timestamp("created_date")).alias("file_month"),
        F.col("row_id").alias("source_pos"),
    )
    retained_rows = existing.filter(~F.col("file_month").isin(*months))
    return standardize_records(
        drop_existing_keys(candidates, retained_rows), now, rules
    )


def upsert_requests(
    target: DataFrame, source: DataFrame, by_key: bool = True
) -> DataFrame:
    """Upsert ``source`` into ``target``, adding an ``action`` of inserted, updated or unchanged.

    Both tables must have unique keys, and each is scanned once. With ``by_key`` the result stays
    partitioned by key, so writing it needs no extra shuffle. If the result won't be written,
    disable it to use a plain full outer join.
    """
    value_cols = [name for name in target.columns if name != "unique_key"]
    old = target.select("unique_key", F.struct(*value_cols).alias("old"))
    new = source.select("unique_key", F.struct(*value_cols).alias("new"))
    is_unchanged = F.expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in TRACKED_COLUMNS)
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new") | is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged_row = F.when(F.col("action") == "unchanged", F.col("old")).otherwise(
        F.col("new")
    )
    joined = (
        _full_join_by_key(old, new) if by_key else join_by_request(old, new, "full")
    )
    return (
        joined.withColumn("action", action)
        .select("unique_key", merged_row.alias("kept"), "action")
        .select("unique_key", "kept.*", "action")
    )


def _full_join_by_key(old: DataFrame, new: DataFrame) -> DataFrame:
    """Emulate a full outer join on unique keys. A real one would lose the partitioning by key."""
    # Spark skips this shuffle for a side already partitioned by key with the same partition count.
    old = old.repartition("unique_key")
    new = new.repartition("unique_key")
    has_key = F.isnotnull("unique_key")
    is_old = F.isnotnull("old")
    key_window = Window.partitionBy("unique_key").orderBy(is_old.desc())
    matching_new = F.when(has_key, F.lead("new").over(key_window))
    is_matched_new = has_key & ~is_old & F.lag(is_old, default=False).over(key_window)
    # A union loses its partitioning if its first input is a catalog table, so new rows go first.
    return (
        new.unionByName(old, allowMissingColumns=True)
        .withColumns(
            {"new": F.coalesce("new", matching_new), "is_taken": is_matched_new}
        )
        .filter("NOT is_taken")
        .drop("is_taken")
    )


def _filter_valid_rows(portal_rows: DataFrame) -> DataFrame:
    has_valid_date = parse_timestamp("created_date").isNotNull()
    return portal_rows.filter(F.isnotnull("unique_key") & has_valid_date)
