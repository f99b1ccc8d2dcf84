"""Data quality metrics and audits for the records that validation reads, drops and flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.functions.numbers import percent, rounded_percent, total
from requestlake.functions.times import parse_timestamp
from requestlake.operators.joins import LookupTable, split_by_key_uniqueness
from requestlake.operators.validation import (
    LANDING_ORDER,
    drop_missing_required,
    has_required_fields,
)
from requestlake.schemas import FLAG_COLUMNS, REQUEST_FIELDS
from requestlake.session import checkpointed

REJECTION_REASONS = (
    "missing_unique_key",
    "missing_created_date",
    "duplicate_unique_key",
    "unparseable_created_date",
)
COUNTERS = (
    "rows_in",
    *(f"dropped_{reason}" for reason in REJECTION_REASONS),
    "rows_out",
    *FLAG_COLUMNS,
)


def file_quality_stats(raw: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Count, per raw file, the records read, dropped for each reason, kept and flagged.

    A record missing both key and date counts under both reasons. Duplicates are computed as a
    file's complete records minus its deduplicated records, which avoids a shuffle by key.
    """
    is_valid = F.col("created_date").isNotNull()
    input_counts = raw.groupBy("source_file").agg(
        F.count("*").alias("rows_in"),
        F.count_if(F.isnull("unique_key")).alias("dropped_missing_unique_key"),
        F.count_if(F.isnull("created_date")).alias("dropped_missing_created_date"),
        F.count_if(has_required_fields()).alias("complete"),
    )
    deduplicated_counts = deduplicated.groupBy("source_file").agg(
        F.count("*").alias("claims"),
        F.count_if(is_valid).alias("rows_out"),
        F.count_if(is_valid & F.isnull("closed_date")).alias("not_closed"),
        *(F.count_if(is_valid & F.col(flag)).alias(flag) for flag in FLAG_COLUMNS),
    )
    derived_columns = {
        "dropped_duplicate_unique_key": F.col("complete") - F.col("claims"),
        "dropped_unparseable_created_date": F.col("claims") - F.col("rows_out"),
        "pct_null_closed_date": F.when(
            F.col("rows_out") > 0, rounded_percent("not_closed", "rows_out", 2)
        ),
    }
    return (
        input_counts.join(deduplicated_counts, "source_file", "left")
        .fillna(0)
        .withColumns(derived_columns)
        .select("source_file", *COUNTERS, "pct_null_closed_date")
    )


def compute_quality_totals(file_stats: DataFrame) -> DataFrame:
    """Sum each counter across all files."""
    return file_stats.agg(*(total(name).alias(name) for name in COUNTERS))


def build_quality_table(file_stats: DataFrame) -> DataFrame:
    """Union the per-file stats with their totals, distinguished by the ``scope`` column."""
    per_file = file_stats.select(F.lit("file").alias("scope"), "*")
    totals = compute_quality_totals(file_stats).withColumns(
        {"scope": F.lit("total"), "source_file": F.lit("")}
    )
    return per_file.unionByName(totals, allowMissingColumns=True)


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return rejected records with their reasons and, for duplicates, the first record's position."""
    is_complete = has_required_fields()
    source_position = F.struct(*LANDING_ORDER)
    keyed = raw.withColumn("_key", F.when(is_complete, F.col("unique_key")))
    # Records with a unique key cannot be duplicates, so they skip the join.
    unique_records, duplicate_candidates = split_by_key_uniqueness(keyed, "_key")
    first_positions = (
        drop_missing_required(duplicate_candidates)
        .groupBy("_key")
        .agg(F.count("*").alias("n"), F.min(source_position).alias("_first"))
    )
    duplicate_keys = LookupTable(first_positions, ["_key"], wanted=F.col("n") > 1)
    is_duplicate = F.col("_first").isNotNull() & (F.col("_first") != source_position)
    is_unparseable = (
        is_complete & ~is_duplicate & parse_timestamp("created_date").isNull()
    )
    return (
        duplicate_keys.attach(duplicate_candidates, spread_by=LANDING_ORDER, how="left")
        .unionByName(unique_records, allowMissingColumns=True)
        .select(
            *raw.columns,
            F.isnull("unique_key").alias("missing_unique_key"),
            F.isnull("created_date").alias("missing_created_date"),
            is_duplicate.alias("duplicate_unique_key"),
            is_unparseable.alias("unparseable_created_date"),
            F.when(is_duplicate, F.col("_first.source_file")).alias("claimed_file"),
            F.when(is_duplicate, F.col("_first.source_pos")).alias("claimed_pos"),
        )
        .filter(" OR ".join(REJECTION_REASONS))
    )


def duplicate_key_audit(raw: DataFrame) -> DataFrame:
    """Report how each duplicate key's records differ and whether deduplication lost a valid one."""
    records = drop_missing_required(raw)
    key_counts = records.groupBy("unique_key").agg(F.count("*").alias("n"))
    duplicates = LookupTable(key_counts, ["unique_key"], wanted=F.col("n") > 1).attach(
        records, LANDING_ORDER
    )

    fields = sorted(set(REQUEST_FIELDS) - {"unique_key"})
    record_struct = F.struct(*LANDING_ORDER, *fields)
    summary = duplicates.groupBy("unique_key").agg(
        F.count("*").alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.struct(*fields)).alias("versions"),
        F.min(record_struct).alias("first"),
        F.max(record_struct).alias("last"),
        F.bool_or(parse_timestamp("created_date").isNotNull()).alias("any_valid"),
    )
    changed_fields = [
        F.when(~F.equal_null(f"first.{name}", f"last.{name}"), name) for name in fields
    ]
    is_first_unparseable = parse_timestamp("first.created_date").isNull()
    return summary.select(
        "unique_key",
        "copies",
        "files",
        F.col("first.source_file").alias("first_file"),
        F.col("last.source_file").alias("last_file"),
        "versions",
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        (is_first_unparseable & F.col("any_valid")).alias("valid_copy_lost"),
    )


def flag_selection_bias(requests: DataFrame) -> DataFrame:
    """Compare each complaint type's share of requests with and without each flag's rows."""
    counts = checkpointed(
        requests.groupBy(F.col("complaint_type_norm").alias("complaint_type")).agg(
            F.count("*").alias("n"),
            *(F.count_if(flag).alias(flag) for flag in FLAG_COLUMNS),
        )
    )
    by_flag = counts.unpivot(
        ["complaint_type", "n"], list(FLAG_COLUMNS), "flag_name", "flagged"
    )
    unflagged_count = F.col("n") - F.col("flagged")
    flag_totals = by_flag.groupBy("flag_name").agg(
        F.sum("n").alias("all_requests"), F.sum(unflagged_count).alias("all_unflagged")
    )
    return by_flag.join(F.broadcast(flag_totals), "flag_name").select(
        "complaint_type",
        "flag_name",
        "n",
        "flagged",
        percent("n", "all_requests").alias("share_all_pct"),
        percent(unflagged_count, "all_unflagged").alias("share_unflagged_pct"),
    )
