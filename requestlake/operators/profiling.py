"""Profiling and reconciliation of the raw layer and the source portal, before validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.functions.json_arrays import nullify_numbers, parse_object_array
from requestlake.functions.numbers import total
from requestlake.functions.text import is_placeholder, normalize_text
from requestlake.functions.times import (
    to_calendar_date,
    hours_between,
    month_key,
    parse_timestamp,
)
from requestlake.schemas import REQUEST_FIELDS
from requestlake.session import checkpointed

LATE_AFTER_HOURS = 24


def raw_field_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each field by month: null, sentinel and distinct counts, and maximum length."""
    value_counts = (
        raw_df.unpivot("file_month", list(REQUEST_FIELDS), "field_name", "value")
        .groupBy("file_month", "field_name", "value")
        .count()
    )

    def count_records_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    is_sentinel = F.isnotnull("value") & is_placeholder(normalize_text("value"))
    return value_counts.groupBy("file_month", "field_name").agg(
        F.sum("count").alias("records"),
        count_records_where(F.isnull("value")).alias("null_values"),
        count_records_where(is_sentinel).alias("sentinel_values"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).cast("long").alias("max_length"),
    )


def raw_schema_drift(month_files: DataFrame) -> DataFrame:
    """Count, by month and field, the landed records where the field is missing, null or numeric."""
    field_counts = checkpointed(
        _explode_field_names(month_files)
        .groupBy("file_month", "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if("is_null").alias("explicit_nulls"),
            F.count_if("is_number").alias("numbers"),
            F.count_distinct("file_name").alias("files_with"),
        )
    )
    monthly_totals = field_counts.filter(F.isnull("field_name")).select(
        "file_month",
        F.col("present").alias("records"),
        F.col("files_with").alias("files"),
    )
    expected_fields = monthly_totals.select(
        "file_month", F.explode(F.lit(list(REQUEST_FIELDS))).alias("field_name")
    )
    return (
        field_counts.filter(F.isnotnull("field_name"))
        .join(expected_fields, ["file_month", "field_name"], "full")
        .fillna(0)
        .join(monthly_totals, "file_month")
        .select(
            "file_month",
            "field_name",
            F.col("field_name").isin(*REQUEST_FIELDS).alias("expected"),
            "records",
            (F.col("records") - F.col("present")).alias("absent"),
            "explicit_nulls",
            "numbers",
            (F.col("files") - F.col("files_with")).alias("files_without"),
        )
    )


def _explode_field_names(month_files: DataFrame) -> DataFrame:
    """Return a row per JSON object and top-level field, plus a null-field row for each object.

    Each body is parsed twice: unchanged, and with numbers replaced by null. A value that is null
    only in the second parse was a number.
    """
    parsed_pairs = F.arrays_zip(
        parse_object_array("body", "map<string,string>").alias("sent"),
        parse_object_array(nullify_numbers("body"), "map<string,string>").alias(
            "numberless"
        ),
    )
    field_names = F.array_append(
        F.array_distinct(F.map_keys("sent")), F.lit(None).cast("string")
    )
    is_null = F.try_element_at("sent", "field_name").isNull()
    is_number = ~is_null & F.try_element_at("numberless", "field_name").isNull()
    return (
        month_files.select("file_month", "file_name", F.inline(parsed_pairs))
        .withColumn("field_name", F.explode(field_names))
        .withColumns({"is_null": is_null, "is_number": is_number})
    )


def source_reconciliation(portal_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile the keys in the source portal with the keys landed in the raw layer, by month."""
    has_key = F.isnotnull("unique_key")
    created_month = month_key(parse_timestamp("created_date"))
    portal_keys = portal_df.filter(has_key).select(
        "unique_key", created_month.alias("portal_month")
    )
    landed_keys = raw_df.filter(has_key).select("unique_key", "file_month")

    # One shuffle by key. The sets hold distinct months, so they stay small despite duplicates.
    months_by_key = (
        portal_keys.unionByName(landed_keys, allowMissingColumns=True)
        .groupBy("unique_key")
        .agg(
            F.collect_set("portal_month").alias("portal_months"),
            F.collect_set("file_month").alias("landed_months"),
            F.bool_or(F.isnull("file_month")).alias("known_to_portal"),
        )
    )
    in_portal = F.array_contains("portal_months", F.col("file_month"))
    has_landed = F.array_contains("landed_months", F.col("file_month"))
    landed_in_any_month = F.array_size("landed_months") > 0
    monthly_stats = (
        months_by_key.withColumn(
            "file_month", F.explode(F.array_union("portal_months", "landed_months"))
        )
        .groupBy("file_month")
        .agg(
            F.count_if(in_portal).alias("portal_keys"),
            F.count_if(has_landed).alias("landed_keys"),
            F.count_if(~landed_in_any_month).alias("never_landed"),
            F.count_if(landed_in_any_month & ~has_landed).alias("landed_elsewhere"),
            F.count_if(~F.col("known_to_portal")).alias("not_in_portal"),
            F.bool_and(in_portal & has_landed).alias("same_keys"),
        )
    )
    duplicate_count = F.coalesce("count", F.lit(0)) - F.col("landed_keys")
    return monthly_stats.join(
        landed_keys.groupBy("file_month").count(), "file_month", "left"
    ).select(
        "file_month",
        "portal_keys",
        "landed_keys",
        duplicate_count.alias("repeated_records"),
        "never_landed",
        "landed_elsewhere",
        "not_in_portal",
        (F.col("same_keys") & (duplicate_count == 0)).alias("exactly_once"),
    )


def late_arrival_profile(
    portal_df: DataFrame, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Measure publication delays by month and agency.

    A row is *missed* if it was published too late for an extract on the first day of the next month.
    """
    delay_hours = hours_between("created", "published_at")
    extract_cutoff = F.date_add(F.last_day(to_calendar_date("created")), 2)
    return (
        portal_df.withColumn("created", parse_timestamp("created_date"))
        .filter(F.isnotnull("created"))
        .select(
            month_key("created").alias("created_month"),
            "agency",
            delay_hours.alias("delay"),
            (to_calendar_date("published_at") >= extract_cutoff).alias("missed"),
        )
        .groupBy("created_month", "agency")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("delay") > late_after_hours).alias("late_n"),
            F.count_if("missed").alias("missed_n"),
            F.avg("delay").alias("mean_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
        )
    )
