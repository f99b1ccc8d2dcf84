"""Validation and standardization of raw records into clean requests.

Hard failures (missing key, missing or unparseable creation date, duplicate key) are dropped. Soft
failures are flagged and kept, because dropping imperfect requests would bias downstream counts.
Normalized text is added in separate columns and never overwrites the original.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName
from requestlake.functions.numbers import parse_decimal
from requestlake.functions.text import PLACEHOLDERS, is_placeholder, normalize_text
from requestlake.functions.times import timestamp_ntz_literal, parse_timestamp
from requestlake.operators.joins import (
    broadcast_if_small,
    join_by_request,
    split_by_key_uniqueness,
)
from requestlake.schemas import NORMALIZED_FIELDS, REQUEST_COLUMNS
from requestlake.session import checkpointed

LANDING_ORDER = ("source_file", "source_pos")


@dataclass(frozen=True)
class ValidationRules:
    """Rules for flagging soft failures. The ranges are the city's bounding box, inclusive."""

    latitudes: tuple[float, float] = (40.4, 41.0)
    longitudes: tuple[float, float] = (-74.3, -73.6)
    placeholders: tuple[str, ...] = PLACEHOLDERS


DEFAULT_RULES = ValidationRules()


def has_required_fields() -> Column:
    """Return whether a raw record has a key and a creation date. Empty strings count as present."""
    return F.col("unique_key").isNotNull() & F.col("created_date").isNotNull()


def drop_missing_required(records: DataFrame) -> DataFrame:
    """Drop records missing a key or a creation date, so they do not affect deduplication."""
    return records.filter(has_required_fields())


def deduplicate_by_key(
    records: DataFrame,
    order: Sequence[ColumnOrName] = LANDING_ORDER,
    key: str = "unique_key",
) -> DataFrame:
    """Keep the first record for each key.

    Spark plans a filter on rank 1 as a group limit on both sides of the shuffle, so each task
    sends at most one record per key, however many duplicates it has. Unlike an aggregate over a
    struct of all fields, this form also lets unused columns be pruned at the scan.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return records.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def drop_existing_keys(
    records: DataFrame, existing: DataFrame, in_place: bool = False
) -> DataFrame:
    """Drop records whose key is already in ``existing``.

    With ``in_place``, only the keys are joined first. If few match, they are broadcast and the
    records are not shuffled.
    """
    existing_keys = existing.select("unique_key")
    if not in_place:
        return join_by_request(records, existing_keys, "left_anti")
    matched_keys = checkpointed(
        join_by_request(records.select("unique_key"), existing_keys, "left_semi")
    )
    return records.join(broadcast_if_small(matched_keys), "unique_key", "left_anti")


def get_dedup_keys(records: DataFrame) -> DataFrame:
    """Return the distinct keys seen by deduplication, even if their record is later dropped."""
    return drop_missing_required(records).select("unique_key").distinct()


def coerce_timestamps(records: DataFrame) -> DataFrame:
    """Parse the created and closed dates to timestamps. Unparseable values become null."""
    return records.withColumns(
        _apply_to_fields(parse_timestamp, ("created_date", "closed_date"))
    )


def coerce_coordinates(records: DataFrame) -> DataFrame:
    """Parse latitude and longitude to numbers. Unparseable values become null."""
    return records.withColumns(
        _apply_to_fields(parse_decimal, ("latitude", "longitude"))
    )


def drop_unparseable(parsed: DataFrame) -> DataFrame:
    """Drop rows whose creation date failed to parse."""
    return parsed.filter(F.col("created_date").isNotNull())


def add_normalized_text(records: DataFrame) -> DataFrame:
    """Add a ``_norm`` column for each text field."""
    return records.withColumns(
        _apply_to_fields(normalize_text, NORMALIZED_FIELDS, suffix="_norm")
    )


def shuffle_without_redundant_norms(
    requests: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``shuffle`` without ``_norm`` values equal to their uppercased field, then restore them."""
    packed, restored = {}, {}
    for field in NORMALIZED_FIELDS:
        norm_col = f"{field}_norm"
        uppercased = F.upper(field)
        packed[norm_col] = F.when(
            ~uppercased.eqNullSafe(F.col(norm_col)), F.struct(norm_col)
        )
        restored[norm_col] = F.when(F.isnull(norm_col), uppercased).otherwise(
            F.col(norm_col)[norm_col]
        )
    return shuffle(requests.withColumns(packed)).withColumns(restored)


def add_quality_flags(
    parsed: DataFrame, now: datetime, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Add the six soft-failure flags to parsed and normalized rows. Flags are never null."""
    return parsed.withColumns(_build_flag_columns(now, rules))


def standardize_records(
    records: DataFrame, now: datetime, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Parse, normalize and flag records without dropping any. Extra columns move to the end."""
    extra_columns = [name for name in records.columns if name not in REQUEST_COLUMNS]
    parsed = add_normalized_text(coerce_coordinates(coerce_timestamps(records)))
    return add_quality_flags(parsed, now, rules).selectExpr(
        *REQUEST_COLUMNS, *extra_columns
    )


def claims(
    raw: DataFrame,
    now: datetime,
    rules: ValidationRules = DEFAULT_RULES,
    in_place: bool = False,
) -> DataFrame:
    """Return the standardized first record for each key, even if its creation date is unparseable.

    With ``in_place``, records with a unique key are not shuffled. This suits jobs that write whole
    records, but ``raw`` is scanned three times and the result is not partitioned by key.
    """
    records = drop_missing_required(raw)
    if not in_place:
        return standardize_records(deduplicate_by_key(records), now, rules)
    unique_records, duplicate_candidates = split_by_key_uniqueness(
        records, "unique_key"
    )
    return standardize_records(
        unique_records.union(deduplicate_by_key(duplicate_candidates)), now, rules
    )


def clean_requests(
    raw: DataFrame, now: datetime, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Validate raw records with a single shuffle.

    Deduplication runs before date parsing, so if a key's first record has an unparseable creation
    date, all records with that key are dropped.
    """
    return drop_unparseable(claims(raw, now, rules))


# Nearly every job and streaming micro-batch needs the expressions below, and building one takes
# many JVM calls. They are immutable, so they are cached.
@lru_cache
def _apply_to_fields(
    function: Callable, fields: tuple[str, ...], suffix: str = ""
) -> dict[str, Column]:
    return {field + suffix: function(field) for field in fields}


@lru_cache
def _build_flag_columns(now: datetime, rules: ValidationRules) -> dict[str, Column]:
    created = F.col("created_date")
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    missing_coords = latitude.isNull() | longitude.isNull()
    in_bounds = latitude.between(*rules.latitudes) & longitude.between(
        *rules.longitudes
    )
    return {
        "flag_sentinel_borough": is_placeholder("borough_norm", rules.placeholders),
        "flag_missing_descriptor": is_placeholder(
            "descriptor_norm", rules.placeholders
        ),
        "flag_future_created": (created > timestamp_ntz_literal(now)).eqNullSafe(True),
        "flag_closed_before_created": (F.col("closed_date") < created).eqNullSafe(True),
        "flag_missing_coords": missing_coords,
        "flag_out_of_bounds_coords": ~(missing_coords | in_bounds),
    }
