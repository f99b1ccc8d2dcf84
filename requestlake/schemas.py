"""Column names and explicit schemas for every layer. Schemas are never inferred from data."""

# Service request fields, in the order they are requested from the portal.
REQUEST_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "city",
    "status",
    "latitude",
    "longitude",
)

# Fields that get an additional normalized ``<field>_norm`` column in the clean layer.
NORMALIZED_FIELDS = ("complaint_type", "descriptor", "borough", "city", "status")

# Soft validation failures: flagged requests are kept.
FLAG_COLUMNS = (
    "flag_sentinel_borough",
    "flag_missing_descriptor",
    "flag_future_created",
    "flag_closed_before_created",
    "flag_missing_coords",
    "flag_out_of_bounds_coords",
)

# Flags whose rates are monitored over time.
MONITORED_FLAGS = (
    "flag_sentinel_borough",
    "flag_missing_descriptor",
    "flag_missing_coords",
    "flag_closed_before_created",
)

LINEAGE_COLUMNS = ("file_month", "source_file", "source_pos")
NORM_COLUMNS = tuple(f"{field}_norm" for field in NORMALIZED_FIELDS)
REQUEST_COLUMNS = (*REQUEST_FIELDS, *NORM_COLUMNS, *FLAG_COLUMNS)

_CLEAN_COLUMN_TYPES = {
    "created_date": "timestamp_ntz",
    "closed_date": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    **dict.fromkeys(FLAG_COLUMNS, "boolean"),
}
_LINEAGE_SCHEMA = "file_month string, source_file string, source_pos bigint"

RECORD_SCHEMA = ", ".join(f"{field} string" for field in REQUEST_FIELDS)
RAW_SCHEMA = f"{_LINEAGE_SCHEMA}, {RECORD_SCHEMA}"
REQUESTS_SCHEMA = ", ".join(
    f"{name} {_CLEAN_COLUMN_TYPES.get(name, 'string')}" for name in REQUEST_COLUMNS
)
CLEAN_SCHEMA = f"{REQUESTS_SCHEMA}, {_LINEAGE_SCHEMA}"
PORTAL_SCHEMA = (
    f"row_id bigint, {RECORD_SCHEMA}, channel string, resolution_note string, "
    "published_at timestamp_ntz, updated_at timestamp_ntz"
)
LANDED_FILES_SCHEMA = "file_name string, body string"
RESPONSES_SCHEMA = (
    "response_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
    "page_limit bigint, page_offset bigint, http_status int, body string"
)
PULL_RANGES_SCHEMA = (
    "range_id bigint, range_start timestamp_ntz, range_end timestamp_ntz"
)
PREDICTIONS_SCHEMA = "unique_key string, predicted_agency string, model_file string"
MODELS_SCHEMA = (
    "model_file string, class_labels array<string>, intercepts array<double>"
)
TERMS_SCHEMA = "term string, idf double, weights array<double>"
MODEL_TERMS_SCHEMA = f"model_file string, {TERMS_SCHEMA}"
