"""Test queries against small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from requestlake.queries.catalog import discover_queries
from tests.support import make_raw_records, collect_sorted_tuples, write_dataset

QUERIES = discover_queries()
START = datetime(2025, 3, 1)


def at(days=0, hours=0, milliseconds=0):
    """Return an ISO timestamp offset from 2025-03-01. DST starts on March 9 in some time zones."""
    timestamp = START + timedelta(days, hours=hours, milliseconds=milliseconds)
    return timestamp.isoformat(timespec="milliseconds")


def make_request_fields(created, closed=None, **fields):
    return {"created_date": created, "closed_date": closed, **fields}


def predictions(model_file, **agency_by_key):
    return [
        {"unique_key": key, "predicted_agency": agency, "model_file": model_file}
        for key, agency in agency_by_key.items()
    ]


def model(**weights):
    """Build tables for a model with classes A and B, plus an older model that must be ignored."""
    metadata = {"class_labels": ["A", "B"], "intercepts": [0.0, 0.0]}
    terms = [("m2", term, coefs) for term, coefs in weights.items()] + [
        ("m1", "odd", [0.0, 9.0])
    ]
    return {
        "saved_models": [{"model_file": name, **metadata} for name in ("m1", "m2")],
        "model_terms": [
            {"model_file": name, "term": term, "idf": 1.0, "weights": coefs}
            for name, term, coefs in terms
        ],
    }


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.fixture
def run(spark, folder):
    def run_query(name, *records, where="true", **tables):
        write_dataset(folder, raw_requests=make_raw_records(*records), **tables)
        return collect_sorted_tuples(QUERIES[name](spark, folder).filter(where))

    return run_query


def test_reconciliation_distinguishes_missing_misfiled_and_deleted_keys(run):
    source = {
        "a": at(),
        "lost": at(),
        "moved": at(),
        None: at(),
        "": at(31),
        "undated": "junk",
    }
    ingested = ["03:a", "03:a", "03:withdrawn", "03:undated", "04:", "05:moved"]
    assert run(
        "source_reconciliation",
        *(
            {"file_month": f"2025{entry[:2]}", "unique_key": entry[3:]}
            for entry in ingested
        ),
        {"file_month": "202504", "unique_key": None},
        portal_requests=[
            {"unique_key": key, "created_date": t} for key, t in source.items()
        ],
    ) == [
        ("202503", 3, 3, 1, 1, 1, 1, False),
        ("202504", 1, 1, 0, 0, 0, 0, True),
        ("202505", 0, 1, 0, 0, 0, 0, False),
    ]


def test_arrivals_are_late_after_24_hours_and_missed_from_second_of_next_month(run):
    last_day = datetime(2025, 3, 31)
    rows = [
        {"created_date": at(30), "published_at": last_day + timedelta(hours=delay)}
        for delay in (-2, 24, 47.5, 48)
    ]
    rows.append({"created_date": "junk", "published_at": last_day})
    profile = run("late_arrival_profile", portal_requests=rows)
    assert profile == [("202503", None, 4, 2, 1, 29.375, 48)]


def test_field_profile_counts_unnormalized_values(run):
    boroughs = [None, "", " n/a ", "N/A", "N/A", "😀😀😀😀😀😀"]
    records = ({"borough": borough, "city": None} for borough in boroughs)
    assert run(
        "raw_field_profile", *records, where="field_name IN ('borough', 'city')"
    ) == [
        ("202501", "borough", 6, 1, 4, 4, 6),
        ("202501", "city", 6, 6, 0, 0, None),
    ]


def test_schema_drift_distinguishes_missing_null_and_numeric_values(run):
    file_contents = {
        "311_202503_a.json": '[{"city": null, "City": {"status": 1}}, {"city": 7}, {"city": "7"}]',
        "311_202503_b.json": "[{}]",
        "311_202503_c.json": "[]",
        "311_202503_d.json": '[{"city": 1}],null] junk',
        "311_sample_e.json": '[{"city": 1}]',
    }
    files = [{"file_name": name, "body": body} for name, body in file_contents.items()]
    predicate = "lower(field_name) IN ('city', 'status')"
    assert run("raw_schema_drift", landed_files=files, where=predicate) == [
        ("202503", "City", False, 4, 3, 0, 0, 1),
        ("202503", "city", True, 4, 1, 1, 1, 1),
        ("202503", "status", True, 4, 4, 0, 0, 2),
    ]


def test_duplicate_audit_compares_first_and_last_records(run):
    january_file = "311_202501_a.json"
    february_file = "311_202502_a.json"
    assert run(
        "duplicate_key_audit",
        {"unique_key": "k", "file_month": "202502", "agency": None},
        {"unique_key": "k", "created_date": "junk"},
        *({"unique_key": "", "city": city} for city in (None, "Between", None)),
        {"unique_key": "single"},
        {"unique_key": "single", "created_date": None},
    ) == [
        ("", 3, 1, january_file, january_file, 2, "", False),
        ("k", 2, 2, january_file, february_file, 2, "agency,created_date", True),
    ]


def test_selection_bias_compares_shares_with_and_without_flagged_requests(run):
    records = [{"latitude": None}, {"latitude": None}, {}, {"complaint_type": None}]
    flagged_records = ({**record, "borough": "n/a"} for record in records)
    predicate = "flag_name IN ('flag_missing_coords', 'flag_sentinel_borough')"
    assert run("flag_selection_bias", *flagged_records, where=predicate) == [
        ("", "flag_missing_coords", 1, 0, 25.0, 50.0),
        ("", "flag_sentinel_borough", 1, 1, 25.0, None),
        ("POTHOLE", "flag_missing_coords", 3, 2, 75.0, 50.0),
        ("POTHOLE", "flag_sentinel_borough", 3, 3, 75.0, None),
    ]


def test_backfill_splits_by_month_and_preserves_range_bounds(run):
    noon = datetime(2025, 3, 31, 12)
    april = datetime(2025, 4, 1)
    end = datetime(2025, 5, 1)
    bounds = [(noon, end), (end, noon), (noon, noon), (None, end)]
    ranges = [
        {"range_id": n, "range_start": a, "range_end": b}
        for n, (a, b) in enumerate(bounds)
    ]
    times = [
        at(30, 12, -1),
        at(30, 12),
        at(31),
        at(31),
        at(61),
        "2025-04-31T00:00:00.000",
    ]
    tables = {
        "pull_ranges": ranges,
        "portal_requests": [{"created_date": time} for time in times],
    }
    assert run("backfill_plan", {"file_month": "202504"}, **tables) == [
        (0, "202503", noon, april, False, 1, 1),
        (0, "202504", april, end, True, 2, 1),
    ]


def test_cube_distinguishes_subtotal_from_null_agency(run):
    records = make_request_fields(at(), at(1), unique_key="a"), make_request_fields(
        at(), agency=None, latitude=None
    )
    prediction_rows = predictions("m2", a="ROAD") + predictions("m1", a="PARK")
    cube = run(
        "request_summary_cube",
        *records,
        past_predictions=prediction_rows,
        where="rolled_up > 4",
    )
    assert cube == [
        (5, None, "NORTH", None, 2, 1, 1, 1),
        (6, None, None, None, 1, 0, 1, 0),
        (6, None, None, "ROAD", 1, 1, 0, 1),
        (7, None, None, None, 2, 1, 1, 1),
    ]


def test_review_queue_requires_known_agency_and_high_confidence_mismatch(run):
    texts = {"sure": "leak odd", "unsure": "drip", "tied": "pipe leak", "blind": "odd"}
    records = [
        {"unique_key": key, "complaint_type": text, "descriptor": None, "agency": "A"}
        for key, text in texts.items()
    ]
    excluded_records = [
        {"complaint_type": "leak", "agency": agency} for agency in ("B", "C")
    ]
    tables = model(leak=[0.0, 3.0], pipe=[0.0, 3.0], drip=[0.0, 2.0])
    p_one_term, p_two_terms = (
        1 / (1 + math.exp(score)) for score in (3, 6 / math.sqrt(2))
    )
    assert run(
        "misrouting_review_queue", *records, *excluded_records, **tables
    ) == approx_rows(
        ("sure", "A", "B", 1 - p_one_term, p_one_term, "leak"),
        ("tied", "A", "B", 1 - p_two_terms, p_two_terms, "leak"),
    )


def test_coverage_counts_every_out_of_vocabulary_occurrence(run):
    records = (
        {"complaint_type": text, "descriptor": None}
        for text in ("leak odd odd", "odd", "")
    )
    coverage = run("vocabulary_coverage", *records, **model(leak=[0.0, 1.0]))
    assert coverage == [("202501", 3, 6, 5, 3, 2)]


def test_borough_drift_uses_citywide_cutoff(run):
    assert run(
        "drift_by_borough",
        make_request_fields(at(40), borough="Unspecified"),
        make_request_fields(at(10, milliseconds=-1)),
        make_request_fields(at(10)),
        *[make_request_fields(at(10), complaint_type="Leak")] * 2,
        make_request_fields(at(20), borough="Only recent"),
    ) == [
        ("NORTH", "LEAK", 0.0, 66.667, 66.667),
        ("NORTH", "POTHOLE", 100.0, 33.333, -66.667),
    ]


def test_quality_shift_is_negative_when_flag_rate_is_below_baseline(run):
    baseline = [
        make_request_fields(at(0), agency=None, latitude=latitude)
        for latitude in (None, "40.7")
    ]
    recent = [
        make_request_fields(at(40), agency=None, latitude=latitude)
        for latitude in (None, *["40.7"] * 3)
    ]
    predicate = "flag_name = 'flag_missing_coords'"
    assert run(
        "quality_shift_by_agency",
        *baseline,
        *recent,
        make_request_fields(at(10)),
        where=predicate,
    ) == [(None, "flag_missing_coords", 4, 25.0, 50.0, -1.0)]


def test_volume_alert_triggers_at_exactly_25_percent_change(run):
    records = (
        [make_request_fields(at(0))] * 2
        + [make_request_fields(at(30))] * 45
        + [make_request_fields(at(32))]
    )
    assert run("volume_alert_backtest", *records) == approx_rows(
        (date(2025, 3, 31), 45, 2, 1, -0.25, True),
        (date(2025, 4, 1), 45, 2, 2, 0.5, True),
        (date(2025, 4, 2), 46, 2, 3, 1.3, True),
    )


def test_trailing_rate_aggregates_over_30_calendar_days(run):
    records = [
        make_request_fields(at(0), latitude=None),
        *[make_request_fields(at(29))] * 3,
        make_request_fields(at(60)),
    ]
    day_predicate = "datediff(created_day, '2025-03-01') IN (0, 29, 30, 59)"
    predicate = f"flag_name = 'flag_missing_coords' AND {day_predicate}"
    assert [
        row[2:] for row in run("quality_daily_series", *records, where=predicate)
    ] == [
        (1, 1, 100.0, 100.0),
        (3, 0, 0.0, 25.0),
        (0, 0, None, 0.0),
        (0, 0, None, None),
    ]


def test_freshness_age_rounds_half_away_from_zero(run):
    as_of_offset = (datetime(2025, 7, 23) - START).days
    agency_times = [(None, at(as_of_offset, -3)), ("", at(as_of_offset, 3)), ("", at())]
    records = (
        make_request_fields(time, agency=agency) for agency, time in agency_times
    )
    assert [(*row[:3], row[4]) for row in run("freshness_by_agency", *records)] == [
        ("agency", None, 1, 0.13),
        ("agency", "", 2, -0.13),
        ("all", None, 3, -0.13),
    ]
