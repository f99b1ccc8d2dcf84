"""Tests for the validation rules and the jobs that maintain the clean layer."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from requestlake.errors import NoDataError
from requestlake.operators.quality import (
    file_quality_stats,
    compute_quality_totals,
    get_rejected_records,
)
from requestlake.operators.validation import ValidationRules, claims, clean_requests
from requestlake.plans.end_to_end import Lake
from requestlake.plans.validate import (
    quarantine_rejects,
    refresh_months,
    run_validation,
    validate_increment,
    validate_raw_folder,
    write_quality_report,
)
from requestlake.queries.dataset import Dataset
from requestlake.schemas import FLAG_COLUMNS, PORTAL_SCHEMA, REQUEST_FIELDS
from requestlake.sources.clean_layer import CleanLayer
from requestlake.sources.landed_files import (
    build_file_manifest,
    explode_file_records,
    parse_files,
    read_folder,
)
from requestlake.sources.split_files import read_split_folder
from tests.support import (
    VALID_RECORD,
    configured,
    collect_dicts,
    hash_files,
    make_df,
    make_raw_df,
    read_report,
    collect_sorted_tuples,
)

NOW = datetime(2025, 6, 1)


def get_raised_flags(requests_df):
    rows = sorted(collect_dicts(requests_df), key=lambda row: row["source_pos"])
    assert all(row[flag] is not None for row in rows for flag in FLAG_COLUMNS)
    return [
        [flag.removeprefix("flag_") for flag in FLAG_COLUMNS if row[flag]]
        for row in rows
    ]


def get_drop_counts(raw_df):
    (totals,) = collect_dicts(
        compute_quality_totals(file_quality_stats(raw_df, claims(raw_df, NOW)))
    )
    return {
        name.removeprefix("dropped_"): count for name, count in totals.items() if count
    }


def test_soft_failures_are_flagged_and_kept(spark):
    cases = [
        ({}, []),
        ({"borough": " n/A "}, ["sentinel_borough"]),
        (
            {"borough": None, "descriptor": " "},
            ["sentinel_borough", "missing_descriptor"],
        ),
        ({"borough": "Unknown"}, []),
        ({"created_date": "2025-06-01T00:00:00.000", "closed_date": "n/a"}, []),
        (
            {"created_date": "2025-06-01T00:00:00.001", "closed_date": None},
            ["future_created"],
        ),
        ({"closed_date": VALID_RECORD["created_date"]}, []),
        ({"closed_date": "1970-01-01T00:00:00.000"}, ["closed_before_created"]),
        ({"latitude": "40.4", "longitude": "-73.6"}, []),
        ({"latitude": "0", "longitude": "0"}, ["out_of_bounds_coords"]),
        ({"latitude": "99", "longitude": None}, ["missing_coords"]),
        ({"latitude": "NaN"}, ["missing_coords"]),
    ]
    requests_df = clean_requests(
        make_raw_df(spark, *(record for record, _ in cases)), NOW
    )
    assert get_raised_flags(requests_df) == [flags for _, flags in cases]


def test_custom_validation_rules_are_applied(spark):
    rules = ValidationRules(
        latitudes=(52.3, 52.7), longitudes=(13.0, 13.8), placeholders=("NORTH",)
    )
    requests_df = clean_requests(make_raw_df(spark, {}), NOW, rules)
    assert get_raised_flags(requests_df) == [
        ["sentinel_borough", "out_of_bounds_coords"]
    ]


@pytest.mark.parametrize(
    ("records", "wanted"),
    [
        (
            [{"unique_key": None, "created_date": None}],
            {"rows_in": 1, "missing_unique_key": 1, "missing_created_date": 1},
        ),
        ([{"unique_key": ""}], {"rows_in": 1, "rows_out": 1}),
        (
            [{"unique_key": "k", "created_date": "junk"}, {"unique_key": "k"}],
            {"rows_in": 2, "unparseable_created_date": 1, "duplicate_unique_key": 1},
        ),
        (
            [{"unique_key": "k", "created_date": None}, {"unique_key": "k"}],
            {"rows_in": 2, "missing_created_date": 1, "rows_out": 1},
        ),
    ],
    ids=[
        "both missing",
        "empty key",
        "junk date claims its key",
        "null date claims nothing",
    ],
)
def test_hard_failures_are_counted(spark, records, wanted):
    assert get_drop_counts(make_raw_df(spark, *records)) == wanted


def test_deduplication_prefers_earliest_file_regardless_of_row_order(spark):
    february_record = {"unique_key": "k", "file_month": "202502"}
    raw_df = make_raw_df(spark, february_record, february_record, {"unique_key": "k"})
    assert collect_sorted_tuples(
        clean_requests(raw_df, NOW), "file_month", "source_pos"
    ) == [("202501", 2)]
    assert collect_sorted_tuples(
        get_rejected_records(raw_df), "source_pos", "claimed_pos"
    ) == [(0, 2), (1, 2)]


def test_every_record_is_either_clean_or_quarantined(spark, awkward, folder):
    raw_df = Dataset(spark, awkward).raw()
    lineage_cols = ("source_file", "source_pos")
    rejected_df = quarantine_rejects(raw_df.repartition(5), folder)
    assert set(REQUEST_FIELDS) < set(rejected_df.columns)
    clean_df = clean_requests(raw_df.repartition(3), NOW)
    assert sorted(
        collect_sorted_tuples(rejected_df, *lineage_cols)
        + collect_sorted_tuples(clean_df, *lineage_cols)
    ) == collect_sorted_tuples(raw_df, *lineage_cols)


def test_rerun_overwrites_clean_layer_and_keeps_previous_report(spark, folder):
    raw_df = make_raw_df(
        spark, {}, {"source_file": "311_202501_b.json", "closed_date": None}
    )
    runs = [
        run_validation(raw_df, f"{folder}/clean", f"{folder}/reports", NOW)
        for _ in range(2)
    ]

    stored_rows = collect_sorted_tuples(runs[1].requests, "unique_key", "file_month")
    assert stored_rows == [("0", "202501"), ("1", "202501")]
    assert all("/file_month=202501/" in path for path in runs[1].requests.inputFiles())
    first_report, second_report = (read_report(run.report_path) for run in runs)
    assert first_report["run_at"] < second_report["run_at"]
    assert second_report["totals"]["rows_out"] == 2
    assert second_report["files"][1]["pct_null_closed_date"] == 100


def test_raw_folder_is_validated_without_modifying_source_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    body = json.dumps(
        [{"unique_key": 5, "created_date": "2025-01-02T00:00:00.000"}], indent=2
    )
    # The truncated file is synthetic test data.
    files = {
        "311_202501_a.json": body,
        "311_202502_a.json": "[]",
        "311_202503_a.json": body[:-3],
    }
    for name, text in {**files, "311_sample_a.json": body.replace("5,", "6,")}.items():
        (raw_dir / name).write_text(text)
    hashes_before = hash_files(raw_dir)

    run = validate_raw_folder(
        read_folder(spark, str(raw_dir)), f"{tmp_path}/c", f"{tmp_path}/r", NOW
    )
    assert collect_sorted_tuples(
        run.requests, "unique_key", "closed_date", "source_pos"
    ) == [("5", None, 0)]
    report = read_report(run.report_path)
    assert report["unreadable_files"] == 1
    file_stats = [
        (file["source_file"], file["rows_in"], file["readable"])
        for file in report["files"]
    ]
    assert file_stats == list(zip(files, (1, 0, 0), (True, True, False), strict=True))
    assert hash_files(raw_dir) == hashes_before


def test_split_read_matches_whole_file_read(spark, tmp_path):
    records = [
        {**VALID_RECORD, "unique_key": n, "geo": {"x": n}, "tags": [n]}
        for n in range(200)
    ]
    pretty = json.dumps(records, indent=2)
    valid_bodies = [
        pretty,
        f"\n{pretty}\n",
        json.dumps(records),
        json.dumps(records, indent=1),
        "[]",
    ]
    # Synthetic test data: deliberately malformed JSON files.
    split_offset = pretty.rindex("\n  },")
    malformed_bodies = [pretty[: split_offset + delta] for delta in (-9, 0, 4, 5, 6)]
    malformed_bodies += [
        f"{pretty[:-2]},\n]",
        pretty[1:],
        pretty * 2,
        f"{pretty}\n  }},",
        f"{pretty} junk",
    ]
    malformed_bodies += [
        pretty.replace("\n  },", "\n  },[", 1),
        pretty.replace('"x": 9\n', '"x": \n'),
    ]
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for index, body in enumerate(valid_bodies + malformed_bodies):
        (raw_dir / f"311_202501_{index:02}.json").write_text(body)

    whole_files_df = parse_files(read_folder(spark, str(raw_dir)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        records_df, file_states_df = read_split_folder(spark, str(raw_dir))
    assert collect_sorted_tuples(records_df) == collect_sorted_tuples(
        explode_file_records(whole_files_df)
    )
    assert collect_sorted_tuples(file_states_df) == collect_sorted_tuples(
        build_file_manifest(whole_files_df), "file_name", "file_state"
    )

    run = Lake(spark, tmp_path / "lake").validate(NOW, json_folder=str(raw_dir))
    assert run.requests.count() == len(records)
    assert read_report(run.report_path)["unreadable_files"] == len(malformed_bodies)


def test_zero_byte_file_is_reported_as_unreadable(spark, tmp_path):
    files = {
        "311_202501_a b.json": "[]",
        "311_202502_c.json": "",
        "311_sample_d.json": "",
    }
    for name, body in files.items():
        (tmp_path / name).write_text(body)
    _, file_states_df = read_split_folder(spark, str(tmp_path))
    assert [state for _, state in collect_sorted_tuples(file_states_df)] == [
        "empty",
        "unreadable",
    ]


@pytest.mark.parametrize("files", [0, 3, 50_000])
def test_report_schema_is_independent_of_file_count(spark, folder, files):
    file_name_col = F.explode(
        F.slice(F.sequence(F.lit(0), F.lit(files)), 1, files).cast("array<string>")
    )
    raw_df = make_raw_df(spark, {}).withColumn("source_file", file_name_col)
    path = write_quality_report(file_quality_stats(raw_df, claims(raw_df, NOW)), folder)
    report = read_report(path)
    assert list(report) == ["run_at", "files", "unreadable_files", "totals"]
    assert len(report["files"]) == report["totals"]["rows_in"] == files
    assert Path(path).stat().st_size < 1000


def test_validating_one_month_preserves_other_partitions_and_their_keys(spark, folder):
    def validate(*records):
        raw_df = make_raw_df(spark, *records)
        run = run_validation(raw_df, f"{folder}/clean", f"{folder}/reports", NOW)
        return collect_sorted_tuples(run.requests, "file_month", "unique_key")

    def make_record(month, key, **fields):
        return {"file_month": f"2025{month:02}", "unique_key": key, **fields}

    invalid_records = [
        make_record(month, f"junk {month}", created_date="junk") for month in (2, 3)
    ]
    year_rows = validate(
        *(make_record(month, str(month)) for month in range(1, 13)), *invalid_records
    )
    layer = CleanLayer(spark, f"{folder}/clean")
    other_months = [month for month, _ in year_rows if month != "202502"]
    files_before = layer.table.files(other_months)

    february_records = (
        make_record(2, key) for key in ("1", "3", "junk 2", "junk 3", "new")
    )
    assert validate(*february_records) == [
        year_rows[0],
        ("202502", "junk 2"),
        ("202502", "new"),
        *year_rows[2:],
    ]
    assert validate(make_record(2, None)) == [year_rows[0], *year_rows[2:]]
    assert layer.table.files(other_months) == files_before

    hashes_before = hash_files(folder)
    with pytest.raises(NoDataError):
        Lake(spark, folder).validate(NOW)
    assert hash_files(folder) == hashes_before


def test_direct_parquet_read_returns_each_clean_request_once_after_maintenance(
    spark, folder
):
    lake = Lake(spark, folder)
    raw_df = make_raw_df(spark, {}, {}, {"created_date": "junk"})
    for _ in range(3):
        run_validation(raw_df, lake.folder("clean"), lake.folder("reports"), NOW)
    increment_df = make_raw_df(
        spark, *({"source_file": "311_202501_b.json"} for _ in range(4))
    )
    for _ in range(2):
        validate_increment(increment_df, lake.folder("clean"), NOW)
        assert collect_sorted_tuples(
            lake.tidy(), "n_rows", "source_files", "data_files"
        ) == [(3, 2, 1)]
        arrow_table = pq.read_table(lake.folder("clean/data"), columns=["unique_key"])
        assert collect_sorted_tuples(arrow_table) == [("0",), ("1",), ("3",)]


def test_incremental_validation_deduplicates_against_all_previous_runs(spark, folder):
    def run_increment(*records):
        return collect_sorted_tuples(
            validate_increment(make_raw_df(spark, *records), folder, NOW), "unique_key"
        )

    assert run_increment(
        {"unique_key": "a"}, {"unique_key": "b", "created_date": "junk"}
    ) == [("a",)]
    later_records = [
        {"unique_key": key, "source_file": "0.json", "city": "New"} for key in "abc"
    ]
    assert run_increment(*later_records) == [("c",)]
    assert run_increment(*later_records) == []
    stored_df = CleanLayer(spark, folder).requests()
    assert collect_sorted_tuples(stored_df, "unique_key", "city") == [
        ("a", "Quay"),
        ("c", "New"),
    ]


def test_refresh_overwrites_only_selected_months(spark, folder):
    layer = CleanLayer(spark, folder)
    monthly_records = (
        {"file_month": month} for month in ("202501", "202502", "202503")
    )
    invalid_record = {"unique_key": "new", "created_date": "junk"}
    layer.add(claims(make_raw_df(spark, *monthly_records, invalid_record), NOW))
    january_files = layer.requests(["202501"]).inputFiles()
    portal_records = [
        {"row_id": row_id, "unique_key": key, "created_date": "2025-02-03T00:00:00.000"}
        for row_id, key in enumerate(("0", "2", "new", "new"))
    ]
    for _ in range(2):
        refresh_months(
            make_df(spark, portal_records, PORTAL_SCHEMA),
            folder,
            ["202502", "202503"],
            NOW,
        )
        stored_rows = collect_sorted_tuples(
            layer.claims(), "file_month", "unique_key", "source_pos"
        )
        assert stored_rows == [
            ("202501", "0", 0),
            ("202502", "2", 1),
            ("202502", "new", 2),
        ]
    assert layer.requests(["202501"]).inputFiles() == january_files
