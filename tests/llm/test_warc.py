"""Tests for WARC records, WARC files and the content-addressed archive. All pages are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.llm import warc
from requestlake.llm.archive import ContentArchive
from tests.support import collect_sorted_tuples

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
INJECTED_WARC_RECORD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (6, None, None),
    (7, "", ""),
    (8, "http://d.example/a b\r\nWARC-Page-ID: 1", INJECTED_WARC_RECORD),
    (9, "http://e.example/", "twice"),
    (9, "http://e.example/", "twice"),
    (10, "http://f.example/", "long " * 400_000),
]


def make_warc_records(spark, pages=PAGES, **options):
    pages_df = create_local_df(spark, pages, "page_id long, url string, html string")
    conflicting_columns_df = pages_df.withColumns(
        {"payload": F.lit(1), "digest": F.lit(2), "original": F.lit(3)}
    )
    return warc.pages_to_warc_records(conflicting_columns_df, CAPTURED_AT, **options)


def collect_record_bytes(records_df):
    return collect_sorted_tuples(
        records_df.select(warc.serialize_record().alias("record"))
    )


def collect_header_fields(records_df, *names):
    return collect_sorted_tuples(
        records_df.select(*(warc.get_header_field(name).alias(name) for name in names))
    )


def test_response_record_is_well_formed(spark):
    ((record,),) = collect_record_bytes(
        make_warc_records(spark, [(1, "http://a.example/", "é")])
    )
    header, block = record.split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    digest = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-02T03:04:05Z")
    assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
    assert int(fields["Content-Length"]) == len(block) - 4
    assert block.startswith(b"HTTP/1.1 200 OK\r\n")
    assert block.endswith("\r\n\r\né\r\n\r\n".encode())


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark):
    actual = collect_header_fields(
        make_warc_records(spark), "WARC-Type", "WARC-Page-ID", "WARC-Refers-To-Page-ID"
    )
    responses = [
        ("response", page_id, None) for page_id in ("10", "3", "6", "8", "9", "9")
    ]
    revisits = [("revisit", None, "3"), ("revisit", "5", "3"), ("revisit", "7", "6")]
    assert actual == responses + revisits
    assert (
        make_warc_records(spark, min_revisit_bytes=11).filter("is_revisit").count() == 2
    )
    assert (
        make_warc_records(spark, min_revisit_bytes=12).filter("is_revisit").count() == 0
    )


def test_archive_deduplicates_payloads_and_round_trips_records(
    spark, folder, as_if_large
):
    skewed_pages = [
        (100 + n, f"http://{n}.example/", "<p>same</p>") for n in range(300)
    ]
    first_df = make_warc_records(spark)
    second_df = make_warc_records(spark, [*skewed_pages, (11, None, "new")])
    archive = ContentArchive(spark, folder)
    assert collect_record_bytes(archive.records()) == []
    for batch_df in (first_df, second_df, make_warc_records(spark, [])):
        archive.add(batch_df)
    assert archive.payloads().count() == 6
    assert collect_record_bytes(archive.records()) == collect_record_bytes(
        first_df.union(second_df)
    )


def test_batch_with_digest_mismatch_is_not_committed(spark, folder):
    archive = ContentArchive(spark, folder)
    with pytest.raises(PySparkException, match="No payload matches"):
        archive.add(make_warc_records(spark).withColumn("digest", F.lit(b"wrong")))
    assert archive.heads().isEmpty()


def test_detects_corrupted_payload(spark, folder):
    archive = ContentArchive(spark, folder)
    archive.add(make_warc_records(spark, PAGES[:1]))
    # Deliberately inject a corrupted payload.
    for path in sorted(Path(folder).glob("*/payloads/*.parquet")):
        table = pq.read_table(path)
        corrupted_payloads = pa.array([b"altered"] * table.num_rows, pa.binary())
        pq.write_table(
            table.set_column(1, "payload", corrupted_payloads),
            path.with_stem(f"{path.stem}-2"),
        )
    with pytest.raises(PySparkException, match="No payload matches"):
        archive.records().collect()


def test_warc_files_round_trip_exact_records(spark, folder):
    records_df = make_warc_records(spark)
    warc.write_warc_files(records_df, f"{folder}/out", records_per_file=1)
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(folder, "out").glob("part-*")
    ]
    assert sorted(
        (record,) for record in file_contents if record
    ) == collect_record_bytes(records_df)

    Path(folder, "all.warc").write_bytes(b"".join(file_contents))
    for path in (f"{folder}/out", f"{folder}/all.warc"):
        loaded_df = warc.read_warc_files(spark, path)
        assert collect_record_bytes(loaded_df) == collect_record_bytes(records_df)
        assert collect_sorted_tuples(
            loaded_df.filter("NOT is_revisit")
        ) == collect_sorted_tuples(records_df.filter("NOT is_revisit"))


def test_resolve_revisits_restores_payloads_after_reading_files(
    spark, folder, as_if_large
):
    skewed_pages = [
        (100 + n, f"http://{n}.example/", "<p>same</p>") for n in range(100)
    ]
    records_df = make_warc_records(spark, [*PAGES[:-1], *skewed_pages])
    warc.write_warc_files(records_df, f"{folder}/out")
    loaded_df = warc.read_warc_files(spark, f"{folder}/out")
    assert collect_sorted_tuples(
        warc.resolve_revisits(loaded_df)
    ) == collect_sorted_tuples(records_df)
    unmatched_df = warc.resolve_revisits(loaded_df.filter("is_revisit"))
    assert (
        collect_sorted_tuples(unmatched_df, "payload", "digest") == [(None, None)] * 103
    )


def test_preserves_exact_headers_of_external_records(spark, folder):
    header = b"WARC/1.0\r\nwarc-type:  resource\r\nX: \xff\r\ncontent-length:2\r\n\r\n"
    record = header + b"\x00\xfe\r\n\r\n"
    Path(folder, "in.warc.gz").write_bytes(gzip.compress(record) * 2)
    archive = ContentArchive(spark, f"{folder}/archive")
    archive.add(warc.read_warc_files(spark, f"{folder}/in.warc.gz"))
    assert collect_record_bytes(archive.records()) == [(record,)] * 2
    assert collect_header_fields(archive.heads(), "WARC-Type") == [("resource",)] * 2


@pytest.mark.parametrize(
    "content", [b"junk", b"WARC/1.1\r\nA", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab"]
)
def test_malformed_file_raises_error(spark, folder, content):
    Path(folder, "cut.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="no whole WARC record"):
        warc.read_warc_files(spark, folder).collect()
