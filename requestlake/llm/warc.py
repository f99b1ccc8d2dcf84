"""Build, read and write WARC 1.1 records (ISO 28500) as DataFrame rows.

A record has the binary columns ``head`` and ``payload``, plus the payload's SHA-256 ``digest``.
``head`` holds every byte before the payload: the WARC header and the HTTP header, if present. A
serialized revisit record consists of ``head`` only. Its row has ``is_revisit`` set and carries the
referenced payload when that is known.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.llm.batches import map_partitions
from requestlake.llm.documents import to_utf8_bytes, to_valid_text
from requestlake.operators.joins import SkewJoiner, LookupTable
from requestlake.operators.validation import deduplicate_by_key

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_REVISIT_TYPE_PATTERN = re.compile(rb"(?im)^WARC-Type:[ \t]*revisit")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-256 digest. SHA-1, used in WARC headers, has known collisions."""
    return F.unhex(F.sha2(payload, 256))


def base32(hex_digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 Base32, in 40-bit chunks."""
    chunks = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    base32hex = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    return F.translate(
        base32hex, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )


def pages_to_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert each ``page_id, url, html`` row to a WARC record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id``
    (nulls last) becomes the response record and the rest become revisit records. Rows that tie for
    the lowest ID are all responses. Null HTML becomes an empty payload, and a null or empty URL
    becomes ``about:blank``. Spaces, tabs and line breaks in URLs are percent-encoded. Page IDs are
    stored in WARC extension fields.
    """
    url = F.coalesce(F.nullif(to_valid_text("url"), F.lit("")), F.lit("about:blank"))
    for unsafe_char in " \t\r\n":
        url = F.replace(url, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    record_id = _record_id(
        F.to_json(F.struct("page_id", "url", "digest", date.alias("date")))
    )
    captures = (
        pages.select(
            "page_id", url.alias("url"), to_utf8_bytes("html").alias("payload")
        )
        .withColumns(
            {"digest": payload_digest(F.col("payload")), "sha1": F.sha1("payload")}
        )
        .withColumn("record_id", record_id)
    )
    originals = (
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(F.isnull("page_id"), "page_id", "record_id", "url")).alias(
                "original"
            ),
        )
    )
    duplicate_lookup = LookupTable(originals, ["digest"], wanted=F.col("n") > 1)
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    return (
        duplicate_lookup.attach(captures, ["record_id"], "left")
        .withColumn("is_revisit", is_revisit)
        .select(
            _build_record_header(date).alias("head"), "payload", "digest", "is_revisit"
        )
    )


def get_header_field(name: str) -> Column:
    """Extract a field from the record's WARC header, or null if it is missing or empty."""
    header = F.substring_index(
        to_valid_text(F.col("head").cast("string")), LINE_END * 2, 1
    )
    value = F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def serialize_record(end: bytes = RECORD_END) -> Column:
    """Serialize a record to the exact bytes it has in a WARC file."""
    stored_payload = F.when(F.col("is_revisit"), F.lit(b"")).otherwise(F.col("payload"))
    return F.concat("head", stored_payload, F.lit(end))


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write gzip-compressed WARC files to a new directory. Spark commits and names the files."""
    writer = records.select(serialize_record(end=b"").cast("string")).write
    writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzip-compressed WARC files. A corrupt file raises an error.

    A task holds one raw file in memory (2 GB limit) and decompresses it one record at a time.
    Revisit records have an empty payload until ``resolve_revisits`` fills it in.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = map_partitions(
        files, _split_records, "head binary, payload binary, is_revisit boolean"
    )
    digest = payload_digest(F.col("payload")).alias("digest")
    return records.select("head", "payload", digest, "is_revisit")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record the payload that its ``WARC-Payload-Digest`` names.

    That label is compared with the SHA-1 of the other records' bytes, not with their headers. A
    revisit whose payload is not among them gets a null ``payload`` and ``digest``. The records are
    read several times, so they should come from a table or an archive.
    """
    header_digest = get_header_field("WARC-Payload-Digest")
    payload_cols = ("payload", "digest")
    revisits = (
        records.filter("is_revisit")
        .drop(*payload_cols)
        .withColumn("label", F.upper(header_digest))
    )
    non_revisits = records.filter("NOT is_revisit")
    payloads = non_revisits.select(
        F.upper(_format_payload_digest(F.sha1("payload"))).alias("label"), *payload_cols
    )
    originals = deduplicate_by_key(payloads, order=["digest"], key="label")
    skew_joiner = SkewJoiner(
        revisits.groupBy("label").agg(F.count("*").alias("n")), ["label"]
    )
    resolved = skew_joiner.join(revisits, originals, ["label"], ["head"], "left")
    return non_revisits.unionByName(resolved.drop("label"))


def _format_payload_digest(sha1: Column) -> Column:
    return F.concat(F.lit("sha1:"), base32(sha1))


def _record_id(record_key: Column) -> Column:
    """Derive a deterministic, name-based UUID so that task retries write identical records."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(record_key, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_record_header(date: Column) -> Column:
    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), v.cast("string")) for name, v in fields.items()
        )
        return F.concat_ws(LINE_END, F.lit(start_line), *lines, F.lit(LINE_END))

    def if_revisit(value: Column | str | int) -> Column:
        return F.when(F.col("is_revisit"), value)

    size = F.octet_length("payload").cast("long")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": if_revisit("revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": _format_payload_digest(F.col("sha1")),
        "WARC-Profile": if_revisit(REVISIT_PROFILE),
        "WARC-Refers-To": if_revisit(F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": if_revisit(F.col("original.url")),
        "WARC-Refers-To-Date": if_revisit(date),
        "WARC-Refers-To-Page-ID": if_revisit(F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + if_revisit(0).otherwise(size),
    }
    return F.concat(format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def _split_records(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, content in files:
        buffer = io.BytesIO(content)
        stream = (
            gzip.GzipFile(fileobj=buffer) if content.startswith(b"\x1f\x8b") else buffer
        )
        while header := stream.readline():
            while header.startswith(b"WARC/") and not header.endswith(RECORD_END):
                header += stream.readline() or RECORD_END
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            block = stream.read(int(length_match[1])) if length_match else b""
            if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(
                    f"{path} has no whole WARC record before byte {stream.tell()}."
                )
            http_header, separator, payload = block.partition(RECORD_END)
            if _REVISIT_TYPE_PATTERN.search(header):
                yield header + block, b"", True
            elif _HTTP_CONTENT_TYPE_PATTERN.search(header):
                yield header + http_header + separator, payload, False
            else:
                yield header, block, False
