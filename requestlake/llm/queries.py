"""Queries that run each corpus operator on a full table of a dataset and return a compact result.

Texts, ids and span lists that would be as large as the input are reported as SHA-256 digests, so
that results from two runs or two engines can be compared row by row.
"""

from collections.abc import Iterable
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName, evaluate_once
from requestlake.llm import bpe, chat, quality, warc
from requestlake.llm.archive import ContentArchive
from requestlake.llm.decontamination import find_contamination
from requestlake.llm.documents import to_utf8_bytes
from requestlake.llm.license_training import train_license_model
from requestlake.llm.licenses import scan_licenses
from requestlake.llm.near_duplicates import similarity_classes
from requestlake.llm.personal_data import IDENTIFIER_TYPES, sanitize
from requestlake.llm.repeats import remove_repeats
from requestlake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from requestlake.llm.shingles import SimilarityConfig
from requestlake.llm.spans import format_spans
from requestlake.llm.vocabulary import Vocabulary
from requestlake.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for a query that has one."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what is removed from each document by dropping all repeated 400-byte substrings."""
    deduplicated = remove_repeats(read_table(spark, folder, "documents"), min_bytes=400)
    n_bytes = F.octet_length(to_utf8_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license family and the supporting evidence."""
    docs = read_table(spark, folder, "documents")
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        "license",
        F.round(F.array_max(confirmed["probability"]), 4).alias("probability"),
        _array_size("notices").alias("n_predicted"),
        _array_size(confirmed).alias("n_confirmed"),
        F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality ledger, then read it back and apply the standard policy."""
    path = f"{new_run_folder(spark)}/ledger"
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    quality.build_ledger(docs).drop("text").write.parquet(path)
    return quality.apply_policy(spark.read.parquet(path)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's personal identifiers and the terms that could re-identify them."""
    sanitized = sanitize(read_table(spark, folder, "documents"))
    return _build_span_report(
        sanitized, "spans", [entity_type.name for entity_type in IDENTIFIER_TYPES]
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linking those that share 90% of 3-word shingles."""
    docs = read_table(spark, folder, "documents")
    components = similarity_classes(docs, SimilarityConfig(shingle_words=3, percent=90))
    return components.select("doc_id", "n_shingles", "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages as WARC records, then read them back and summarize each record."""
    archive = ContentArchive(spark, new_run_folder(spark))
    archive.add(
        warc.pages_to_warc_records(
            read_table(spark, folder, "pages"), datetime.now(UTC)
        )
    )
    return archive.records().select(
        warc.get_header_field("WARC-Page-ID").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        evaluate_once(F.sha1("payload"), warc.base32).alias("payload_digest"),
        warc.get_header_field("WARC-Type").alias("record_type"),
        warc.get_header_field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's credentials and other random-looking strings."""
    scanned = find_secrets(read_table(spark, folder, "documents"), Vocabulary.load())
    return _build_span_report(scanned, "secrets", SECRET_PATTERNS)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary, then decode the token ids."""
    tokenized = bpe.round_trip(
        read_table(spark, folder, "documents"), Vocabulary.load()
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Replay and render a chat event log, then parse the output and hash each conversation.

    Hashing requires collecting each conversation into a single row; rendering alone does not.
    """
    template = chat.ChatTemplate()
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    part = F.struct(
        F.isnull("part"),
        "part",
        F.array_join(lines, "").alias("transcript"),
        F.array_join(template.masked_texts(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
    )
    loss_text = F.array_join("parts.trained", "")
    return (
        chat.render_conversations(chat.replay_events(events), template)
        .withColumn("turns", template.parse(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _array_size(array: ColumnOrName) -> Column:
    return F.size(array).cast("long")


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Iterable[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )
