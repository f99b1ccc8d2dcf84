"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the dataset's tables.
All stages except the last preserve the input columns, regardless of their names.

Texts are never truncated, and empty input produces empty output. The first stage drops null and
empty texts; the others pass them through. The second stage removes duplicate rows; the others treat
duplicates identically. Null ids sort last, and nulls in other columns are preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.llm import bpe, quality
from requestlake.llm.decontamination import find_contamination
from requestlake.llm.documents import to_utf8_bytes, to_valid_text
from requestlake.llm.near_duplicates import drop_near_duplicates
from requestlake.llm.queries import read_table
from requestlake.llm.secret_scan import find_secrets
from requestlake.llm.shingles import SimilarityConfig
from requestlake.llm.vocabulary import Vocabulary
from requestlake.scratch import write_parquet
from requestlake.session import new_run_folder
from requestlake.sources.files import HadoopFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return (
        quality.build_ledger(_wrap_in_struct(docs))
        .filter(quality.STANDARD_POLICY.keeps())
        .select("given.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    flagged_df = find_contamination(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("given.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    redacted_row = F.col("given").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted_text").cast("long")
        )
    output_row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("given"))
    return find_secrets(_wrap_in_struct(docs), Vocabulary.load()).select(
        F.inline(F.array(output_row))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and whether they decode back to its text."""
    return bpe.round_trip(docs, Vocabulary.load()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == to_utf8_bytes(to_valid_text())).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result under ``output``.

    ``output`` defaults to a new shared directory. Pass the directory of an interrupted run on the
    same dataset to resume its incomplete stages. Partially written output is never read or modified.
    """
    docs = read_table(spark, sf_dir, "documents")
    run_folder = HadoopFolder(spark, output or new_run_folder(spark))
    dataset_path = HadoopFolder(spark, sf_dir).path
    if not run_folder.has("dataset"):
        run_folder.publish_text("dataset", dataset_path)
    elif (previous_dataset_path := run_folder.read_text("dataset")) != dataset_path:
        raise ValueError(
            f"{run_folder.path} holds a run over another dataset, {previous_dataset_path}."
        )
    for name, stage in STAGES:
        commit_marker = f"{name}/complete"
        if not run_folder.has(commit_marker):
            attempt_dir = run_folder.stamped_name(f"{name}/attempt")
            write_parquet(stage(spark, docs, sf_dir), run_folder.child(attempt_dir))
            run_folder.publish_text(commit_marker, attempt_dir)
        docs = spark.read.parquet(run_folder.child(run_folder.read_text(commit_marker)))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input row in a struct so that columns added by an operator cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))
