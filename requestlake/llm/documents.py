"""Helpers for reading document text and building keys that do not rely on unique ids."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.frames import unique_column_name
from requestlake.functions import ColumnOrName, as_column
from requestlake.operators.joins import broadcast_if_small

_KEY_BYTES = 16


def to_valid_text(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8. Null becomes empty, and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def to_utf8_bytes(text: ColumnOrName = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text), F.lit("")).cast("binary")


def build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a Python- and Java-compatible regex that matches any of the phrases as whole words.

    Phrases may begin or end with punctuation, and any whitespace may separate their words. The
    longest match is preferred, and blank phrases are ignored.
    """
    normalized = sorted(
        {" ".join(phrase.split()) for phrase in phrases} - {""}, reverse=True
    )
    alternatives = "|".join(
        r"\s+".join(map(re.escape, phrase.split())) for phrase in normalized
    )
    return rf"(?<!\w)(?:{alternatives or '(?!)'})(?!\w)"


def text_hash_key() -> Column:
    """Return the SHA-256 hash of a document's text, truncated to 128 bits."""
    return _truncated_sha256(to_utf8_bytes())


def row_key() -> Column:
    """Hash a document's id and text together, so that duplicate texts do not create a hot key."""
    return _truncated_sha256(
        F.concat(F.to_json(F.array("doc_id")).cast("binary"), text_hash_key())
    )


def to_keyed_bytes(docs: DataFrame, copies: int) -> DataFrame:
    """Return ``row_key, data``, keeping at most ``copies`` rows with the same id and text.

    Each task drops excess duplicates before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(F.octet_length("data"))
    )
    keyed = docs.select(row_key().alias("row_key"), to_utf8_bytes().alias("data"))
    return (
        keyed.withColumn("copy", row_number)
        .filter(F.col("copy") <= copies)
        .drop("copy")
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join materialized ``results``, which must have at most one row per ``row_key``."""
    join_key = unique_column_name("row_key", docs, results)
    keyed_results = results.withColumnRenamed("row_key", join_key)
    keyed_docs = docs.drop(*keyed_results.columns).withColumn(join_key, row_key())
    return keyed_docs.join(broadcast_if_small(keyed_results), join_key, "left").drop(
        join_key
    )


def _truncated_sha256(data: Column) -> Column:
    # The fallback is never used. It makes the key non-nullable, so joins can skip null checks.
    return F.coalesce(
        F.substring(F.unhex(F.sha2(data, 256)), 1, _KEY_BYTES), F.lit(b"")
    )
