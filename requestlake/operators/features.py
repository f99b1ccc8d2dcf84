"""TF-IDF features as DataFrames.

Complaint texts are heavily duplicated, so callers pass each distinct text once, with its request
count in column ``n``. Tokenization then runs once per text instead of once per request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.functions.numbers import total
from requestlake.functions.text import digest, term_counts
from requestlake.operators.joins import LookupTable, join_dimension
from requestlake.session import checkpointed

MIN_DOC_FREQUENCY = 5


def deduplicate_texts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate on ``text`` and ``group_cols``, summing ``n`` or creating it as a row count."""
    row_count = F.sum("n") if "n" in df.columns else F.count("*")
    return df.groupBy("text", *group_cols).agg(row_count.alias("n"))


def add_text_id(df: DataFrame) -> DataFrame:
    """Add ``text_id``, a fixed-size digest of ``text`` used as the key for per-text results."""
    return df.withColumn("text_id", digest("text"))


def explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct term, with its count. Scans ``df`` twice."""
    other_cols = [name for name in df.columns if name != "text"]
    tokenized = add_text_id(deduplicate_texts(df)).withColumn(
        "terms", term_counts("text")
    )
    n_words = F.when(F.col("term").contains(" "), 2).otherwise(1)
    return (
        LookupTable(tokenized.drop("text"), ["text_id"])
        .attach(add_text_id(df), spread_by=other_cols)
        .select(*other_cols, F.inline("terms"))
        .select(*other_cols, "term", n_words.alias("n_words"), "occurrences")
    )


def build_vocabulary(
    texts: DataFrame, min_doc_frequency: int = MIN_DOC_FREQUENCY
) -> DataFrame:
    """Return the terms that occur in at least ``min_doc_frequency`` rows, with their smoothed IDF.

    Terms share a ``footprint`` hash if they occur in the same texts with the same counts.
    """
    num_docs = texts.agg(F.sum("n")).scalar()
    fingerprint = F.bit_xor(F.xxhash64("row_hash", "occurrences")).alias("footprint")
    return (
        texts.withColumn("row_hash", F.xxhash64(*texts.columns))
        .select("n", "row_hash", F.inline(term_counts("text")))
        .groupBy("term")
        .agg(F.sum("n").alias("doc_count"), fingerprint)
        .filter(F.col("doc_count") >= min_doc_frequency)
        .withColumn("idf", F.ln((num_docs + 1) / (F.col("doc_count") + 1)) + 1)
    )


def compute_term_tfidf(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per text and term, with the unnormalized TF-IDF in ``value``.

    ``text_id`` replaces ``text``, and the ``vocabulary`` columns are added. These and ``value``
    are null for out-of-vocabulary terms, and in the single row emitted for a text with no terms.
    """
    text_terms = add_text_id(texts).select("*", F.inline_outer(term_counts("text")))
    return (
        join_dimension(text_terms, vocabulary, "term", spread_by=["text_id"])
        .withColumn("value", F.col("occurrences") * F.col("idf"))
        .drop("text", "idf")
    )


def get_text_key_columns(texts: DataFrame) -> list[str]:
    """Return the columns that group the output of ``compute_term_tfidf`` by input text."""
    return [
        "text_id",
        *(name for name in texts.columns if name not in ("text", "text_id")),
    ]


def l2_norm() -> Column:
    """Return an aggregate expression for the L2 norm of a text's ``value`` column."""
    return F.sqrt(F.sum(F.col("value") * F.col("value")))


def build_unit_vectors(
    texts: DataFrame,
    vocabulary: DataFrame,
    index_col: str = "term",
    *extra_aggs: Column,
) -> DataFrame:
    """Build an L2-normalized sparse vector per text, as sorted ``coordinates`` and ``weights``.

    ``extra_aggs`` are additional aggregations over each text's terms.
    """
    entry = F.when(F.isnotnull("value"), F.struct(index_col, "value"))
    entries = F.sort_array(F.collect_list(entry))
    weights = F.transform("entries.value", lambda value: F.try_divide(value, "length"))
    return (
        compute_term_tfidf(texts, vocabulary)
        .groupBy(*get_text_key_columns(texts))
        .agg(entries.alias("entries"), l2_norm().alias("length"), *extra_aggs)
        .withColumns({"coordinates": F.col(f"entries.{index_col}"), "weights": weights})
        .drop("entries", "length")
    )


def tfidf_features(df: DataFrame, texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode each row's ``text``, which must be in ``texts``, into vocabulary terms and weights."""
    vectors = LookupTable(
        build_unit_vectors(texts, checkpointed(vocabulary)), ["text_id"]
    )
    other_cols = [name for name in df.columns if name != "text"]
    term_weights = F.inline(F.arrays_zip("coordinates", "weights")).alias(
        "term", "weight"
    )
    return vectors.attach(add_text_id(df), spread_by=other_cols).select(
        *other_cols, term_weights
    )


def vocabulary_coverage(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count out-of-vocabulary terms, and requests with no vocabulary term, by ``file_month``."""
    texts = checkpointed(deduplicate_texts(df, "file_month"))
    text_terms = compute_term_tfidf(texts, vocabulary)
    weighted_count = F.col("occurrences") * F.col("n")
    is_oov = F.isnull("value")
    term_stats = text_terms.groupBy("file_month").agg(
        total(weighted_count).alias("term_count"),
        total(F.when(is_oov, weighted_count)).alias("unknown_count"),
        F.count_distinct(F.when(is_oov, F.col("term"))).alias("distinct_unknown"),
    )
    text_stats = (
        text_terms.groupBy(*get_text_key_columns(texts))
        .agg(F.bool_and(is_oov).alias("blind"))
        .groupBy("file_month")
        .agg(
            F.sum("n").alias("n"),
            total(F.when(F.col("blind"), F.col("n"))).alias("blind_requests"),
        )
    )
    return text_stats.join(term_stats, "file_month").select(
        "file_month",
        "n",
        "term_count",
        "unknown_count",
        "distinct_unknown",
        "blind_requests",
    )
