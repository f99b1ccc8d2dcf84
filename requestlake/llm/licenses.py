"""Detect license notices with a sparse n-gram paragraph classifier and template matching.

A multinomial logistic regression classifies each paragraph by its unigrams and bigrams. The
``unknown`` class covers anything that is not a known notice. A prediction is ``confirmed`` if it
meets the probability threshold and the paragraph contains most of one of that family's templates.
"""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from requestlake.functions import evaluate_once
from requestlake.llm.documents import join_results, row_key, to_valid_text
from requestlake.llm.license_notices import UNKNOWN_LICENSE
from requestlake.session import checkpointed

# Split paragraphs on blank lines, and on line breaks that are not mid-sentence wraps.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<![\p{L}\p{N},]\r?\n))"
WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"


class TermWeights(NamedTuple):
    """A unigram or bigram, with its weight per license family and its share of each template."""

    term: str
    weights: list[float]
    shares: list[float]


class LicenseModel(NamedTuple):
    """A calibrated, JSON-serializable license classifier."""

    families: list[str]
    intercepts: list[float]
    template_families: list[str]
    terms: list[TermWeights]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_template_share: float = 0.6,
) -> DataFrame:
    """Add ``notices`` and ``license`` columns to each document.

    Each paragraph whose predicted class is not ``unknown`` yields a notice with a zero-based
    ``paragraph`` index, ``family``, ``probability``, ``template_share`` and ``confirmed``.
    The license is the family of the most probable confirmed notice, with ties going to the earliest.
    Documents with no confirmed notice, including null or empty documents, are ``unknown``.
    """
    notice = F.struct(
        "paragraph", "family", "probability", "template_share", "confirmed"
    )
    is_confident = F.col("probability") >= min_probability
    doc_notices = (
        classify_texts(split_paragraphs(docs), model)
        .filter(F.col("family") != UNKNOWN_LICENSE)
        .withColumn(
            "confirmed", is_confident & (F.col("template_share") >= min_template_share)
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )

    def to_sort_key(n: Column) -> Column:
        return F.when(n["confirmed"], F.struct(-n["probability"], n.alias("notice")))

    empty_notices = F.array().cast(doc_notices.schema["notices"].dataType)
    best_family = F.array_min(F.transform("notices", to_sort_key))["notice"]["family"]
    return join_results(docs, checkpointed(doc_notices)).withColumns(
        {
            "notices": F.coalesce("notices", empty_notices),
            "license": F.coalesce(best_family, F.lit(UNKNOWN_LICENSE)),
        }
    )


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """Return one ``row_key, paragraph, text`` row per paragraph."""
    paragraphs = F.posexplode(F.split(to_valid_text(), PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph", "text"
    )
    return docs.select(row_key().alias("row_key"), "text").select("row_key", paragraphs)


def split_words(text: Column) -> Column:
    """Tokenize text into lowercase words. Typographic quotes and dashes are also separators."""
    normalized = F.regexp_replace(F.lower(text), r"[\xA0\x{2000}-\x{206F}]", " ")
    return F.regexp_extract_all(normalized, F.lit(WORD_PATTERN), 0)


def explode_terms(df: DataFrame) -> DataFrame:
    """Explode the ``words`` column into one ``term`` row per unigram and bigram."""
    keys = [name for name in df.columns if name != "words"]
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    exploded = df.select("*", F.posexplode_outer("words").alias("place", "word"))
    terms = exploded.select(*keys, F.explode(F.array("word", bigram)).alias("term"))
    return terms.filter(F.isnotnull("term"))


def classify_texts(texts: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``family, probability, template_share`` for each ``text``, keyed by the other columns.

    Texts with no vocabulary terms would be scored on the intercepts alone. They are considered
    ``unknown`` and omitted, which keeps most of the corpus out of the only shuffle.
    """
    keys = [name for name in texts.columns if name != "text"]
    schema = "term string, weights array<double>, shares array<double>"
    # Safe to broadcast because training caps the vocabulary size.
    terms = F.broadcast(create_literal_df(texts.sparkSession, model.terms, schema))

    def sum_elementwise(column: str, size: int) -> Column:
        # Sum as decimals so that the result does not depend on row order.
        sums = (
            F.sum(F.col(column)[k].cast("decimal(8,5)")).cast("double")
            for k in range(size)
        )
        return F.array(*sums).alias(column)

    scored = (
        explode_terms(texts.select(*keys, split_words(to_valid_text()).alias("words")))
        .join(terms, "term", "left_semi")
        .groupBy(*keys)
        .agg(F.collect_set("term").alias("terms"))
        .select(*keys, F.explode("terms").alias("term"))
        .join(terms, "term")
        .groupBy(*keys)
        .agg(
            sum_elementwise("weights", len(model.families)),
            sum_elementwise("shares", len(model.template_families)),
        )
        .withColumn(
            "scores", F.zip_with("weights", F.lit(model.intercepts), lambda a, b: a + b)
        )
        .withColumn("best", F.array_max("scores"))
    )
    best_position = F.array_position("scores", F.col("best")).cast("int")
    family = F.element_at(F.lit(model.families), best_position)
    family_shares = F.zip_with(
        "shares",
        F.lit(model.template_families),
        lambda share, label: F.when(label == family, share),
    )
    return scored.select(
        *keys,
        family.alias("family"),
        F.exp(F.col("best") - log_sum_exp(F.col("scores"))).alias("probability"),
        F.round(F.coalesce(F.array_max(family_shares), F.lit(0.0)), 3).alias(
            "template_share"
        ),
    )


def log_sum_exp(scores: Column) -> Column:
    """Compute the log of the softmax denominator, shifting by the maximum to avoid overflow."""

    def compute_shifted(max_score: Column) -> Column:
        return max_score + F.log(
            F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score))
        )

    return evaluate_once(F.array_max(scores), compute_shifted)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal, so reading them needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
