"""Train and calibrate the license classifier on a bounded set of examples.

Examples are notice templates and hard negatives augmented with word dropout, plus a sample of
corpus paragraphs labeled ``unknown``. A quarter of the examples are held out for calibration.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.llm.license_notices import (
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    STOP_WORDS,
    UNKNOWN_LICENSE,
)
from requestlake.llm.licenses import (
    LicenseModel,
    TermWeights,
    create_literal_df,
    log_sum_exp,
    split_paragraphs,
    explode_terms,
    split_words,
)
from requestlake.scratch import ScratchSpace

_NUM_FOLDS = 4
_MAX_WORD_DROPOUT_PERCENT = 30
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
_UNKNOWN_BIASES = [step / 4 for step in range(-8, 9)]
# Exclude sampled paragraphs that match at least this share of a template, as they may be notices.
_SUSPECT_TEMPLATE_SHARE = 0.4


class LicenseTrainingConfig(NamedTuple):
    """Training data and hyperparameters for the license classifier.

    ``notices`` maps each license family to its templates, and ``near_misses`` lists hard negatives.
    Each text yields ``variants`` augmented examples. At most ``background_paragraphs`` corpus
    paragraphs are added, and the vocabulary is capped at ``max_terms`` terms.
    """

    notices: Mapping[str, Sequence[str]] = NOTICE_TEMPLATES
    near_misses: Sequence[str] = HARD_NEGATIVES
    variants: int = 40
    background_paragraphs: int = 5_000
    max_terms: int = 20_000
    penalty: float = 5e-4


def train_license_model(
    docs: DataFrame, config: LicenseTrainingConfig = LicenseTrainingConfig()
) -> LicenseModel:
    """Train a model for a corpus. If the corpus is empty, only the configured texts are used."""
    spark = docs.sparkSession
    families = [UNKNOWN_LICENSE, *config.notices]
    family_texts = {UNKNOWN_LICENSE: config.near_misses, **config.notices}
    seed_rows = [
        (label, text)
        for label, family in enumerate(families)
        for text in family_texts[family]
    ]
    seeds = create_literal_df(spark, seed_rows, "label int, text string")

    seed_terms = _extract_distinct_terms(
        seeds.withColumn("words", split_words(F.col("text")))
    ).collect()
    doc_freq = Counter(term for row in seed_terms for term in row.terms)
    vocabulary = sorted(doc_freq, key=lambda term: (-doc_freq[term], term))[
        : config.max_terms
    ]
    templates = sorted((row.label, row.terms) for row in seed_terms if row.label)
    shares = _compute_template_shares(templates, vocabulary)

    with ScratchSpace(spark) as scratch:
        background = _sample_background_paragraphs(
            docs, config.background_paragraphs, shares, scratch
        )
        examples = _augment_with_word_dropout(seeds, config.variants).unionByName(
            background
        )
        # The set is bounded, so use one sorted partition to make the summation order deterministic.
        examples = scratch.store(
            examples.repartition(1).sortWithinPartitions("example")
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features"
        )
        features = vectorizer.transform(examples)
        is_held_out = F.pmod("example", F.lit(_NUM_FOLDS)) == 0
        lr_model = LogisticRegression(
            family="multinomial",
            regParam=config.penalty,
            elasticNetParam=0.1,
            standardization=False,
            maxIter=60,
        ).fit(features.filter(~is_held_out))
        temperature, unknown_bias = _fit_calibration(
            lr_model.transform(features.filter(is_held_out))
        )

    intercepts = (lr_model.interceptVector.toArray() / temperature).tolist()
    intercepts[0] += unknown_bias
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).round(5).tolist()
    terms = [
        TermWeights(term, row, shares[term]) for term, row in zip(vocabulary, weights)
    ]
    nonzero_terms = [term for term in terms if any(term.weights) or any(term.shares)]
    return LicenseModel(
        families, intercepts, [families[label] for label, _ in templates], nonzero_terms
    )


def _extract_distinct_terms(df: DataFrame) -> DataFrame:
    """Replace ``words`` with distinct ``terms``, excluding terms made up only of stop words."""
    has_content_word = (
        F.size(F.array_except(F.split("term", " "), F.lit(STOP_WORDS))) > 0
    )
    terms = F.sort_array(F.collect_set(F.when(has_content_word, F.col("term"))))
    return (
        explode_terms(df).groupBy(*df.drop("words").columns).agg(terms.alias("terms"))
    )


def _compute_template_shares(
    templates: list[tuple], vocabulary: list[str]
) -> dict[str, list[float]]:
    """Compute each term's share of each template, weighted by inverse license family frequency."""
    family_freq = Counter(
        term for _, term in {(f, term) for f, terms in templates for term in terms}
    )
    shares = {term: [0.0] * len(templates) for term in vocabulary}
    for index, (_, terms) in enumerate(templates):
        total_weight = sum(1 / family_freq[term] for term in terms)
        for term in shares.keys() & terms:
            shares[term][index] = round(1 / family_freq[term] / total_weight, 5)
    return shares


def _augment_with_word_dropout(seeds: DataFrame, num_variants: int) -> DataFrame:
    """Generate variants with pseudorandom word dropout, at rates increasing from 0% toward 30%."""

    def should_keep_word(_: Column, position: Column) -> Column:
        dropout_percent = F.col("variant") * _MAX_WORD_DROPOUT_PERCENT / num_variants
        return F.pmod(F.xxhash64("example", position), F.lit(100)) >= dropout_percent

    return _extract_distinct_terms(
        seeds.withColumn(
            "variant", F.explode(F.sequence(F.lit(0), F.lit(num_variants - 1)))
        )
        .withColumn("example", F.xxhash64("text", "variant"))
        .select(
            "example",
            "label",
            F.filter(split_words(F.col("text")), should_keep_word).alias("words"),
        )
    )


def _sample_background_paragraphs(
    docs: DataFrame,
    sample_size: int,
    shares: dict[str, list[float]],
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample documents, then paragraphs, by hash. Keep those unlike any template as ``unknown``."""
    modulus = max(docs.count() // max(sample_size, 1), 1)
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(modulus)) == 0
    )
    example_id = F.xxhash64("row_key", "paragraph").alias("example")
    sample = (
        split_paragraphs(sampled_docs)
        .select(example_id, "text")
        .distinct()
        .orderBy("example")
        .limit(sample_size)
    )
    tokenized = sample.select("example", split_words(F.col("text")).alias("words"))
    examples = scratch.store(_extract_distinct_terms(tokenized))
    possible_notices = (
        examples.select("example", F.explode("terms").alias("term"))
        .join(F.broadcast(_build_share_table(docs.sparkSession, shares)), "term")
        .groupBy("example", "template")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= _SUSPECT_TEMPLATE_SHARE)
    )
    return examples.join(possible_notices, "example", "left_anti").withColumn(
        "label", F.lit(0)
    )


def _build_share_table(
    spark: SparkSession, shares: dict[str, list[float]]
) -> DataFrame:
    entries = [
        (term, *entry)
        for term, row in shares.items()
        for entry in enumerate(row)
        if entry[1]
    ]
    return create_literal_df(spark, entries, "term string, template int, share double")


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid search for the temperature and ``unknown`` class bias that minimize log loss."""
    temperature = F.col("temperature")
    bias = F.col("bias")
    calibrated = F.transform(
        "scores", lambda s, k: s / temperature + (k == 0).cast("int") * bias
    )
    loss = log_sum_exp(F.col("scores")) - F.col("scores")[F.col("label")]
    best = (
        held_out.groupBy("label", vector_to_array("rawPrediction").alias("scores"))
        .count()
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("bias", F.explode(F.lit(_UNKNOWN_BIASES)))
        .withColumn("scores", calibrated)
        .groupBy(temperature, bias)
        .agg(F.sum(loss * F.col("count")).alias("loss"))
        .orderBy("loss", temperature, bias)
        .first()
    )
    return (best.temperature, best.bias) if best else (1.0, 0.0)
