"""Redact PII and the terms that could re-identify it (Sanchez and Batet, 2016).

An identifier that appears in ``n(c)`` of ``N`` documents has information content ``log(N / n(c))``.
A term's *disclosure* is its pointwise mutual information (PMI) with the identifier, divided by that
information content: 0 if they are independent, and 1 if the term only occurs with the identifier.
"""

import string
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.frames import unique_column_name
from requestlake.functions import evaluate_once
from requestlake.llm.documents import (
    join_results,
    build_phrase_pattern,
    row_key,
    to_valid_text,
)
from requestlake.llm.spans import find_match_spans, replace_spans
from requestlake.operators.joins import SkewJoiner
from requestlake.scratch import ScratchSpace
from requestlake.session import checkpointed

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"

_SPAN_TYPE = (
    "struct<start:int,rank:int,end:int,kind:string,value:string,replacement:string>"
)
# Spark map lookups are linear scans, so each document's replacements are bucketed into small maps.
_TERM_BUCKETS = 128


class EntityType(NamedTuple):
    """A protected entity type, defined by the matches of a Java regex that pass ``is_valid``.

    Every valid match must contain one of the ``cues``, which serve as a cheap substring prefilter.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    cues: Sequence[str] = ("",)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substring(reversed_digits, position, 1).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.length(reversed_digits).between(12, 19) & (checksum % 10 == 0)

    return evaluate_once(F.reverse(_extract_digits(value)), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of characters.
IDENTIFIER_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="@",
    ),
    EntityType(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address, cues=string.digits
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, cues=string.digits),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, cues="+"),
)


def entity_type_from_phrases(name: str, phrases: Sequence[str]) -> EntityType:
    """Build a case-insensitive entity type from words or phrases, such as diagnoses or names."""
    return EntityType(name, f"(?iU){build_phrase_pattern(phrases)}")


class RedactionConfig(NamedTuple):
    """The entity types to redact and the disclosure threshold for related terms.

    A term co-occurs with an entity if both appear anywhere in the same document. It is redacted
    when its disclosure reaches ``max_disclosure``, even if they co-occur in only one document. That
    requires at least the same fraction of the entity's information content, so common words are
    kept. ``broader_terms`` maps lowercase terms to more general ones; a number with four or more
    digits is generalized by masking all but the first two.
    """

    kinds: Sequence[EntityType] = IDENTIFIER_TYPES
    max_disclosure: float = 0.9
    broader_terms: Mapping[str, str] = {}


def sanitize(
    docs: DataFrame, protection: RedactionConfig = RedactionConfig()
) -> DataFrame:
    """Add the detected ``spans`` and ``sanitized_text``, the text with every span replaced.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``.
    Spans are ordered by start and then kind, and spans of different kinds may overlap. The kind
    ``term`` marks every occurrence of a word that reveals an entity mentioned in the document. Such
    a word is generalized if its broader term is safe, and removed otherwise.

    Documents with no entities, including null or empty ones, have no spans and are left unchanged.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        revealing_terms = checkpointed(_find_revealing_terms(docs, protection, scratch))
    replacements_col = unique_column_name("replacements", docs)

    def add_term_spans(entity_spans: Column) -> Column:
        def to_term_span(match: Column) -> Column:
            term = F.lower(match["value"])
            replacement = F.try_element_at(
                F.try_element_at(replacements_col, _term_bucket(term)), term
            )
            return _build_span(match, len(protection.kinds), "term", replacement)

        word_spans = F.transform(
            find_match_spans(_mask_entities(entity_spans), TERM_PATTERN), to_term_span
        )
        term_spans = F.filter(word_spans, lambda span: span["replacement"].isNotNull())
        all_spans = F.sort_array(F.concat(entity_spans, term_spans))
        return F.when(F.isnull(replacements_col), entity_spans).otherwise(all_spans)

    spans = F.transform(
        evaluate_once(_find_entity_spans(protection.kinds), add_term_spans),
        lambda s: F.struct(
            *(s[f].alias(f) for f in ("kind", "start", "end", "replacement"))
        ),
    )
    sanitized = replace_spans(
        to_valid_text(), F.col("spans"), lambda span: span["replacement"]
    )
    is_clean = F.size("spans") == 0
    return (
        join_results(
            docs, revealing_terms.withColumnRenamed("replacements", replacements_col)
        )
        .withColumn("spans", spans)
        .withColumn(
            "sanitized_text", F.when(is_clean, F.col("text")).otherwise(sanitized)
        )
        .drop(replacements_col)
    )


def _find_revealing_terms(
    docs: DataFrame, protection: RedactionConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return a bucketed ``replacements`` map for each ``row_key`` that has revealing terms."""
    revealing_forms = scratch.store(_find_revealing_forms(docs, protection, scratch))
    unsafe_forms = revealing_forms.select(
        "row_key", F.col("form").alias("broader"), F.lit(1).alias("unsafe")
    )
    replacement = F.coalesce(
        F.when(F.isnull("unsafe"), F.col("broader")), F.lit(REDACTION_PLACEHOLDER)
    )
    return (
        revealing_forms.withColumn(
            "broader", _generalize_term(F.col("form"), protection)
        )
        .join(unsafe_forms.hint("merge"), ["row_key", "broader"], "left")
        .groupBy("row_key", _term_bucket(F.col("form")).alias("bucket"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("form", replacement))).alias(
                "terms"
            )
        )
        .groupBy("row_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias(
                "replacements"
            )
        )
    )


def _find_revealing_forms(
    docs: DataFrame, protection: RedactionConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``form`` (a term or its generalization) that reveals an entity in its row."""
    n_docs = docs.count()

    def meets_threshold(n_joint: Column, n_entity: Column) -> Column:
        information_content = F.log(n_docs / n_entity)
        pmi = information_content + F.log(n_joint / F.col("n_form"))
        return F.try_divide(pmi, information_content) >= protection.max_disclosure

    def can_meet_threshold(group: Column) -> Column:
        # Upper bound on disclosure: assume the rarer of the two always co-occurs with the other.
        return meets_threshold(
            F.least(F.col("n_form"), group["n_entity"]), group["n_entity"]
        )

    with_entities = _extract_entities_and_forms(docs, protection, least_entities=1)
    entity_docs = scratch.store(
        with_entities.withColumn("holder", F.monotonically_increasing_id())
    )
    form = F.explode("forms").alias("form")
    count = F.count("*").alias("n")
    form_counts = scratch.store(
        _extract_entities_and_forms(docs, protection)
        .select(form)
        .groupBy("form")
        .agg(count)
    )
    doc_forms = entity_docs.select("holder", "row_key", form)
    candidates = scratch.store(
        SkewJoiner(form_counts, ["form"])
        .join(
            doc_forms,
            form_counts.withColumnRenamed("n", "n_form"),
            ["form"],
            ["holder"],
        )
        .join(_group_entities(entity_docs, scratch).hint("merge"), "holder")
        .select(
            "holder",
            "row_key",
            "form",
            "n_form",
            F.inline(F.filter("groups", can_meet_threshold)),
        )
    )
    join_keys = ["group", "form"]
    cooccurrences = candidates.groupBy(*join_keys, "n_form", "n_entity").agg(count)
    pairs = scratch.store(
        cooccurrences.filter(meets_threshold(F.col("n"), F.col("n_entity"))).select(
            *join_keys, "n"
        )
    )
    revealing_forms = SkewJoiner(pairs, join_keys).join(
        candidates, pairs, join_keys, ["holder"]
    )
    return revealing_forms.select("row_key", "form").distinct()


def _extract_entities_and_forms(
    docs: DataFrame, protection: RedactionConfig, least_entities: int = 0
) -> DataFrame:
    """Return each document's distinct ``entities`` and the ``forms`` in the rest of its text."""

    def hash_entity(span: Column) -> Column:
        return F.xxhash64(span["kind"], F.translate(F.lower(span["value"]), " ()-", ""))

    def add_broader_terms(terms: Column) -> Column:
        return evaluate_once(
            F.array_compact(
                F.transform(terms, lambda term: _generalize_term(term, protection))
            ),
            lambda broader: F.when(
                F.size(broader) > 0, F.array_union(terms, broader)
            ).otherwise(terms),
        )

    def extract_features(entity_spans: Column) -> Column:
        entities = F.array_distinct(F.transform(entity_spans, hash_entity)).alias(
            "entities"
        )
        forms = evaluate_once(
            _terms(_mask_entities(entity_spans)), add_broader_terms
        ).alias("forms")
        return F.when(
            F.size(entity_spans) >= least_entities, F.array(F.struct(entities, forms))
        )

    features = F.inline(
        evaluate_once(_find_entity_spans(protection.kinds), extract_features)
    )
    return docs.select(row_key().alias("row_key"), "text").select("row_key", features)


def _group_entities(entity_docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the entity ``groups`` of each document (``holder``), with their document counts.

    Entities that appear in exactly the same documents are revealed by the same terms, so they are
    scored as one ``group``. The cost of a document such as an address directory then scales with
    its number of terms rather than with terms times addresses.
    """
    mentions = entity_docs.select("holder", F.explode("entities").alias("entity"))
    fingerprint = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("holder")))
    entities = scratch.store(
        mentions.groupBy("entity").agg(
            F.count("*").alias("n"), fingerprint.alias("group")
        )
    )
    return (
        SkewJoiner(entities, ["entity"])
        .join(mentions, entities, ["entity"], ["holder"])
        .groupBy("holder")
        .agg(
            F.collect_set(F.struct("group", F.col("n").alias("n_entity"))).alias(
                "groups"
            )
        )
    )


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(_TERM_BUCKETS))


def _find_entity_spans(entity_types: Sequence[EntityType]) -> Column:
    """Return the sorted spans of all entities in a document."""

    def find_type_spans(text: Column, rank: int, entity_type: EntityType) -> Column:
        candidate_text = F.when(reduce(or_, map(text.contains, entity_type.cues)), text)
        matches = find_match_spans(candidate_text, entity_type.pattern)
        valid_matches = F.filter(
            matches, lambda match: entity_type.is_valid(match["value"])
        )
        label = F.lit(f"[{entity_type.name.upper()}]")
        return F.transform(
            valid_matches,
            lambda match: _build_span(match, rank, entity_type.name, label),
        )

    def find_all_spans(text: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(find_type_spans(text, *ranked) for ranked in enumerate(entity_types))
            )
        )

    return evaluate_once(to_valid_text(), find_all_spans)


def _build_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    fields = (
        match["start"],
        F.lit(rank),
        match["end"],
        F.lit(kind),
        match["value"],
        replacement,
    )
    return F.struct(*fields).cast(_SPAN_TYPE)


def _mask_entities(entity_spans: Column) -> Column:
    return replace_spans(
        to_valid_text(),
        entity_spans,
        lambda s: F.repeat(F.lit(" "), s["end"] - s["start"]),
    )


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _generalize_term(term: Column, protection: RedactionConfig) -> Column:
    is_number = (F.ascii(term) <= ord("9")) & term.rlike(r"\A[0-9]{4,}\z")
    masked_number = F.when(
        is_number, F.rpad(F.left(term, F.lit(2)), F.length(term), "*")
    )
    if not protection.broader_terms:
        return masked_number
    broader_lookup = F.create_map(
        *map(F.lit, chain.from_iterable(protection.broader_terms.items()))
    )
    return F.coalesce(F.try_element_at(broader_lookup, term), masked_number)
