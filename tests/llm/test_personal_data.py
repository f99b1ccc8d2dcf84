"""Tests for redacting PII and revealing terms. All addresses, numbers and people are fictional."""

import math
import random
import re
from collections import Counter

import pytest

from requestlake.llm import queries
from requestlake.llm.personal_data import (
    IDENTIFIER_TYPES,
    RedactionConfig,
    entity_type_from_phrases,
    sanitize,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    with_doc_ids,
    collect_and_check_rows,
    sha256,
    read_table_rows,
)
from tests.support import collect_dicts, collect_sorted_tuples


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    reversed_digits = extract_digits(match)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_identifiers(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_revealing_terms(texts):
    """Return the spans of revealing terms in each text by scoring every entity-term pair."""
    entities, words = [], []
    for text in texts:
        masked_text, spans = text or "", find_expected_identifiers(text)
        for _, start, end in spans:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        entities.append(
            {(kind, re.sub("[ ()-]", "", text[a:b].lower())) for kind, a, b in spans}
        )
        words.append(
            [(m[0].lower(), *m.span()) for m in re.finditer(r"[^\W_]+", masked_text)]
        )
    terms = [{word[0] for word in doc_words} for doc_words in words]
    doc_freq = Counter(item for items in entities + terms for item in items)
    cooccurrences = Counter(
        (e, t)
        for doc_entities, doc_terms in zip(entities, terms)
        for e in doc_entities
        for t in doc_terms
    )

    def compute_disclosure(entity, term):
        lift = (
            len(texts)
            * cooccurrences[entity, term]
            / (doc_freq[entity] * doc_freq[term])
        )
        return math.log(lift) / math.log(len(texts) / doc_freq[entity])

    return [
        {
            f"term:{a}:{b}"
            for term, a, b in doc_words
            if any(compute_disclosure(e, term) >= 0.9 for e in doc_entities)
        }
        for doc_entities, doc_words in zip(entities, words)
    ]


def sanitize_texts(spark, texts, **config_kwargs):
    filler_texts = [
        f"write to the clerk of the town about code 10{n:03}" for n in range(100, 160)
    ]
    result_df = sanitize(
        documents(spark, with_doc_ids(*texts, *filler_texts)),
        RedactionConfig(**config_kwargs),
    )
    return [
        text for _, text in collect_sorted_tuples(result_df, "doc_id", "sanitized_text")
    ][: len(texts)]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(3)
    fragments = [*"0145..--  +@()a_😀", "255", "256", "1.2.3", "@b.c"]
    fragments += ["4111 1111 1111 1111", "+1 555"]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    rows = with_doc_ids(
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.2.3.4",
        "9" * 400 + ".1.1.1",
        *random_texts,
    )
    rows += EDGE_CASE_ROWS
    for row in collect_and_check_rows(sanitize(documents(spark, rows)), rows):
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "term"
        ]
        assert spans == find_expected_identifiers(row["text"])
        assert row["spans"] or row["sanitized_text"] == row["text"]


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = "a" * 500_000 + " @", "1 " * 300_000, "x@y" + ".z" * 100_000
    rows = with_doc_ids(*long_runs, "é a@b.c " * 5000)
    term_count_expr = "size(filter(spans, s -> s.kind = 'term')) AS terms"
    result_df = sanitize(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)", term_count_expr
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 0),
        (3, 10_000, 5000),
    ]


def test_overlapping_identifiers_are_fully_masked(spark):
    texts = [
        "😀 1.2.3.4@mail.example, +1 (555) 010-0000.",
        "\ufeffhost 10.0.0.1\ufeff!",
    ]
    assert sanitize_texts(spark, texts) == [
        "😀 [EMAIL], [PHONE].",
        "\ufeff[REMOVED] [IP]\ufeff!",
    ]


def test_redacts_entity_specific_terms_and_keeps_common_terms(spark, as_if_large):
    texts = [
        "write to Zelda z@mail.example, ZELDA",
        "the clerk Zelda z@mail.example lonely",
    ]
    assert sanitize_texts(spark, texts) == [
        "write to [REMOVED] [EMAIL], [REMOVED]",
        "the clerk [REMOVED] [EMAIL] [REMOVED]",
    ]


def test_threshold_applies_to_fraction_of_information_disclosed(spark):
    texts = ["the harp z@mail.example", "to harp z@mail.example", "the harp", "to harp"]
    disclosure = math.log(64 * 2 / (2 * 4)) / math.log(64 / 2)
    assert (
        sanitize_texts(spark, texts, max_disclosure=disclosure + 0.01)[0]
        == "the harp [EMAIL]"
    )
    strict_result = sanitize_texts(spark, texts, max_disclosure=disclosure - 0.01)
    assert strict_result == [
        "the [REMOVED] [EMAIL]",
        "to [REMOVED] [EMAIL]",
        "the harp",
        "to harp",
    ]


def test_generalizes_terms_only_when_broader_term_is_safe(spark):
    texts = [
        "the Moon Fever Quayside 10999 lunarin",
        "to moon fever quayside 10999 lunarin",
    ]
    result = sanitize_texts(
        spark,
        texts,
        kinds=[
            *IDENTIFIER_TYPES,
            entity_type_from_phrases("diagnosis", ["moon fever"]),
        ],
        broader_terms={"quayside": "town", "lunarin": "antilunatic"},
    )
    assert result[0] == "the [DIAGNOSIS] town 10*** [REMOVED]"


def test_phrase_entities_match_with_punctuation_and_line_breaks(spark):
    entity_types = [
        entity_type_from_phrases(
            "listed", ["XQ+", "Zelda", "Zelda Quill Jr.", "@zq", "", " "]
        )
    ]
    texts = ["tested xq+ today", "Zelda\n  Quill Jr. came", "ask @zq", "Zeldas of a@zq"]
    expected = [
        "[REMOVED] [LISTED] [REMOVED]",
        "[LISTED] [REMOVED]",
        "[REMOVED] [LISTED]",
        texts[3],
    ]
    assert sanitize_texts(spark, texts, kinds=entity_types) == expected


@pytest.mark.parametrize("copies", [1, 3])
def test_redacts_revealing_term_found_in_single_text(spark, copies):
    texts = ["write to Zelda z@mail.example"] * copies
    assert sanitize_texts(spark, texts) == ["write to [REMOVED] [EMAIL]"] * copies


def test_redacts_revealing_term_at_any_distance_from_entity(spark):
    gaps = ["to ", "the ", "to the clerk " * 100, "of the town " * 100]
    texts = [f"Zelda {gap}z@mail.example" for gap in gaps]
    assert sanitize_texts(spark, texts) == [f"[REMOVED] {gap}[EMAIL]" for gap in gaps]


def test_duplicate_rows_and_identifier_substrings_do_not_lower_disclosure(spark):
    rows = [(0, "Zelda z@mail.example")] * 3 + [
        (1, "zelda@mail.example"),
        (2, "the town"),
    ]
    result_df = sanitize(documents(spark, rows)).filter("doc_id = 0")
    assert (
        collect_sorted_tuples(result_df, "sanitized_text")
        == [("[REMOVED] [EMAIL]",)] * 3
    )


def test_redacts_every_name_in_contact_list(spark):
    contact_list = "".join(f"name{n} a{n}@mail.example " for n in range(5000))
    assert sanitize_texts(spark, [contact_list]) == ["[REMOVED] [EMAIL] " * 5000]


def test_personal_data_query_matches_reference(spark, small):
    texts = dict(read_table_rows(small, "documents", "doc_id", "text"))
    result_df = queries.personal_data_spans(spark, small)
    assert_no_python_udfs(result_df)
    rows = collect_dicts(result_df)
    assert len(rows) == len(texts)
    expected_terms = dict(zip(texts, brute_force_revealing_terms(texts.values())))
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in find_expected_identifiers(texts[row["doc_id"]])
        ]
        assert row["base_sha256"] == sha256(",".join(expected_spans))
        assert row["n_card"] == sum(span.startswith("card") for span in expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert expected_spans or not row["spans"]
        assert (
            set(re.findall("term:[0-9:]+", row["spans"]))
            == expected_terms[row["doc_id"]]
        )
