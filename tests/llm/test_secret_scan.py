"""Tests for secret scanning. All credentials here are fake and grant no access."""

import base64
import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from requestlake.llm import queries
from requestlake.llm.secret_scan import find_secrets
from requestlake.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    with_doc_ids,
    collect_and_check_rows,
    sha256,
    read_table_rows,
)
from tests.support import collect_dicts, collect_sorted_tuples

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_expected_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def scan(spark):
    return lambda rows: find_secrets(documents(spark, rows), Vocabulary.load())


def test_known_secret_formats_match_reference_patterns(scan):
    rng = random.Random(9)
    fragments = [*"=:\"' 😀", "Token", "API_KEY=", "ſecret="]
    fragments += ["AKIA", "ABCDEFG", "deadbeef", "123456"]
    fuzzed_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    rows = (
        with_doc_ids("token=token=abcdefghijkl", "f" * 300_000, *fuzzed_texts)
        + EDGE_CASE_ROWS
    )
    for row in collect_and_check_rows(scan(rows), rows):
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["secrets"]
            if s["kind"] != "random"
        ]
        assert spans == find_expected_secrets(row["text"])
        assert row["secrets"] or row["redacted_text"] == row["text"]


def test_detects_random_strings_without_keyword(scan):
    keys = [
        base64.b64encode(random.Random(n).randbytes(24 + n % 20)).decode()
        for n in range(300)
    ]
    redacted = collect_sorted_tuples(
        scan(with_doc_ids(*(f"é use {key} here" for key in keys))), "redacted_text"
    )
    assert redacted.count(("é use [SECRET] here",)) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "letters", [ascii_lowercase, ascii_uppercase], ids=["lower", "upper"]
)
@pytest.mark.parametrize(
    "numbers", ["", "234567", digits], ids=["letters", "base32", "base36"]
)
def test_single_case_random_keys_are_not_mistaken_for_identifiers(
    scan, letters, numbers
):
    keys = [
        "".join(random.Random(n).choices(letters + numbers, k=20 + n % 21))
        for n in range(900)
    ]
    redacted = collect_sorted_tuples(
        scan(with_doc_ids(*(f"é use {key} here" for key in keys))), "redacted_text"
    )
    assert redacted.count(("é use [SECRET] here",)) >= 0.98 * len(keys)


def test_digests_and_identifiers_are_not_flagged(scan):
    benign_rows = with_doc_ids(
        "123e4567-e89b-12d3-a456-426614174000",
        sha256("a checksum").upper(),
        "sha384-" + base64.b64encode(random.Random(1).randbytes(48)).decode(),
        "AbstractSingletonProxyFactoryBean MAX_HTTP_RETRY_COUNT_V2 get_user_account_by_id",
        "/usr/local/lib/python3/site-packages 2025-01-15-release-notes",
        "Donaudampfschifffahrtsgesellschaft " + "-" * 60,
    )
    assert all(not row["secrets"] for row in collect_dicts(scan(benign_rows)))


def test_overlapping_secrets_are_redacted_once(scan):
    rows = with_doc_ids('😀 token = "0123456789abcdef0123" and AKIAMADEUPMADEUP00.')
    assert collect_sorted_tuples(scan(rows), "redacted_text") == [
        ('😀 [SECRET]" and [SECRET].',)
    ]


def test_secret_spans_query_matches_reference_patterns(spark, small):
    texts = dict(read_table_rows(small, "documents", "doc_id", "text"))
    rows = collect_dicts(queries.secret_spans(spark, small))
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = ",".join(
            ":".join(map(str, span))
            for span in find_expected_secrets(texts[row["doc_id"]])
        )
        assert (row["base_sha256"], row["spans"]) == (
            sha256(expected_spans),
            expected_spans,
        )
        assert row["n_hex"] == expected_spans.count("hex")
