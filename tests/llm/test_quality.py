"""Tests for quality metrics, filtering policies and rule ablations."""

import re
from collections import Counter

import pytest

from requestlake.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    with_doc_ids,
    generate_text,
    collect_and_check_rows,
    read_table_rows,
)
from tests.support import collect_dicts, collect_sorted_tuples

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Synthetic low-quality texts, keyed by the rule that each one violates.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 60)} {generate_text(2, 20)}",
    "many_symbols": generate_text(3, 60).replace(" ", "## "),
    "duplicate_lines": "\n".join(
        [generate_text(4, 60), "next page", "next page", "next page"]
    ),
    "odd_word_length": " ".join(
        f"{word}pneumonoultramicro" for word in generate_text(5, 60).split()
    ),
    "shouting": generate_text(6, 60).upper(),
    "few_letters": " ".join(
        f"{word} {n}00" for n, word in enumerate(generate_text(7, 60).split())
    ),
    "bullet_list": "\n".join(f"• {generate_text(n, 9)}" for n in range(10, 18)),
    "trailing_ellipses": "\n".join(f"{generate_text(n, 9)}..." for n in range(20, 28)),
    "blocked_words": f"{generate_text(8, 60)} Spam!",
}


def compute_expected_metrics(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    rows = with_doc_ids(
        *LOW_QUALITY_TEXTS.values(),
        generate_text(9, 60),
        generate_text(9, 20),
        generate_text(9, 10).upper(),
        None,
    )
    return quality.build_ledger(documents(spark, rows), blocked_words=["spam"])


def test_metrics_match_reference_implementation(spark):
    rows = (
        with_doc_ids(
            *LOW_QUALITY_TEXTS.values(),
            "a " * 8,
            "a " * 9,
            "x\n \n \nx\r\nx\nx",
            "a b " * 5,
        )
        + EDGE_CASE_ROWS
    )
    for row in collect_and_check_rows(
        quality.build_ledger(documents(spark, rows)), rows
    ):
        assert tuple(row[name] for name in BASE_COLUMNS) == compute_expected_metrics(
            row["text"]
        )


def test_each_low_quality_text_violates_only_its_target_rule(ledger):
    rule_masks = {rule.name: 1 << rule.bit for rule in quality.QUALITY_RULES}
    violations = dict(
        collect_sorted_tuples(
            ledger.select("text", quality.STANDARD_POLICY.violations())
        )
    )
    assert {name: violations[text] for name, text in LOW_QUALITY_TEXTS.items()} == {
        name: rule_masks[name] for name in LOW_QUALITY_TEXTS
    }


def test_policies_apply_to_stored_ledger_without_text_column(spark, ledger, folder):
    ledger.drop("text").write.parquet(f"{folder}/ledger")
    stored_df = spark.read.parquet(f"{folder}/ledger")

    def get_kept_doc_ids(policy):
        verdicts = collect_sorted_tuples(
            quality.apply_policy(stored_df, policy), "doc_id", "kept"
        )
        return [doc_id for doc_id, is_kept in verdicts if is_kept]

    assert get_kept_doc_ids(quality.BASE_POLICY) == list(range(2, 12))
    assert get_kept_doc_ids(quality.STANDARD_POLICY) == [10, 11]
    assert get_kept_doc_ids(quality.STRICT_POLICY) == [10]


def test_ablation_matches_policy_with_rule_toggled(ledger):
    entries = collect_sorted_tuples(ledger, "failure_bits", "n_words")
    rule_masks = {rule.name: 1 << rule.bit for rule in quality.QUALITY_RULES}
    policy_masks = {
        p.version: p.mask
        for p in (quality.BASE_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY)
    }
    ablations = collect_dicts(quality.rule_ablations(ledger))
    assert len(ablations) == len(rule_masks) * len(policy_masks)
    for row in ablations:
        policy_mask, rule_mask = (
            policy_masks[row["policy_version"]],
            rule_masks[row["rule"]],
        )
        changed_word_counts = [
            n
            for failure_bits, n in entries
            if bool(failure_bits & policy_mask)
            != bool(failure_bits & (policy_mask ^ rule_mask))
        ]
        assert (row["n_changed"], row["words_changed"]) == (
            len(changed_word_counts),
            sum(changed_word_counts),
        )
        assert row["n_kept"] == sum(
            not failure_bits & policy_mask for failure_bits, _ in entries
        )
    assert set(
        collect_sorted_tuples(
            quality.rule_ablations(ledger.limit(0)), "n_kept", "n_changed"
        )
    ) == {(0, 0)}


def test_blocklist_supports_phrases_punctuation_and_blank_entries(spark):
    docs_df = documents(
        spark, with_doc_ids("win $$$ or BUY\nnow!", "buy nowhere", "plain words", None)
    )
    ledger = quality.build_ledger(docs_df, blocked_words=["$$$", "buy  now", ""])
    assert collect_sorted_tuples(ledger, "doc_id", "n_blocked_words") == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(
            documents(spark, []),
            [*quality.QUALITY_RULES, quality.QualityRule(0, "x", "true")],
        )


def test_quality_verdicts_query_matches_reference_metrics_and_labels(spark, small):
    texts = dict(read_table_rows(small, "documents", "doc_id", "text"))
    labels = dict(read_table_rows(small, "labels", "doc_id", "quality"))
    rows = collect_dicts(queries.quality_verdicts(spark, small))
    assert len(rows) == len(texts)
    for row in rows:
        n_words, *_, n_repeat_words = expected_metrics = compute_expected_metrics(
            texts[row["doc_id"]]
        )
        assert tuple(row[name] for name in BASE_COLUMNS) == expected_metrics
        assert row["base_failed"] == (
            n_words < 20 or 100 * n_repeat_words > 30 * n_words
        )
        assert not (row["kept"] and row["base_failed"])
    labelled_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labelled_rows
    ) > 0.95 * len(labelled_rows)
