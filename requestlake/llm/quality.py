"""Text quality filtering: scan texts once into a ledger of rule results, then apply bitmask policies.

The rules follow the published Gopher and C4 filters, limited to those that apply to any language
with space-delimited words.
"""

import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.functions.numbers import total
from requestlake.llm.batches import add_computed_columns
from requestlake.llm.documents import to_utf8_bytes, build_phrase_pattern, to_valid_text
from requestlake.llm.hashing import word_window_hashes

REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = (b"...", "…".encode())

_NON_ALPHA_WORD_PATTERN = re.compile(rb" [^ A-Za-z\x80-\xff]++(?![^ ])")


class TextMetrics(NamedTuple):
    """Per-document counts. Words are split on ASCII whitespace, and lines on line feeds."""

    n_words: int
    # Total length of all words, in code points.
    word_chars: int
    n_symbols: int
    # Non-blank lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by an n-gram that occurs more than once, including its first occurrence.
    n_repeat_words: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_upper_words: int
    n_letterless_words: int
    n_blocked_words: int


class QualityRule(NamedTuple):
    """A SQL predicate on ``TextMetrics``. Never reassign a bit: stored ledgers depend on it."""

    bit: int
    name: str
    fails_when: str


QUALITY_RULES = (
    QualityRule(0, "few_words", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3, "duplicate_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines"
    ),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule(5, "shouting", "100 * n_upper_words > 50 * n_words"),
    QualityRule(6, "few_letters", "100 * n_letterless_words > 30 * n_words"),
    QualityRule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(8, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(9, "blocked_words", "n_blocked_words > 0"),
    QualityRule(10, "short", "n_words < 50"),
    QualityRule(11, "very_long", "n_words > 100000"),
)


class Policy(NamedTuple):
    """A versioned bitmask of the rules that reject a document."""

    version: str
    mask: int

    def enforcing(
        self,
        version: str,
        *rule_names: str,
        rules: Sequence[QualityRule] = QUALITY_RULES,
    ) -> "Policy":
        """Return a new policy that also enforces the named rules."""
        rule_masks = {rule.name: 1 << rule.bit for rule in rules}
        return Policy(
            version,
            reduce(int.__or__, (rule_masks[name] for name in rule_names), self.mask),
        )

    def violations(self) -> Column:
        """Return a ledger row's failure bits, masked to the rules this policy enforces."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a ledger row passes this policy."""
        return self.violations() == 0


KEEP_ALL_POLICY = Policy("keep-all", 0)
BASE_POLICY = KEEP_ALL_POLICY.enforcing("base-1", "few_words", "repeated_passages")
STANDARD_POLICY = BASE_POLICY.enforcing(
    "standard-1",
    "many_symbols",
    "duplicate_lines",
    "odd_word_length",
    "shouting",
    "few_letters",
    "bullet_list",
    "trailing_ellipses",
    "blocked_words",
)
STRICT_POLICY = STANDARD_POLICY.enforcing("strict-1", "short", "very_long")


def build_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    blocked_words: Sequence[str] = (),
) -> DataFrame:
    """Add the ``TextMetrics`` columns and ``failure_bits``, which has one bit set per failed rule.

    The result can be stored without the text, since policies and ablations never read it. Null or
    empty text has all-zero metrics, so it fails only the minimum word count rules.
    ``blocked_words`` are words or phrases, matched case-insensitively as whole words.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    blocked_pattern = re.compile(build_phrase_pattern(blocked_words), re.IGNORECASE)
    compute_metrics = partial(
        _compute_text_metrics, blocked_pattern if blocked_words else None
    )
    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    metrics_df = add_computed_columns(
        docs, lambda: compute_metrics, schema, to_utf8_bytes(to_valid_text())
    )
    failure_bits = (
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.withColumn(
        "failure_bits", sum(failure_bits, F.lit(0).cast("long"))
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def rule_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Report the effect of toggling each rule individually under each policy.

    ``n_failed`` documents fail the rule. ``n_changed`` of them, totaling ``words_changed`` words,
    fail no other rule that the policy enforces: they would be kept if an ``enforced`` rule were
    disabled, or dropped if an unenforced rule were enabled. An empty ledger yields zero counts.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def build_ablation(policy: Policy, rule: QualityRule) -> Column:
        rule_mask = 1 << rule.bit
        fails_rule = F.col("failure_bits").bitwiseAND(rule_mask) != 0
        is_only_failure = (
            F.col("failure_bits").bitwiseAND(policy.mask | rule_mask) == rule_mask
        )
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(bool(policy.mask & rule_mask)).alias("enforced"),
            total(F.when(policy.keeps(), F.col("documents"))).alias("n_kept"),
            total(F.when(fails_rule, F.col("documents"))).alias("n_failed"),
            total(F.when(is_only_failure, F.col("documents"))).alias("n_changed"),
            total(F.when(is_only_failure, F.col("words"))).alias("words_changed"),
        )

    ablations = F.array(
        *(build_ablation(policy, rule) for policy in policies for rule in rules)
    )
    return failure_counts.agg(ablations.alias("table")).select(F.inline("table"))


def _compute_text_metrics(blocked: re.Pattern | None, data: bytes) -> TextMetrics:
    words = data.split()
    normalized = b" ".join([b"", *words])
    text = normalized.decode()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - len(words),
        n_symbols=len(data) - len(data.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_upper_words=sum(map(bytes.isupper, words)),
        n_letterless_words=len(_NON_ALPHA_WORD_PATTERN.findall(normalized)),
        n_blocked_words=len(blocked.findall(text)) if blocked else 0,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    window_hashes = word_window_hashes(words, REPEAT_WINDOW_WORDS)
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(window_hashes, duplicate_hashes))
    return REPEAT_WINDOW_WORDS + int(
        np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum()
    )
