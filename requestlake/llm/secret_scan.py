"""Detect secrets by matching known patterns and by flagging strings a tokenizer compresses poorly.

A BPE vocabulary has long tokens for words in prose and code, but none for random strings. Words
reach three or more characters per token, while generated keys stay near 1.5.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.llm.batches import add_computed_columns
from requestlake.llm.documents import to_valid_text
from requestlake.llm.spans import replace_spans
from requestlake.llm.vocabulary import Vocabulary

# Maps each secret kind to its regex and the minimum length of the captured group.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
RANDOM_KIND = "random"

# Strings that look random but are meant to be public: checksums, UUIDs and integrity attributes.
_KNOWN_DIGEST = re.compile(
    r"(?i)(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:md5|sha\d+)-.+"
)
# Components of identifiers, paths and dates: runs of letters, standalone numbers and separators.
_NAME_PART = re.compile(
    r"[A-Z]?[a-z]{3,}|(?<![A-Za-z0-9])(?:[A-Z]+|[0-9]+)(?![A-Za-z0-9])|[/_-]"
)
_MIN_NAME_SHARE = 0.75
# Tokenization takes superlinear time, so long strings are tokenized in chunks.
_CHARS_PER_CHUNK = 1024


class RandomnessThresholds(NamedTuple):
    """A string of at least ``min_chars`` is considered random below ``max_chars_per_token``."""

    min_chars: int = 20
    max_chars_per_token: float = 2.0


def find_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    test: RandomnessThresholds = RandomnessThresholds(),
) -> DataFrame:
    """Add ``secrets`` and ``redacted_text``, the text with each secret replaced by ``[SECRET]``.

    A secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and its
    ``chars_per_token``. Secrets are ordered by start and then kind. Pattern matches are always
    reported and may overlap; a random string is reported unless pattern matches fully cover it.
    Null or empty text has no secrets. Text without secrets is returned unchanged, even if null.
    """
    scanned = add_computed_columns(
        docs,
        lambda: partial(_scan_text, vocabulary.encoding(), test),
        "secrets array<struct<kind:string,start:int,end:int,chars_per_token:double>>",
        to_valid_text(),
    )
    redacted = replace_spans(
        to_valid_text(), F.col("secrets"), lambda _: F.lit("[SECRET]")
    )
    is_clean = F.size("secrets") == 0
    return scanned.withColumn(
        "redacted_text", F.when(is_clean, F.col("text")).otherwise(redacted)
    )


def _scan_text(
    encoding: tiktoken.Encoding, test: RandomnessThresholds, text: str
) -> tuple:
    def score_span(kind: str, start: int, end: int) -> tuple:
        return (
            kind,
            start,
            end,
            (end - start) / _count_tokens(encoding, text[start:end]),
        )

    pattern_secrets = [score_span(*span) for span in _match_secret_patterns(text)]
    covered = bytearray(len(text))
    for _, start, end, _ in pattern_secrets:
        covered[start:end] = b"\1" * (end - start)
    candidates = (
        score_span(RANDOM_KIND, *match.span())
        for match in re.finditer(
            rf"[A-Za-z0-9+/_-]{{{test.min_chars},}}(?:==?(?!\w))?", text
        )
        if covered.find(0, *match.span()) >= 0
        and not _is_name_or_digest(encoding, test, match[0])
    )
    random_secrets = [
        candidate
        for candidate in candidates
        if candidate[-1] < test.max_chars_per_token
    ]
    return (sorted(pattern_secrets + random_secrets, key=lambda secret: secret[1]),)


def _match_secret_patterns(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        matches = pattern.finditer(text)
        yield from (
            (kind, *match.span()) for match in matches if len(match[1]) >= min_length
        )


def _count_tokens(encoding: tiktoken.Encoding, string: str) -> int:
    offsets = range(0, len(string), _CHARS_PER_CHUNK)
    return sum(
        len(encoding.encode_ordinary(string[offset : offset + _CHARS_PER_CHUNK]))
        for offset in offsets
    )


def _is_name_or_digest(
    encoding: tiktoken.Encoding, test: RandomnessThresholds, string: str
) -> bool:
    def is_word(letters: str) -> bool:
        # Vocabularies contain most words in lowercase, and many only with a leading space.
        token_counts = (
            _count_tokens(encoding, prefix + letters.lower()) for prefix in (" ", "")
        )
        return any(
            len(letters) / n_tokens >= test.max_chars_per_token
            for n_tokens in token_counts
        )

    parts = _NAME_PART.findall(string)
    n_name_chars = sum(
        len(part) for part in parts if not part.isalpha() or is_word(part)
    )
    return n_name_chars >= _MIN_NAME_SHARE * len(string) or bool(
        _KNOWN_DIGEST.fullmatch(string)
    )
