"""Byte-level BPE vocabularies in tiktoken's rank file format."""

import base64
import os
from pathlib import Path
from typing import NamedTuple, Self

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex for these vocabularies, with placeholders for the three character classes.
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
CHARACTER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}


class Vocabulary(NamedTuple):
    """The contents of a rank file. Serialized with each task, so executors don't need the file."""

    content: bytes

    @classmethod
    def load(
        cls, filename: str = MULTILINGUAL_VOCAB_FILE, directory: str | None = None
    ) -> Self:
        """Load a rank file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_bytes()
        )

    def ranks(self) -> dict[bytes, int]:
        """Map each token's bytes to its rank, which is also its token ID."""
        lines = (line.split(b" ") for line in self.content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding with no special tokens."""
        return build_tiktoken_encoding(
            SPLIT_PATTERN.format(**CHARACTER_CLASSES), self.ranks()
        )


def build_tiktoken_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tiktoken encoding that pre-tokenizes with ``pattern``."""
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
