"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import random
import sys

import pytest
from sentencepiece import SentencePieceProcessor

from requestlake.frames import create_local_df
from requestlake.llm import bpe, queries
from requestlake.llm.vocabulary import (
    MULTILINGUAL_VOCAB_FILE,
    Vocabulary,
    build_tiktoken_encoding,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    with_doc_ids,
    collect_and_check_rows,
    sha256,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_sorted_tuples

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoder(vocabulary):
    return build_tiktoken_encoding(
        PRETOKENIZER_PATTERN, vocabulary.ranks()
    ).encode_ordinary


@pytest.mark.parametrize("name", [MULTILINGUAL_VOCAB_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.load(name)
    rng = random.Random(4)
    characters = [
        chr(c) for c in range(0, sys.maxunicode, 7) if not 0xD800 <= c < 0xE000
    ]
    fragments = [
        *" \n\t\r\x1c\x85\u00a0'sa1!é▁",
        "'ll",
        "<unk>",
        "<|endoftext|>",
        "   ",
        "中文",
    ]
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks()]
    rows = EDGE_CASE_ROWS + with_doc_ids(
        "'s".join(characters[:40_000]),
        "\n".join(tokens),
        "a" * 20_001 + " " * 3000 + "ab" * 5000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
    )
    reference_encode = make_tiktoken_encoder(vocabulary)
    encoded_df = bpe.encode(documents(spark, rows), vocabulary)
    for row in collect_and_check_rows(bpe.decode(encoded_df, vocabulary), rows):
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_sentencepiece_scores_are_negative_ranks():
    vocabulary = Vocabulary.load()
    model = SentencePieceProcessor(
        model_proto=bpe.build_sentencepiece_model(vocabulary)
    )
    assert model.unk_id() == len(vocabulary.ranks()) == len(model) - 1
    assert model.get_score([0, 300, 50_000]) == [0, -300, -50_000]


def test_token_unreachable_by_merges_only_matches_whole_pretoken(spark):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    vocabulary = Vocabulary(b"\n".join(lines))
    ((ids,),) = collect_sorted_tuples(
        bpe.encode(documents(spark, with_doc_ids("abc abc")), vocabulary), "token_ids"
    )
    assert ids == make_tiktoken_encoder(vocabulary)("abc abc") == [256, 32, 97, 98, 99]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.build_sentencepiece_model(Vocabulary(b"YQ== 0\n"))


def test_invalid_token_ids_decode_to_null(spark):
    rows = enumerate([None, [], [0], [0, None], [-1], [50_256]])
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "n int, token_ids array<int>"), Vocabulary.load()
    )
    actual = [data for _, data in collect_sorted_tuples(decoded_df, "n", "decoded")]
    assert actual == [b"", b"", b"!", None, None, None]


def test_round_trip_query_matches_tiktoken_without_shuffle(spark, small):
    reference_encode = make_tiktoken_encoder(Vocabulary.load())
    expected = []
    for doc_id, text in read_table_rows(small, "documents", "doc_id", "text"):
        ids = reference_encode(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    result_df = queries.token_round_trip(spark, small)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted_tuples(result_df) == sorted(expected)
