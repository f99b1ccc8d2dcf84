"""Byte-level BPE using a SentencePiece model built directly from a rank file.

SentencePiece merges the adjacent pair with the highest score, while byte-level BPE merges the pair
with the lowest rank. With one character per byte, each piece scored by its negative rank and no
normalization, the two algorithms are equivalent. No training or shuffle is required.
"""

import functools
import io
import re
import struct
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from requestlake.llm.batches import add_computed_columns
from requestlake.llm.documents import to_valid_text
from requestlake.llm.vocabulary import (
    CHARACTER_CLASSES,
    SPLIT_PATTERN,
    Vocabulary,
    build_tiktoken_encoding,
)

# Byte b maps to the character U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from SentencePiece's public protobuf model schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_TYPE_UNKNOWN, _TYPE_BPE = 2, 2

_PRE_TOKEN_CACHE_SIZE = 1 << 17
_BMP_SIZE = 0x10000
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's ``encode_ordinary``. Null or empty text has no tokens."""
    codec_factory = _make_codec_factory(vocabulary)

    def make_encoder() -> Callable:
        encode_text = codec_factory().encode
        return lambda text: (encode_text(text),)

    return add_computed_columns(
        docs, make_encoder, "token_ids array<int>", to_valid_text()
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``.

    A null array decodes to empty bytes. An array with a null or unknown id decodes to null.
    """
    codec_factory = _make_codec_factory(vocabulary)

    def make_decoder() -> Callable:
        decode_ids = codec_factory().decode
        return lambda ids: (decode_ids(ids or []),)

    return add_computed_columns(
        encoded_df, make_decoder, "decoded binary", F.col("token_ids")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF, avoiding a second transfer to the Python worker."""
    codec_factory = _make_codec_factory(vocabulary)
    schema = "token_ids array<int>, decoded binary"
    return add_computed_columns(
        docs, lambda: codec_factory().round_trip, schema, to_valid_text()
    )


def build_sentencepiece_model(vocabulary: Vocabulary) -> bytes:
    """Serialize a model whose piece ids equal the token ranks. The required ``<unk>`` piece is last."""
    ranks = vocabulary.ranks()
    tokens = sorted(ranks, key=ranks.get)
    if (
        sorted(ranks.values()) != list(range(len(ranks)))
        or sum(len(t) == 1 for t in tokens) < 256
    ):
        raise ValueError(
            "A vocabulary needs all 256 bytes, and ranks from 0 without gaps."
        )
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer)
    )


class _Codec:
    """Per-task encoder and decoder, with an LRU cache of token ids keyed by pre-token."""

    def __init__(self, model: bytes, bmp_pattern: str, full_pattern: str):
        self._model = SentencePieceProcessor(model_proto=model)
        self._basic_split = re.compile(bmp_pattern)
        self._full_split = re.compile(full_pattern)
        self._packed_ids = functools.lru_cache(_PRE_TOKEN_CACHE_SIZE)(
            self._encode_pre_token
        )
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        tokens = [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        split_regex = (
            self._full_split if _NON_BMP_PATTERN.search(text) else self._basic_split
        )
        buffer = io.BytesIO()
        buffer.writelines(
            map(self._packed_ids, map(re.Match.group, split_regex.finditer(text)))
        )
        return np.frombuffer(buffer.getvalue(), np.int32)

    def decode(self, ids: Sequence[int]) -> bytes | None:
        try:
            tokens = self._tokens.take(pa.array(ids, pa.int64()))
        except pa.ArrowIndexError:
            return None
        data_buffer = tokens.buffers()[2][: tokens.total_values_length]
        return None if tokens.null_count else data_buffer.to_pybytes()

    def round_trip(self, text: str) -> tuple:
        ids = self.encode(text)
        return ids, self.decode(ids)

    def _encode_pre_token(self, pre_token: str) -> bytes:
        # As in tiktoken, a pre-token in the vocabulary stays one token even if no merges produce it.
        chars = _bytes_to_chars(pre_token.encode())
        piece_id = self._model.piece_to_id(chars)
        ids = self._model.encode(chars) if piece_id == len(self._tokens) else [piece_id]
        return np.array(ids, np.int32).tobytes()


def _make_codec_factory(vocabulary: Vocabulary) -> Callable[[], _Codec]:
    patterns = _build_split_pattern(_BMP_SIZE), _build_split_pattern(sys.maxunicode + 1)
    return functools.partial(_Codec, build_sentencepiece_model(vocabulary), *patterns)


@functools.cache
def _build_split_pattern(code_points: int) -> str:
    """Build the split regex, expanding tiktoken's character classes to ranges below ``code_points``.

    Regex libraries use different Unicode versions and disagree on recently added letters. Classes
    limited to the Basic Multilingual Plane match several times faster, so most texts use those.
    """
    all_chars = (
        np.arange(code_points, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_to_ranges(char_class: str) -> str:
        matched_bytes = bytes(
            build_tiktoken_encoding(f"{char_class}+", byte_ranks).encode_ordinary(
                all_chars
            )
        )
        matched_code_points = np.frombuffer(
            matched_bytes.decode().encode("utf-32-le"), "<u4"
        )
        runs = np.split(
            matched_code_points, np.flatnonzero(np.diff(matched_code_points) > 1) + 1
        )
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    return SPLIT_PATTERN.format(
        **{
            key: expand_to_ranges(char_class)
            for key, char_class in CHARACTER_CLASSES.items()
        }
    )


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
