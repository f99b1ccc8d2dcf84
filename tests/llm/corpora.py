"""Synthetic corpus helpers and edge-case rows that every operator must handle."""

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq

from requestlake.frames import create_local_df
from tests.support import collect_dicts, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_text(seed, num_words):
    """Generate random text. Texts from different seeds share words but not long passages."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "su", "ta", "vo", "ne", "zü", "pi", "do", "ga"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "\ufeff😀 a\x00b \u00a0\u2003\x1c İK ſ"),
    (None, generate_text("no id", 90)),
    (None, None),
    (9005, generate_text("repeated row", 90)),
    (9005, generate_text("repeated row", 90)),
    (9006, generate_text("one text of an id", 90)),
    (9006, generate_text("another text of it", 90)),
    (9007, generate_text("very long", 40_000)),
]


def with_doc_ids(*texts):
    return list(enumerate(texts))


def documents(spark, rows):
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def collect_and_check_rows(df, input_rows):
    """Collect ``df`` and assert that it has exactly one row per input row."""
    rows = collect_dicts(df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    return rows


def assert_no_python_udfs(df):
    assert not any(
        node in get_physical_plan(df) for node in ("Python", "Arrow", "Pandas")
    )
