"""Compare winnowing-based decontamination with a brute-force lookup of every window."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.llm.decontamination import find_contamination, winnow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    with_doc_ids,
    generate_text,
    collect_and_check_rows,
)
from tests.support import LARGE_SCALE_SETTINGS, configured, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items):
    ids_by_window = defaultdict(set)
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item)) for item_id, item in items
    ):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ids_by_window[item_words[start : start + 10]].add(item_id)
    for width in {len(window) for window in ids_by_window}:
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ids_by_window:
                hit_positions.update(range(start, start + width))
                matched_ids |= ids_by_window[words[start : start + width]]
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, settings):
    rng = random.Random(7)
    item_words = generate_text("item", 40).split()
    short_items = "Lone", "two words", "x y z x y z x"
    items = [
        *with_doc_ids(
            " ".join(item_words), *short_items, "q " * 12, "École K", "?!", None
        ),
        *((20 + n, " ".join(rng.choices("ab", k=12))) for n in range(6)),
        (0, "an id that is used twice"),
        (30, " ".join(item_words[5:20])),
        (None, "an item without any id"),
        (31, " ".join(generate_text("very long", 40_000).split()[-10:])),
    ]
    excerpts = [" ".join(item_words[n : n + 9 + n % 3]) for n in range(30)]
    rows = EDGE_CASE_ROWS + with_doc_ids(
        *(
            f"{generate_text(n, n % 4)} {excerpt} {generate_text(-n, n % 3)}"
            for n, excerpt in enumerate(excerpts)
        ),
        *(" ".join(rng.choices("ab", k=80)) for _ in range(30)),
        "LONE",
        "alone, Two_words; x y z x y z x y z x",
        "q " * 9,
        "q " * 500,
        "École k, école k, École \u212a",
        "An item without any id, an id that is used twice",
    )
    with configured(spark, settings):
        result_df = find_contamination(
            documents(spark, rows), create_local_df(spark, items, ITEMS_SCHEMA)
        )
        assert_no_python_udfs(result_df)
        for row in collect_and_check_rows(result_df, rows):
            actual = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
            assert actual == brute_force_contamination(row["text"], items)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, with_doc_ids("a b")), create_local_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]


def test_winnowing_selects_few_ngrams_and_covers_every_window(spark):
    positions_col = winnow(F.split("text", " "), width=10, gram_words=5)
    ((positions,),) = collect_sorted_tuples(
        documents(spark, with_doc_ids(generate_text(1, 5000))).select(
            positions_col.alias("places")
        )
    )
    assert len(positions) < 5000 / 3
    assert all(
        0 < current - previous <= 6
        for previous, current in zip([-1, *positions], [*positions, 4996])
    )
