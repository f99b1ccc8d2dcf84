"""Tests comparing repeated-passage removal and the run-length index with brute-force results."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from requestlake.llm import queries
from requestlake.llm.repeats import remove_repeats
from requestlake.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    with_doc_ids,
    generate_text,
    collect_and_check_rows,
    sha256,
    read_table_rows,
)
from tests.support import collect_sorted_tuples

small_texts = st.lists(
    st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=5
)


def brute_force_remove_repeats(rows, min_bytes):
    """Map each text to its removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    results = {}
    for (_, text), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results[text] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    expected = brute_force_remove_repeats(rows, min_bytes)
    for row in collect_and_check_rows(
        remove_repeats(documents(spark, rows), min_bytes, **options), rows
    ):
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[row["text"]], row["doc_id"]


@settings(deadline=None)
@given(small_texts)
def test_index_stores_run_length_encoded_bwt(texts):
    concatenated = [
        symbol
        for text_idx, text in enumerate(texts)
        for symbol in (*text, 256 + text_idx)
    ]
    suffix_array = np.array(
        sorted(range(len(concatenated)), key=lambda start: concatenated[start:])
    )
    index = RunLengthIndex.build(texts)
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        concatenated[i - 1] for i in suffix_array
    ]
    assert (
        index.bottom_suffixes.tolist()
        == suffix_array[index.lengths.cumsum() - 1].tolist()
    )
    assert np.diff(index.symbols).all()


@settings(deadline=None)
@given(small_texts)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    match_lengths = np.maximum(*RunLengthIndex.build(texts).matching_statistics())
    for position, suffix in enumerate(suffixes):
        others = [b"", *suffixes[:position], *suffixes[position + 1 :]]
        assert match_lengths[position] == max(
            len(os.path.commonprefix([suffix, other])) for other in others
        )


def test_duplicate_texts_barely_increase_index_size():
    text = generate_text(1, 300).encode()
    single_copy_runs, many_copies_runs = (
        len(RunLengthIndex.build([text] * n).symbols) for n in (1, 50)
    )
    assert many_copies_runs <= single_copy_runs + 50


def test_handles_length_threshold_overlaps_and_edge_cases(spark):
    at_threshold, below_threshold = (
        generate_text("exact", 200).encode()[:400],
        generate_text("short", 200).encode()[:399],
    )
    at_threshold, below_threshold = (
        re.sub(rb"[^ -~]", b"x", data).decode()
        for data in (at_threshold, below_threshold)
    )
    text_to_split = generate_text("halves", 90)
    rows = with_doc_ids(
        f"1{at_threshold}1",
        f"2{at_threshold}2",
        f"3{below_threshold}3",
        f"4{below_threshold}4",
        "a" * 400,
        "b" * 401,
        "cd" * 100_000,
        f"{generate_text('twice', 80)} | {generate_text('twice', 80)}",
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
        f"{generate_text('very long', 40_000)[65_000:66_000]} and something else",
    )
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, 400)


def test_salting_skewed_passages_finds_all_repeats(spark, as_if_large):
    passage = generate_text("passage", 60)
    base_text = generate_text("base", 150)
    texts_with_passage = [
        f"{generate_text(n % 50, 25)} {passage} {generate_text(-n, 25)}"
        for n in range(80)
    ]
    rows = with_doc_ids(
        *texts_with_passage,
        *[base_text] * 20,
        *(mutate_text(base_text, n, 2) for n in range(60)),
    )
    assert_matches_brute_force(spark, rows, 400, copies_per_shard=4)


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_random_two_letter_strings_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ("".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(80))
    rows = with_doc_ids(*texts, "c")
    assert_matches_brute_force(spark, rows, min_bytes, copies_per_shard=8)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result_df = remove_repeats(
        documents(spark, with_doc_ids("abcdé", "abcdè")), min_bytes=5
    )
    assert collect_sorted_tuples(result_df, "kept_bytes", "kept_text") == [
        (b"\xa8", "\ufffd"),
        (b"\xa9", "\ufffd"),
    ]


def test_repeated_passages_query_matches_brute_force(spark, tiny):
    rows = read_table_rows(tiny, "documents", "doc_id", "text")
    results = brute_force_remove_repeats(rows, 400)
    expected = []
    for doc_id, text in rows:
        (spans, kept_bytes), size = results[text], len(text.encode())
        expected.append(
            (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        )
    assert collect_sorted_tuples(queries.repeated_passages(spark, tiny)) == sorted(
        expected
    )
