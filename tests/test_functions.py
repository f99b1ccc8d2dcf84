"""Tests for column expressions against hand-computed values and plain Python equivalents."""

import json
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.functions.json_arrays import parse_object_array, quote_numbers
from requestlake.functions.numbers import parse_decimal, rounded_ratio
from requestlake.functions.text import normalize_text, term_counts
from requestlake.functions.times import (
    hours_between,
    timestamp_ntz_literal,
    month_label,
    parse_timestamp,
)

few_examples = settings(max_examples=12, deadline=None, database=None)
text_strategy = st.text(" \t\n  　\x1f\x85abAB_-/1éßİΣш噪𝐀", max_size=30)


def apply(spark, column_func, values):
    df = create_local_df(spark, enumerate(values), "place int, value string")
    results = dict(df.select("place", column_func("value")).collect())
    return [results[index] for index in range(len(values))]


@few_examples
@given(st.lists(st.none() | text_strategy, min_size=20))
def test_normalize_text_matches_python_and_is_idempotent(spark, values):
    expected = [" ".join((value or "").split()).upper() for value in values]
    assert apply(spark, normalize_text, values + expected) == expected + expected


@few_examples
@given(st.lists(text_strategy, min_size=20))
def test_term_counts_matches_python(spark, values):
    for value, actual in zip(values, apply(spark, term_counts, values), strict=True):
        tokens = re.findall(r"\w\w+", value.lower())
        expected = Counter(tokens + [" ".join(bigram) for bigram in pairwise(tokens)])
        assert [tuple(entry) for entry in actual] == sorted(expected.items())


def test_bigrams_span_dropped_tokens(spark):
    (actual,) = apply(spark, term_counts, ["NOISE N/A LOUD"])
    assert dict(actual) == {"noise": 1, "loud": 1, "noise loud": 1}


def test_term_counts_does_not_truncate_long_text(spark):
    (actual,) = apply(spark, term_counts, ["drip " * 200_000 + "end"])
    assert dict(actual) == {
        "drip": 200_000,
        "drip drip": 199_999,
        "drip end": 1,
        "end": 1,
    }


def test_parse_timestamp_accepts_only_valid_portal_timestamps(spark):
    cases = {
        "2024-02-29T23:59:59.999": datetime(2024, 2, 29, 23, 59, 59, 999_000),
        "2025-03-09T02:30:00.000": datetime(2025, 3, 9, 2, 30),
        "2025-02-29T00:00:00.000": None,
        "2025-01-01T24:00:00.000": None,
        "0000-01-01T00:00:00.000": None,
        "2025-01-01T00:00:00": None,
        "2025-01-01T00:00:00.000\n": None,
        "2025-01-01T00:00:00.000+02:00": None,
        "2025": None,
        "": None,
    }
    assert apply(spark, parse_timestamp, list(cases)) == list(cases.values())


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    valid = {"40.7": 40.7, "-.5": -0.5, "+3.": 3.0, " 4e1 ": 40.0}
    invalid = ["NaN", "Infinity", "1e999", "40.7d", "0x1p3", "40,7", "", ".", None]
    assert apply(spark, parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 9,
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst = timestamp_ntz_literal(datetime(2025, 3, 9, 1))
    in_dst_gap = timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30))
    (row,) = (
        spark.range(1)
        .select(hours_between(before_dst, in_dst_gap), month_label(in_dst_gap))
        .collect()
    )
    assert tuple(row) == (1.5, "2025-03")


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**13)), min_size=10
    )
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, pairs):
    df = create_local_df(
        spark, [*pairs, (201, 200), (-201, 200), (-1, 1000)], "a long, b long"
    )
    for a, b, actual in df.select("*", rounded_ratio("a", "b", 2)).collect():
        expected = (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert repr(actual) == repr(float(expected) + 0.0)


def read_objects(column):
    return parse_object_array(quote_numbers(column), "map<string,string>")


@few_examples
@given(
    st.lists(
        st.lists(
            st.dictionaries(st.text('a":\\ 1'), st.text('a":\\ 1-\né') | st.none())
        )
    )
)
def test_quote_numbers_leaves_number_like_strings_unchanged(spark, arrays):
    bodies = [json.dumps([*array, {"n": 7}]) for array in arrays]
    assert apply(spark, read_objects, bodies) == [
        [*array, {"n": "7"}] for array in arrays
    ]


def test_quote_numbers_preserves_number_formatting(spark):
    (objects,) = apply(
        spark, read_objects, ['[{"a": 40.70, "b":1E+5}, {"a" :\n-0, "b": 1e999}]']
    )
    assert objects == [{"a": "40.70", "b": "1E+5"}, {"a": "-0", "b": "1e999"}]


@pytest.mark.parametrize("element_type", ["map<string,string>", "struct<a:string>"])
def test_parse_object_array_returns_null_for_malformed_input(spark, element_type):
    # Synthetic response bodies, deliberately malformed.
    valid_body = '[{"a": "x", "b": {"c": [1, 2]}}, {"a": 12}]'
    bodies = [valid_body[:end] for end in range(len(valid_body))]
    bodies += [
        "{}",
        "[{}]]",
        "[{}],[]",
        "[{},]",
        "[{}, 1]",
        "[null]",
        "[{'a': 1}]",
        '[{"a": 01}]',
    ]
    bodies += [
        '[{"a": NaN}]',
        '[{"a": 1.}]',
        "[{1: 2}]",
        f"{valid_body} x",
        f"{valid_body}{valid_body}",
    ]
    bodies += ['[{"a": "1"}],null] junk', '[{"a": "1"}],[{"a": "end"}]] junk']

    def parse_body(body):
        return parse_object_array(quote_numbers(body), element_type, "a")

    *malformed_results, valid_result = apply(spark, parse_body, [*bodies, valid_body])
    assert malformed_results == [None] * len(bodies) and len(valid_result) == 2


def test_large_body_does_not_cause_regex_stack_overflow(spark):
    body = json.dumps([{"a": 'q"\\' * 50_000}, *[{"a": "x"}] * 100_000, {"a": 1.5}])
    assert apply(spark, lambda column: F.array_size(read_objects(column)), [body]) == [
        100_002
    ]
