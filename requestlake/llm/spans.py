"""Column expressions for spans: structs with a ``start`` and an exclusive ``end`` in code points.

The text is never rescanned per span, which avoids quadratic cost on long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName, evaluate_once

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def lagged_value(i: Column) -> Column:
            offset = F.call_function("shiftleft", F.lit(1), exponent)
            return F.ifnull(F.get(acc, i - offset), F.lit(0))

        return F.transform(acc, lambda value, i: combine(value, lagged_value(i)))

    def exponents(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return evaluate_once(
        values, lambda array: F.aggregate(exponents(array), array, scan_step)
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` of the leftmost non-overlapping matches (must be non-empty)."""

    def to_span(value: Column, end: Column) -> Column:
        return span(end - F.length(value), end).withField("value", value)

    def locate_matches(values: Column) -> Column:
        steps = F.zip_with(
            F.split(text, pattern), values, lambda a, b: F.length(a) + F.length(b)
        )
        ends = prefix_scan(F.slice(steps, 1, F.size(values)), lambda a, b: a + b)
        return F.zip_with(values, ends, to_span)

    empty_spans = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(F.size(values) > 0, locate_matches(values)).otherwise(
            empty_spans
        ),
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text. Fixed-width UTF-32 allows random access by code point."""

    def extract(utf32: Column, s: Column) -> Column:
        length = F.greatest(s["end"] - s["start"], F.lit(0))
        span_bytes = F.substring(utf32, s["start"] * 4 + 1, length * 4)
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract(utf32, s)),
    )


def replace_spans(
    text: Column, spans: Column, replacer: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacer(span)``. Spans must be sorted by start and may overlap.

    A span that overlaps earlier spans is trimmed, or skipped if they cover it completely.
    """

    def rebuild_text(sorted_spans: Column, max_ends: Column) -> Column:
        def prev_end(i: Column) -> Column:
            return F.ifnull(F.get(max_ends, i - 1), F.lit(0))

        def get_replacement(s: Column, i: Column) -> Column:
            trimmed = s.withField("start", F.greatest(s["start"], prev_end(i)))
            return F.when(s["end"] > prev_end(i), replacer(trimmed))

        gaps = F.transform(sorted_spans, lambda s, i: span(prev_end(i), s["start"]))
        tail = span(prev_end(F.size(sorted_spans)), F.length(text))
        gap_texts = extract_span_texts(text, F.concat(gaps, F.array(tail)))
        replacements = F.transform(sorted_spans, get_replacement)
        return F.array_join(
            F.zip_with(gap_texts, replacements, lambda a, b: F.concat_ws("", a, b)), ""
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(sorted_spans, lambda s: s["end"]), F.greatest
        )
        rebuilt = evaluate_once(max_ends, lambda ends: rebuild_text(sorted_spans, ends))
        return F.when(F.size(sorted_spans) > 0, rebuilt).otherwise(text)

    return evaluate_once(spans, apply_replacements)


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
