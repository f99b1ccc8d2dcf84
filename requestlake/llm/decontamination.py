"""Detect benchmark contamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word window is fingerprinted by its minimum k-gram hash. A document containing a benchmark
window selects the same fingerprint at the same offset, so there are no false negatives even though
fewer than a third of the k-grams are joined. Candidates are expanded to full windows and verified
by comparing the text.
"""

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.functions import evaluate_once
from requestlake.llm.documents import (
    join_results,
    to_keyed_bytes,
    row_key,
    to_valid_text,
)
from requestlake.llm.spans import span
from requestlake.operators.joins import fits_broadcast, join_dimension
from requestlake.scratch import ScratchSpace
from requestlake.session import checkpointed

# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_POSITION_BITS = 31


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Annotate each document with its overlap with the ``item_id, text`` rows of ``benchmark``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. The
    added columns are ``n_words``, ``hit_windows`` (``start`` and exclusive ``end``, in words),
    ``n_hit`` (words covered by hits), ``item_ids`` (sorted and distinct) and ``contaminated``.

    Null or empty texts have no words in either input. An item with a null id still counts as
    contamination but is omitted from ``item_ids``. Duplicate item ids are listed once.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.store(_build_benchmark_windows(benchmark, window_words))
        candidates = _find_candidate_hits(
            docs, windows, window_words, gram_words, scratch
        )
        joined_hits = join_dimension(
            candidates, windows, "window", ["row_key", "start"]
        )
        doc_hits = checkpointed(_aggregate_hits_by_document(joined_hits))

    def coalesce_to_empty(name: str) -> Column:
        return F.coalesce(name, F.array().cast(doc_hits.schema[name].dataType))

    with_counts = docs.withColumn(
        "n_words", F.size(_split_words(to_valid_text())).cast("long")
    )
    return join_results(with_counts, doc_hits).withColumns(
        {
            "hit_windows": coalesce_to_empty("hit_windows"),
            "item_ids": coalesce_to_empty("item_ids"),
            "n_hit": _count_covered_words(coalesce_to_empty("hit_windows")),
            "contaminated": F.isnotnull("hit_windows"),
        }
    )


def winnow(words: Column, width: int, gram_words: int) -> Column:
    """Return the zero-based positions of the k-grams selected by windows of ``width`` words."""
    k = min(gram_words, width)

    def combine_hashes(left: Column, right: Column, current_width: int) -> Column:
        return F.shiftleft(left, current_width).bitwiseXOR(right)

    def pack_position(gram_hash: Column, position: Column) -> Column:
        # Pack the position into the low bits so that hash ties resolve to the leftmost k-gram.
        return F.shiftleft(gram_hash, _POSITION_BITS + 1).bitwiseOR(position)

    def take_min(left: Column, right: Column, _: int) -> Column:
        return F.least(left, right)

    def select_positions(tokens: Column) -> Column:
        hashes = _reduce_windows(
            F.transform(tokens, lambda word: F.crc32(word)), k, combine_hashes
        )
        minima = F.array_distinct(
            _reduce_windows(F.transform(hashes, pack_position), width - k + 1, take_min)
        )
        positions = F.transform(
            minima, lambda x: x.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        )
        all_positions = F.sequence(F.lit(0), F.size(tokens) - k)
        return F.when(
            F.size(tokens) >= width, positions if k < width else all_positions
        )

    return evaluate_once(words, select_positions)


def _reduce_windows(
    values: Column, width: int, combine: Callable, current_width: int = 1
) -> Column:
    """Reduce each sliding window of ``width`` values, up to doubling the window size per step."""
    if current_width == width:
        return values
    step = min(current_width, width - current_width)

    def merge_windows(partials: Column) -> Column:
        left, right = (
            F.slice(partials, start, F.size(partials) - step) for start in (1, step + 1)
        )
        return F.zip_with(left, right, lambda a, b: combine(a, b, current_width))

    return _reduce_windows(
        evaluate_once(values, merge_windows), width, combine, current_width + step
    )


def _split_words(text: Column) -> Column:
    spaces = " " * len(SEPARATORS)
    normalized = F.translate(
        text, ascii_uppercase + SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def _ngram_hash(words: Column, position: Column, k: int) -> Column:
    return F.xxhash64(*(words[position + i] for i in range(k)))


def _add_fingerprints(
    texts: DataFrame, widths: list[int], gram_words: int
) -> DataFrame:
    """Winnow ``words`` into a row per ``width`` and selected ``place``, with a ``fingerprint``."""
    words, position = F.col("words"), F.col("place")
    selections = (
        F.struct(F.lit(width), winnow(words, width, gram_words)) for width in widths
    )
    hashes = (
        F.when(
            F.col("width") == width,
            _ngram_hash(words, position, min(gram_words, width)),
        )
        for width in widths
    )
    return (
        texts.select("*", F.inline(F.array(*selections)).alias("width", "places"))
        .select(*texts.columns, "width", F.explode("places").alias("place"))
        .withColumn(
            "fingerprint", F.coalesce(*hashes, F.lit(0)).bitwiseXOR(F.col("width"))
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` as an array of words, with the ``item_ids`` containing it."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        windows = F.transform(starts, lambda start: F.slice(words, start, window_words))
        return F.when(F.size(words) > 0, windows)

    window = F.explode(
        evaluate_once(_split_words(to_valid_text()), build_windows)
    ).alias("window")
    by_window = benchmark.select("item_id", window).groupBy("window")
    return by_window.agg(F.collect_set("item_id").alias("item_ids"))


def _find_candidate_hits(
    docs: DataFrame,
    windows: DataFrame,
    window_words: int,
    gram_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``row_key, start, window`` for each document match on a benchmark fingerprint.

    Short items are looked up by their first k-gram only, so a single pass handles all lengths.
    """
    passages = windows.select(F.col("window").alias("words"))
    length = F.size("words")
    width = F.when(length == window_words, length).otherwise(
        F.least(length, F.lit(gram_words))
    )
    ((widths,),) = passages.agg(F.collect_set(width)).collect()
    add_fingerprints = partial(
        _add_fingerprints, widths=widths or [window_words], gram_words=gram_words
    )
    extent = F.struct(F.col("place").alias("offset"), length.alias("length"))
    benchmark_index = scratch.store(
        add_fingerprints(passages)
        .filter(F.col("width") == width)
        .groupBy("fingerprint")
        .agg(F.collect_set(extent).alias("extents"))
    )
    tokenized = docs.select(
        row_key().alias("row_key"), _split_words(to_valid_text()).alias("words")
    )
    doc_fingerprints = add_fingerprints(tokenized)

    if fits_broadcast(benchmark_index):
        hits = doc_fingerprints.join(
            F.broadcast(benchmark_index), "fingerprint"
        ).select("*", F.inline("extents"))
    else:
        # Drop the words array to avoid shuffling it once per fingerprint.
        fingerprint_keys = scratch.store(doc_fingerprints.drop("words"))
        doc_hits = (
            join_dimension(
                fingerprint_keys, benchmark_index, "fingerprint", ["row_key", "place"]
            )
            .select("row_key", "place", F.inline("extents"))
            .groupBy("row_key")
            .agg(F.collect_set(F.struct("place", "offset", "length")).alias("hits"))
        )
        words = _split_words(to_valid_text(F.col("data").cast("string")))
        with_text = to_keyed_bytes(docs, copies=1).join(
            doc_hits.hint("merge"), "row_key"
        )
        hits = with_text.withColumn("words", words).select(
            "row_key", "words", F.inline("hits")
        )

    start = F.col("place") - F.col("offset")
    in_bounds = hits.filter(start.between(0, F.size("words") - F.col("length")))
    window = F.slice("words", start + 1, F.col("length"))
    return scratch.store(
        in_bounds.select("row_key", start.alias("start"), window.alias("window"))
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    confirmed = hits.filter(F.isnotnull("item_ids")).select(
        "row_key",
        span(F.col("start"), F.col("start") + F.size("window")).alias("hit"),
        F.explode_outer("item_ids").alias("item_id"),
    )
    return confirmed.groupBy("row_key").agg(
        F.sort_array(F.collect_set("hit")).alias("hit_windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _count_covered_words(windows: Column) -> Column:
    def add_window(acc: Column, window: Column) -> Column:
        end = F.greatest(acc["end"], window["end"])
        newly_covered = end - F.greatest(acc["end"], window["start"])
        return F.struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    initial = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(windows, initial, add_window)["words"]
