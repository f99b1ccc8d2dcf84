"""Normalization and tokenization of complaint text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName, as_column, evaluate_once

# Placeholders for missing values, in normalized form.
PLACEHOLDERS = ("UNSPECIFIED", "N/A", "NA", "NONE", "")

# Unicode whitespace plus the four ASCII separator control characters.
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"

# Printable ASCII, where the space character is the only whitespace.
_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*\z"

# A word is two or more letters, digits or underscores in any script.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def normalize_text(text: ColumnOrName) -> Column:
    """Collapse whitespace, trim and uppercase. Null becomes the empty string."""
    text = as_column(text)
    # Fast path: most values need no collapsing, and this check costs half as much as the replacement.
    is_collapsed = text.rlike(_PRINTABLE_ASCII_PATTERN) & ~text.contains("  ")
    collapsed = F.when(is_collapsed, text).otherwise(
        F.regexp_replace(text, WHITESPACE_PATTERN, " ")
    )
    return F.coalesce(F.upper(F.trim(collapsed)), F.lit(""))


def is_placeholder(
    normalized: ColumnOrName, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Check whether a normalized value is a placeholder for a missing value."""
    return as_column(normalized).isin(*placeholders)


def complaint_text(
    complaint_type: ColumnOrName = "complaint_type_norm",
    descriptor: ColumnOrName = "descriptor_norm",
) -> Column:
    """Concatenate the normalized complaint type and descriptor into the classifier's input text."""
    return F.trim(F.concat_ws(" ", complaint_type, descriptor))


def raw_complaint_text() -> Column:
    """Build the classifier's input text from a raw, unnormalized record."""
    return complaint_text(
        normalize_text("complaint_type"), normalize_text("descriptor")
    )


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 hash of a text, which is safe to use as a join or grouping key."""
    return F.unhex(F.sha2(text, 256))


def terms(text: ColumnOrName) -> Column:
    """Return a text's lowercased unigrams followed by its bigrams."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    return evaluate_once(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), append_bigrams
    )


def term_counts(text: ColumnOrName) -> Column:
    """Return a text's distinct terms as ``(term, occurrences)`` structs, sorted by term.

    Run-length encoding the sorted array avoids a shuffle and is near linear in the text length.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_counts(end_indices: Column) -> Column:
            return F.transform(
                end_indices,
                lambda end, i: F.struct(
                    F.get(sorted_terms, end).alias("term"),
                    (end - F.coalesce(F.get(end_indices, i - 1), F.lit(-1)))
                    .cast("long")
                    .alias("occurrences"),
                ),
            )

        run_end_indices = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return evaluate_once(F.array_compact(run_end_indices), build_counts)

    return evaluate_once(F.sort_array(terms(text)), run_length_encode)
