"""Number parsing, safe division and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts NaN, Infinity, hexadecimal and suffixes like "40.7d".
DECIMAL_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null for any other input."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning zero if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if ``denominator`` is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def exact(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that products of counts neither overflow nor lose precision."""
    return as_column(count).cast("decimal(28,0)")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Divide two integers, rounding half away from zero. Return zero if the denominator is zero.

    Rounding uses integer arithmetic because doubles cannot reliably detect exact ties.
    """
    scale = 10**digits
    dividend = exact(numerator)
    divisor = F.nullif(exact(denominator), F.lit(0))
    scaled_quotient = F.call_function(
        "div", F.abs(dividend) * (2 * scale) + divisor, divisor * 2
    )
    return F.coalesce(
        F.sign(dividend).cast("long") * scaled_quotient / scale, F.lit(0.0)
    )


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return the percentage of two counts, rounded half up, or zero if ``denominator`` is zero."""
    return rounded_ratio(exact(numerator) * 100, denominator, digits)


def total(values: ColumnOrName) -> Column:
    """Sum counts, returning zero instead of null for empty input."""
    return F.coalesce(F.sum(values), F.lit(0))
