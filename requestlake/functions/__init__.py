"""Column expressions built from native Spark functions, with no Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns pass through."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive ``value`` to a lambda variable so ``func`` can reuse it without re-evaluation."""
    return F.get(F.transform(F.array(value), func), 0)
