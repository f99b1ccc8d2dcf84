"""Helpers for applying Python functions to Arrow batches with bounded memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from requestlake.frames import unique_column_name

# Buffered results are flushed to Spark once they reach this many bytes or array elements.
_ELEMENTS_PER_BATCH = 1 << 20
_ELEMENTS_PER_ROW = 128
_ROWS_PER_SLICE = 64


def map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of row tuples."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(batch.columns))
        return _to_record_batches(transform(rows), arrow_schema)

    return df.mapInArrow(map_batches, struct_type)


def add_computed_columns(
    df: DataFrame,
    row_func_factory: Callable[[], Callable[..., tuple]],
    schema: str,
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed per row by the function ``row_func_factory`` returns.

    The factory is called once per task. Only ``input_cols`` are sent to the Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = row_func_factory()
        for input_batch in batches:
            results = (row_func(*row) for row in _rows(input_batch.flatten()))
            yield from (
                batch.to_struct_array()
                for batch in _to_record_batches(results, arrow_schema)
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    compute_udf = F.arrow_udf(compute_batches, struct_type).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"_{i}") for i, column in enumerate(input_cols))
    )
    result_col = unique_column_name("result", df)
    output_cols = {name: F.col(result_col)[name] for name in struct_type.names}
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns(output_cols)
        .drop(result_col)
    )


def _rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_SLICE):
        yield from zip(
            *(column.slice(start, _ROWS_PER_SLICE).to_pylist() for column in columns)
        )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(batch_rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*batch_rows), schema)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += _ELEMENTS_PER_ROW + sum(
            len(value) for value in row if isinstance(value, Sized)
        )
        if buffer_size >= _ELEMENTS_PER_BATCH:
            yield build_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield build_batch(buffer)
