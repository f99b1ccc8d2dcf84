"""Parallel reader for JSON array files of any size, splitting each file across tasks.

A JSON string cannot contain a raw newline, so in a file with two-space indentation, such as a
monthly export, the line that closes a record is a safe split point. Files with other formatting are
either left unsplit or reassembled, and yield the same records as a whole-file read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.functions.json_arrays import parse_request_array
from requestlake.operators.joins import broadcast_if_small
from requestlake.session import checkpointed
from requestlake.sources.landed_files import (
    build_file_manifest,
    explode_file_records,
    filter_month_files,
    parse_files,
)

_RECORD_END = "\n  }"
_RECORD_DELIMITER = f"{_RECORD_END},"
_BLOCK_KEY_COLUMNS = ["file_name", "file_block_start"]


def read_split_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the records in a folder's monthly files, and the ``file_state`` of each file."""
    raw_chunks_df = spark.read.text(folder, lineSep=_RECORD_DELIMITER).select(
        "value", "_metadata.*"
    )
    chunks_df = checkpointed(_parse_chunks(raw_chunks_df))
    blocks_df = checkpointed(_compute_block_states(chunks_df))
    chunk_states_df = chunks_df.join(broadcast_if_small(blocks_df), _BLOCK_KEY_COLUMNS)

    sorted_chunks = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    bad_splits_by_file = chunk_states_df.filter(F.isnull("file_state")).groupBy(
        "file_name"
    )
    reassembled_df = checkpointed(
        parse_files(
            bad_splits_by_file.agg(
                F.array_join(sorted_chunks, _RECORD_DELIMITER).alias("body")
            )
        )
    )

    offset_in_block = F.sum("records").over(
        Window.partitionBy(_BLOCK_KEY_COLUMNS).orderBy("place")
    ) - F.col("records")
    valid_df = chunk_states_df.filter("file_state = 'ok'").withColumn(
        "first", F.col("first") + offset_in_block
    )
    states_df = blocks_df.select("file_name", "file_state").dropna().distinct()
    return (
        explode_file_records(valid_df, first_position=F.col("first")).union(
            explode_file_records(reassembled_df)
        ),
        _add_zero_byte_files(
            raw_chunks_df,
            states_df.union(
                build_file_manifest(reassembled_df).select(*states_df.columns)
            ),
        ),
    )


def _add_zero_byte_files(raw_chunks_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add zero-byte files as unreadable. Spark lists them as inputs but reads no rows from them."""
    file_names = ((path.rpartition("/")[2],) for path in raw_chunks_df.inputFiles())
    input_files_df = filter_month_files(
        create_local_df(raw_chunks_df.sparkSession, file_names, "file_name string")
    )
    return (
        input_files_df.select("file_name")
        .join(states_df, "file_name", "left")
        .fillna("unreadable")
    )


def _parse_chunks(raw_chunks_df: DataFrame) -> DataFrame:
    """Parse each chunk as a standalone array and flag whether it opens or closes the file's array."""
    prefixed_value = F.when(F.col("opens"), F.col("value")).otherwise(
        F.concat(F.lit("["), "value")
    )
    return (
        filter_month_files(
            raw_chunks_df.select(*_BLOCK_KEY_COLUMNS, "file_size", "value")
        )
        .withColumn(
            "place", F.struct("file_block_start", F.monotonically_increasing_id())
        )
        .withColumn("opens", F.col("value").rlike(r"\A[ \t\r\n]*+\["))
        .withColumn(
            "parsed",
            parse_request_array(F.concat(prefixed_value, F.lit(f"{_RECORD_END}]"))),
        )
        .withColumn("closes", F.isnull("parsed"))
        .withColumn("parsed", F.coalesce("parsed", parse_request_array(prefixed_value)))
        .withColumn("records", F.array_size("parsed"))
    )


def _compute_block_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each block's ``first`` record position and ``file_state`` (null on a bad split)."""

    def position_when(condition: Column) -> Column:
        return F.when(condition, F.col("place"))

    file_window = Window.partitionBy("file_name")

    def agg_over_file(agg_func, column: str) -> Column:
        return agg_func(column).over(file_window)

    blocks_df = chunks_df.groupBy(*_BLOCK_KEY_COLUMNS, "file_size").agg(
        F.min("place").alias("start"),
        F.max("place").alias("end"),
        F.max(position_when(F.col("opens"))).alias("opening"),
        F.min(position_when(F.col("closes"))).alias("closing"),
        F.max(F.struct("place", "records")).alias("last"),
        F.sum("records").alias("records"),
        F.sum(F.octet_length("value") + len(_RECORD_DELIMITER)).alias("bytes"),
    )
    start_pos = agg_over_file(F.min, "start")
    end_pos = agg_over_file(F.max, "end")
    closing_pos = agg_over_file(F.min, "closing")
    last_chunk_records = agg_over_file(F.max, "last")["records"]
    is_complete = (agg_over_file(F.max, "opening") == start_pos) & (
        closing_pos == end_pos
    )
    file_state = (
        F.when(
            agg_over_file(F.sum, "bytes") - len(_RECORD_DELIMITER)
            != F.col("file_size"),
            "unreadable",
        )
        .when(closing_pos < end_pos, None)
        .when(is_complete & (last_chunk_records > 0), "ok")
        .when(is_complete & (last_chunk_records == 0) & (start_pos == end_pos), "empty")
        .otherwise("unreadable")
    )
    first_position = F.sum("records").over(file_window.orderBy("start")) - F.col(
        "records"
    )
    return blocks_df.select(
        *_BLOCK_KEY_COLUMNS,
        first_position.alias("first"),
        file_state.alias("file_state"),
    )
