"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from requestlake.errors import MissingScratchDirError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Requests expand to 10-20x their compressed size when sorted or grouped, so Spark's default
# partition sizes (128 MiB for file scans, 64 MiB for shuffles) would need gigabytes per task.
_DEFAULT_TASK_BYTES = 16 * 1024 * 1024
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITION_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# Approximate ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4

# These only affect performance and storage. Results do not depend on time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **dict.fromkeys(_PARTITION_SIZE_KEYS, str(_DEFAULT_TASK_BYTES)),
}


class IntSetting(NamedTuple):
    """An integer setting that can be overridden in the session config."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


TASK_BYTES = IntSetting("spark.requestlake.taskBytes", _DEFAULT_TASK_BYTES)


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune scan and shuffle partitioning so that tasks on a table of this size fit in memory.

    The settings are not restored, because queries are planned lazily. Partition sizes are only
    ever reduced, and this is a no-op if the table fits in a single task.
    """
    max_task_bytes = TASK_BYTES.value(spark)
    if table_bytes <= max_task_bytes:
        return
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in (
        *_PARTITION_SIZE_KEYS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    ):
        if parse_bytes(spark.conf.get(name)) > max_task_bytes:
            spark.conf.set(name, max_task_bytes)
    num_partitions = table_bytes * _SHUFFLE_EXPANSION_FACTOR // max_task_bytes
    for name in _SHUFFLE_PARTITION_KEYS:
        if int(spark.conf.get(name) or num_partitions) < num_partitions:
            spark.conf.set(name, num_partitions)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the actions inside a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("requestlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise MissingScratchDirError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage."
            )
        folder = tempfile.mkdtemp(prefix="requestlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage for the output of one run."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
