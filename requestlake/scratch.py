"""Job-scoped intermediate tables on shared storage."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from requestlake.session import get_shared_folder
from requestlake.sources.files import HadoopFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and clean up its shuffle files eagerly, as they are never reused."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class ScratchSpace:
    """Context manager that provides a temporary folder and deletes it on exit.

    Like checkpoints, its tables truncate lineage and survive executor loss, but they also support
    column pruning. Any result used after the ``with`` block must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = HadoopFolder(spark, get_shared_folder(spark))
        self._name = f"work-{uuid.uuid4().hex}"
        self._folder = self._shared.own_child(self._name)
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._shared.remove_if_own(self._name)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        write_parquet(df, path)
        return self._spark.read.schema(df.schema).parquet(path)
