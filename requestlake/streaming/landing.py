"""Append-only streaming jobs. The file sink's metadata log prevents duplicates after a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from requestlake.sources.landed_files import (
    MANIFEST_SCHEMA,
    build_file_manifest,
    parse_files,
)
from requestlake.sources.portal import with_file_month
from requestlake.sources.raw_layer import RawLayer
from requestlake.sources.tables import WRITE_OPTIONS
from requestlake.streaming.base import StreamJob


class ContinuousIngest(StreamJob):
    """Ingests portal rows into the raw layer, including late rows for months already ingested."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.layer = RawLayer(spark, f"{self.folder}/raw")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            with_file_month(stream_df)
            .writeStream.format("json")
            .partitionBy("file_month")
        )
        return writer.options(
            path=self.layer.stream_folder.path, **WRITE_OPTIONS["json"]
        )

    def result(self) -> DataFrame:
        return self.layer.streamed()


class RawFileMonitor(StreamJob):
    """Maintains a manifest showing which incoming ``file_name, body`` rows can be validated."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = build_file_manifest(parse_files(stream_df)).writeStream.format(
            "parquet"
        )
        return writer.option("path", f"{self.folder}/manifest")

    def result(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )
