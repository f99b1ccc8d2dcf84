"""Content-addressed archive of WARC records, with deduplicated payloads and separate verbatim headers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requestlake.frames import create_empty_df
from requestlake.llm.warc import payload_digest
from requestlake.operators.joins import SkewJoiner
from requestlake.scratch import write_parquet
from requestlake.sources.files import HadoopFolder

_SCHEMAS = {
    "payloads": "digest binary, payload binary",
    "heads": "head binary, digest binary, is_revisit boolean",
}


class ContentArchive:
    """A directory of batches, each visible only once committed, so failed writes are never read.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)

    def add(self, records_df: DataFrame) -> None:
        """Append the headers of all records, including duplicates, and any payloads not yet stored.

        Each task deduplicates its payloads before the shuffle. A payload that does not match its
        digest fails the batch.
        """
        batch_dir = self._folder.stamped_name("batch")
        row_number = F.row_number().over(
            Window.partitionBy("digest").orderBy(F.octet_length("payload"))
        )
        new_payloads_df = (
            records_df.select("digest", _verified_payload().alias("payload"))
            .withColumn("copy", row_number)
            .filter(F.col("copy") == 1)
            .join(self.payloads().select("digest").hint("merge"), "digest", "left_anti")
        )
        tables = {
            "payloads": new_payloads_df.drop("copy"),
            "heads": records_df.select("head", "digest", "is_revisit"),
        }
        for name, df in tables.items():
            write_parquet(df, self._folder.child(f"{batch_dir}/{name}"))
        self._folder.publish_text(f"{batch_dir}/complete", "")

    def payloads(self) -> DataFrame:
        """Return ``digest, payload`` for each distinct payload."""
        return self._table("payloads")

    def heads(self) -> DataFrame:
        """Return the records without their payloads, for header-only queries."""
        return self._table("heads")

    def records(self) -> DataFrame:
        """Join headers to payloads to rebuild the records. Missing or corrupt payloads raise an error."""
        heads_df = self.heads()
        digest_counts_df = heads_df.groupBy("digest").agg(F.count("*").alias("n"))
        skew_joiner = SkewJoiner(digest_counts_df, ["digest"])
        joined_df = skew_joiner.join(
            heads_df, self.payloads(), ["digest"], ["head"], "left"
        )
        return joined_df.select(
            "head", _verified_payload().alias("payload"), "digest", "is_revisit"
        )

    def _table(self, name: str) -> DataFrame:
        committed_batches = [
            marker.split("/")[0] for marker in self._folder.glob("*/complete")
        ]
        if not committed_batches:
            return create_empty_df(self._spark, StructType.fromDDL(_SCHEMAS[name]))
        paths = (
            self._folder.child(f"{batch_dir}/{name}") for batch_dir in committed_batches
        )
        return self._spark.read.schema(_SCHEMAS[name]).parquet(*paths)


def _verified_payload() -> Column:
    error_message = F.concat_ws(
        " ", F.lit("No payload matches the digest"), F.hex("digest")
    )
    digest_matches = payload_digest(F.col("payload")) == F.col("digest")
    return F.when(digest_matches, F.col("payload")).otherwise(
        F.raise_error(error_message)
    )
