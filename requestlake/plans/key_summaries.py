"""Persisted sketches of request keys, for approximate checks without rescanning the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.errors import NoDataError
from requestlake.operators import sketches
from requestlake.operators.validation import drop_missing_required
from requestlake.session import checkpointed
from requestlake.sources.tables import VersionedTable


class KeySummaries:
    """A distinct-count sketch per month, and a Bloom filter of the keys already seen."""

    def __init__(self, spark: SparkSession, folder: str):
        self._months = VersionedTable(
            spark,
            f"{folder}/months",
            "file_month string, records bigint, sketch binary",
        )
        self._claimed = VersionedTable(
            spark, f"{folder}/claimed", "shard bigint, bits binary"
        )

    def summarize_months(self, raw: DataFrame) -> None:
        """Upsert a sketch for each month in ``raw``, leaving other months unchanged."""
        new_sketches = checkpointed(sketches.build_monthly_key_sketches(raw))
        unchanged_sketches = self._months.read().join(
            new_sketches, "file_month", "left_anti"
        )
        self._months.overwrite(new_sketches.unionByName(unchanged_sketches))

    def distinct_keys(self) -> DataFrame:
        """Estimate the monthly and cumulative distinct key counts."""
        return sketches.estimate_distinct_keys(self._months.read())

    def summarize_claims(self, raw: DataFrame) -> None:
        """Store a Bloom filter of the keys of ``raw`` records that have all required fields.

        The filter is sized from the approximate distinct key count.
        """
        complete_records = drop_missing_required(raw)
        ((key_count,),) = complete_records.agg(
            F.approx_count_distinct("unique_key")
        ).collect()
        num_shards = sketches.count_bloom_filter_shards(key_count)
        self._claimed.overwrite(
            sketches.build_bloom_filter(complete_records, num_shards),
            {"shards": num_shards},
        )

    def screen(self, records: DataFrame) -> DataFrame:
        """Check whether each distinct key in ``records`` may have been seen before."""
        if not self._claimed.exists():
            raise NoDataError("The claimed keys have not been summarized yet.")
        keys = records.select("unique_key").dropna().distinct()
        return sketches.probe_bloom_filter(
            keys, self._claimed.read(), self._claimed.notes()["shards"]
        )
