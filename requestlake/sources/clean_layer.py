"""The clean layer: validated requests stored as Parquet, partitioned by month, one row per key."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.operators.joins import broadcast_if_small, join_by_request
from requestlake.operators.validation import (
    LANDING_ORDER,
    drop_existing_keys,
    drop_unparseable,
    shuffle_without_redundant_norms,
)
from requestlake.schemas import CLEAN_SCHEMA
from requestlake.session import checkpointed
from requestlake.sources.tables import VersionedTable

DROPPED_PARTITION = "dropped"


class CleanLayer:
    """Stores the first ingested record for each key, called the *key owner* (or *claim*).

    A key owner with an unparseable creation date is not a clean request, but is retained so that
    later duplicates of its key are still rejected. These records are stored under ``dropped``,
    separate from the monthly partitions under ``data``. Both belong to the same table, so requests
    and deduplication keys are always committed together.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = _KeyOwnerTable(
            spark, folder, CLEAN_SCHEMA, ("file_month",), key="unique_key"
        )

    def requests(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the clean requests, optionally restricted to the given months."""
        file_names = [
            name
            for name in self.table.files(months)
            if not name.startswith(DROPPED_PARTITION)
        ]
        return self.table.read_files(file_names)

    def claims(self) -> DataFrame:
        """Read all key owners, including those in the dropped partition."""
        return self.table.read()

    def plain_read(self) -> DataFrame:
        """Read the data folder directly as Parquet, adding each row's ``file_path``."""
        reader = self._spark.read.schema(CLEAN_SCHEMA)
        return reader.parquet(self.table.data_folder).select("*", "_metadata.file_path")

    def rebuild(self, key_owners: DataFrame, months: Collection[str]) -> None:
        """Overwrite all key owners of the given months, skipping keys that exist in other months."""
        replaced_files = self.table.files([*months, DROPPED_PARTITION])
        source_month = F.split_part("source_file", F.lit("_"), F.lit(2))
        retained_dropped_df = self.table.read([DROPPED_PARTITION]).filter(
            ~source_month.isin(*months)
        )
        other_months_df = self.table.read_files(
            sorted(set(self.table.files()) - set(replaced_files))
        )
        existing_df = other_months_df.union(retained_dropped_df)
        new_df = drop_existing_keys(
            key_owners, existing_df, in_place=bool(self.table.files())
        )
        self.table.replace_files(
            replaced_files,
            _assign_dropped_partition(new_df).unionByName(retained_dropped_df),
        )

    def add(self, key_owners: DataFrame) -> DataFrame:
        """Append the records whose keys are not yet stored and return the new clean requests."""
        return drop_unparseable(
            self.table.append(_assign_dropped_partition(key_owners))
        )

    def replace_months(self, requests: DataFrame, months: Collection[str]) -> None:
        """Overwrite the given monthly partitions, even if there are no new rows for them.

        A new request supersedes a dropped record with the same key.
        """
        requests = checkpointed(requests)
        retained_dropped_df = drop_existing_keys(
            self.table.read([DROPPED_PARTITION]), requests
        )
        self.table.replace_partitions(
            requests.unionByName(retained_dropped_df), [*months, DROPPED_PARTITION]
        )

    def contest(self, key_owners: DataFrame) -> "Contest":
        """Resolve key conflicts between incoming and stored records without committing the result."""
        return Contest(self.table, _assign_dropped_partition(key_owners))


class Contest:
    """A pending upsert that resolves key conflicts by keeping the first ingested record.

    ``winners`` are the incoming records to write, and ``losers`` are the stored records they
    replace. Only files that may contain an incoming key are read, and only files that may contain
    a replaced record are rewritten.
    """

    def __init__(self, table: VersionedTable, key_owners: DataFrame):
        self._table = table
        self.winners = checkpointed(key_owners)
        self.losers = table.read_files([])
        if table.files():
            landing_order = F.struct(*LANDING_ORDER)
            existing_df = checkpointed(table.with_keys_of(self.winners))
            existing_order_df = existing_df.select(
                "unique_key", landing_order.alias("rival")
            )
            is_new_or_earlier = F.isnull("rival") | (landing_order < F.col("rival"))
            joined_df = self.winners.join(
                broadcast_if_small(existing_order_df), "unique_key", "left"
            )
            self.winners = checkpointed(
                joined_df.filter(is_new_or_earlier).drop("rival")
            )
            self.losers = checkpointed(
                join_by_request(existing_df, self.winners, "left_semi")
            )

    def changes(self) -> DataFrame:
        """Return a changelog of clean requests, with ``n`` = 1 for inserts and -1 for deletes."""
        inserts_df = self.winners.withColumn("n", F.lit(1))
        deletes_df = self.losers.withColumn("n", F.lit(-1))
        return drop_unparseable(inserts_df.unionByName(deletes_df))

    def outcome(self, stored_df: DataFrame) -> DataFrame:
        """Return ``stored_df`` with ``losers`` removed and all ``winners`` added."""
        replaced_keys = broadcast_if_small(self.losers.select("unique_key"))
        return stored_df.join(replaced_keys, "unique_key", "left_anti").unionByName(
            self.winners
        )

    def settle(self, metadata: dict | None = None) -> None:
        """Commit the upsert to the table."""
        table = self._table
        affected_files = table.files_near(self.losers)
        merged_df = (
            self.outcome(table.read_files(affected_files))
            if affected_files
            else self.winners
        )
        table.replace_files(affected_files, table.in_key_order(merged_df), metadata)


class _KeyOwnerTable(VersionedTable):
    """A versioned table that stores the dropped partition outside the data folder."""

    def read_files(self, file_names: Sequence[str]) -> DataFrame:
        dropped_files = [
            name for name in file_names if name.startswith(DROPPED_PARTITION)
        ]
        if len(dropped_files) in (0, len(file_names)):
            return super().read_files(file_names)
        month_files = sorted(set(file_names) - set(dropped_files))
        return super().read_files(month_files).union(super().read_files(dropped_files))

    def in_key_order(
        self, df: DataFrame, tasks: int | None = None, sort: bool = True
    ) -> DataFrame:
        return shuffle_without_redundant_norms(
            df, partial(super().in_key_order, tasks=tasks, sort=sort)
        )

    def _save(self, df: DataFrame, write_dir: str) -> dict[str, int]:
        partition_path = f"{write_dir}/file_month={DROPPED_PARTITION}"
        file_sizes = super()._save(df, write_dir)
        if self._root.has(f"data/{partition_path}"):
            self._root.own_child(f"{DROPPED_PARTITION}/{write_dir}")
            self._root.move(
                f"data/{partition_path}", f"{DROPPED_PARTITION}/{partition_path}"
            )
        final_names = (
            name.replace(
                f"data/{partition_path}/", f"{DROPPED_PARTITION}/{partition_path}/"
            )
            for name in file_sizes
        )
        return dict(zip(final_names, file_sizes.values(), strict=True))


def _assign_dropped_partition(key_owners: DataFrame) -> DataFrame:
    partition_value = F.when(
        F.col("created_date").isNull(), DROPPED_PARTITION
    ).otherwise(F.col("file_month"))
    return key_owners.withColumn("file_month", partition_value)
