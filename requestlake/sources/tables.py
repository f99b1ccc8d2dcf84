"""File-backed tables with atomic commits."""

import json
import math
import uuid
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Container, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requestlake.frames import create_empty_df, build_empty_query
from requestlake.operators.joins import broadcast_if_small
from requestlake.session import IntSetting, checkpointed, session_setting
from requestlake.sources.files import HadoopFolder

# Target file size for compaction. Files smaller than a quarter of this are merged.
FILE_BYTES = IntSetting("spark.requestlake.fileBytes", 128 * 1024 * 1024)

# JSON repeats field names in every record, so it compresses about 10x. Gzip is not splittable, so
# cap the number of records per file.
WRITE_OPTIONS = {
    "json": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": "500000",
    },
    "parquet": {"compression": "zstd"},
}

# Spark's folder name for a null or empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Most log entries are deltas. A full snapshot of the file list is written at this interval.
_VERSIONS_PER_LISTING = 32
# Lookup keys are summarized into at most this many ranges, which together cover every key.
_MAX_LOOKUP_RANGES = 10_000
# Concurrent writers let a task write its rows without first sorting them by partition.
_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", "32"


class _DataFile(NamedTuple):
    size: int
    files_in_folder: int
    least_key: str | int | None = None
    greatest_key: str | int | None = None


class VersionedTable:
    """A table of ordinary Spark output files, with a transaction log that tracks the current ones.

    Each commit writes to a new folder under ``data/`` and then publishes a log entry under
    ``versions/``. Data files are immutable, so a failed job leaves the previous version intact and
    a job can read the table it is overwriting. ``notes`` are metadata committed atomically with
    the rows, which lets a job record its exact progress.

    If ``key`` is set, the log also stores each file's min and max key, so a small update reads and
    rewrites only the affected files. If ``key_end`` is set, each row covers the range from ``key``
    to ``key_end``.

    Concurrent writers are not supported. "Partition" below means a value of the first partition
    column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        key: str | None = None,
        key_end: str | None = None,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partition_by = tuple(partition_by)
        self._format = file_format
        self._key, self._key_end = key, key_end or key
        self._root = HadoopFolder(spark, folder)
        self._version = 0
        self._files = {}
        self._notes = {}
        self.data_folder = self._root.child("data")

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        self._catch_up()
        return self._version > 0

    def notes(self) -> dict:
        """Return the merged metadata of all commits, with later values overriding earlier ones."""
        self._catch_up()
        return dict(self._notes)

    def files(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current data files, optionally restricted to the given partitions."""
        self._catch_up()
        partition_values = {
            partition or _DEFAULT_PARTITION for partition in partitions or ()
        }
        return [
            name
            for name in self._files
            if partitions is None or _partition(name) in partition_values
        ]

    def greatest_key(self) -> str | int | None:
        """Return the maximum stored key, or None, without reading any data files."""
        max_keys = (self._files[name].greatest_key for name in self.files())
        return max((key for key in max_keys if key is not None), default=None)

    def files_near(self, lookup_df: DataFrame) -> list[str]:
        """List the files that may contain keys in ``lookup_df``, which must have the key columns."""
        if not self.files():
            return []
        bounds_df = lookup_df.select(
            F.col(self._key).alias("low"), F.col(self._key_end).alias("high")
        )
        bounds_df = bounds_df.dropna().distinct()
        range_id = F.floor(
            F.monotonically_increasing_id()
            / (lookup_df.count() // _MAX_LOOKUP_RANGES + 1)
        )
        by_range = (
            bounds_df.orderBy("low").withColumn("stretch", range_id).groupBy("stretch")
        )
        ranges_df = by_range.agg(F.min("low"), F.max("high")).drop("stretch")
        return self.files_within(sorted(ranges_df.collect()))

    def files_within(self, key_ranges: Sequence[tuple]) -> list[str]:
        """List the files that overlap any of the sorted, inclusive key ranges."""
        self._catch_up()
        lows = [low for low, _ in key_ranges]
        running_max = list(accumulate((r[1] for r in key_ranges), max))

        def overlaps_ranges(file: _DataFile) -> bool:
            num_candidates = (
                0
                if file.greatest_key is None
                else bisect_right(lows, file.greatest_key)
            )
            return (
                num_candidates > 0 and running_max[num_candidates - 1] >= file.least_key
            )

        return [name for name, file in self._files.items() if overlaps_ranges(file)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self.read_files(self.files(partitions))

    def read_files(self, names: Sequence[str]) -> DataFrame:
        """Read the given data files."""
        if not names:
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.format(self._format)
            .schema(self._schema)
            .option("basePath", self._root.child(names[0].split("/")[0]))
            .load([self._root.child(path) for path in self._shortest_paths(names)])
            .selectExpr(*self._schema.names)
        )

    def with_keys_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_df``, without a shuffle if the lookup is small."""
        candidates_df = self.read_files(self.files_near(lookup_df))
        return candidates_df.join(
            broadcast_if_small(lookup_df.select(self._key)), self._key, "left_semi"
        )

    def in_key_order(
        self, rows: DataFrame, tasks: int | None = None, sort: bool = True
    ) -> DataFrame:
        """Range-partition rows so each file covers a narrow key range. Hot keys can span files."""
        order = [
            *self._partition_by,
            *filter(None, [self._key]),
            F.xxhash64(*rows.columns),
        ]
        partitioned_df = rows.repartitionByRange(*filter(None, [tasks]), *order)
        return partitioned_df.sortWithinPartitions(*order) if sort else partitioned_df

    def append(self, rows: DataFrame, notes: dict | None = None) -> DataFrame:
        """Append rows and return them as read back from storage."""
        return self.read_files(self.replace_files([], rows, notes))

    def overwrite(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Replace the whole table."""
        self.replace_files(self.files(), rows, notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], notes: dict | None = None
    ) -> None:
        """Truncate the given partitions and append ``rows``, which may belong to any partition."""
        self.replace_files(self.files(partitions), rows, notes)

    def replace_files(
        self, names: Sequence[str], rows: DataFrame, notes: dict | None = None
    ) -> list[str]:
        """Atomically replace the given files with ``rows`` and return the new file names."""
        self._catch_up()
        next_version = self._version + 1
        added_files = self._described(
            self._save(rows.to(self._schema), f"write=w{uuid.uuid4().hex}")
        )
        log_entry = {"removed": list(names), "added": added_files, "notes": notes or {}}
        if next_version % _VERSIONS_PER_LISTING == 1:
            retained_files = {
                name: self._files[name]
                for name in sorted(self._files.keys() - set(names))
            }
            log_entry |= {
                "added": retained_files | added_files,
                "notes": self._notes | log_entry["notes"],
            }
        self._root.publish_text(_get_version_path(next_version), json.dumps(log_entry))
        self._catch_up()
        return list(added_files)

    def merge(
        self,
        updates_df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Upsert ``updates_df``, rewriting only the files that may contain matched keys.

        ``deduplicate`` must reduce any mix of existing and updated rows to one row per key.
        """
        merged_df = deduplicate(updates_df)
        affected_files = []
        if self.files():
            merged_df = checkpointed(merged_df)
            affected_files = self.files_near(
                checkpointed(self.with_keys_of(merged_df).select(self._key))
            )
            merged_df = deduplicate(
                self.read_files(affected_files).unionByName(merged_df)
            )
        self.replace_files(affected_files, self.in_key_order(merged_df), notes)

    def compact(self, min_files: int = 2, with_neighbors: bool = False) -> None:
        """Compact the small files in each partition that has at least ``min_files`` of them.

        ``with_neighbors`` also rewrites the files that overlap their keys. Without it, a few
        outlier keys per batch would eventually leave all files with overlapping key ranges.
        """
        target_bytes = FILE_BYTES.value(self._spark)
        small_files = defaultdict(list)
        for name in self.files():
            if self._files[name].size < target_bytes / 4:
                small_files[_partition(name)].append(name)
        to_compact = [
            name
            for names in small_files.values()
            if len(names) >= min_files
            for name in names
        ]
        if to_compact and with_neighbors and self._key:
            to_compact = sorted(
                {*to_compact, *self.files_near(self.read_files(to_compact))}
            )
        if to_compact:
            num_tasks = math.ceil(
                sum(self._files[name].size for name in to_compact) / target_bytes
            )
            # Skip the sort, which would need gigabytes for the rows of one full-sized file.
            compacted_df = self.in_key_order(
                self.read_files(to_compact), num_tasks, sort=False
            )
            with session_setting(self._spark, *_MAX_CONCURRENT_WRITERS_SETTING):
                self.replace_files(to_compact, compacted_df)

    def expire(self, only: Container[str] | None = None) -> None:
        """Delete the ``unused_files`` written by this run. This may break earlier DataFrames."""
        for name in self._unused():
            if only is None or self._root.child(name) in only:
                self._root.remove_if_own(name)

    def unused_files(self) -> list[str]:
        """List files not referenced by the current version, as input to a retention policy."""
        return [self._root.child(name) for name in self._unused()]

    def _unused(self) -> list[str]:
        return sorted(self._sizes("*/write=*").keys() - set(self.files()))

    def _save(self, rows: DataFrame, write_folder: str) -> dict[str, int]:
        writer = rows.write.format(self._format).partitionBy(*self._partition_by)
        writer = writer.options(**WRITE_OPTIONS.get(self._format, {}))
        writer.save(self._root.own_child(f"data/{write_folder}"))
        return self._sizes(f"data/{write_folder}")

    def _sizes(self, folder_glob: str) -> dict[str, int]:
        partition_globs = [f"{name}=*" for name in self._partition_by]
        return self._root.sizes("/".join([folder_glob, *partition_globs, "part-*"]))

    def _described(self, file_sizes: dict[str, int]) -> dict[str, _DataFile]:
        key_ranges = {}
        files_per_folder = Counter(map(_get_parent_path, file_sizes))
        if self._key and file_sizes:
            folders = [self._root.child(folder) for folder in files_per_folder]
            reader = self._spark.read.schema(self._schema).option(
                "recursiveFileLookup", True
            )
            by_file = (
                reader.format(self._format).load(folders).groupBy("_metadata.file_path")
            )
            for path, *bounds in by_file.agg(
                F.min(self._key), F.max(self._key_end)
            ).collect():
                key_ranges[
                    "/".join(unquote(path).split("/")[-3 - len(self._partition_by) :])
                ] = bounds
        return {
            name: _DataFile(
                size,
                files_per_folder[_get_parent_path(name)],
                *key_ranges.get(name, ()),
            )
            for name, size in file_sizes.items()
        }

    def _shortest_paths(self, names: Sequence[str]) -> list[str]:
        """Use a folder's path when all its files are selected, to avoid per-file status checks."""
        files_per_folder = Counter(map(_get_parent_path, names))
        collapsible_files = {
            n
            for n in names
            if files_per_folder[_get_parent_path(n)] == self._files[n].files_in_folder
        }
        return sorted(
            {
                _get_parent_path(name) if name in collapsible_files else name
                for name in names
            }
        )

    def _catch_up(self) -> None:
        if not self._version:
            version_count = len(self._root.glob("versions/v*.json"))
            self._version = (
                max(version_count - 1, 0)
                // _VERSIONS_PER_LISTING
                * _VERSIONS_PER_LISTING
            )
        while self._root.has(version_path := _get_version_path(self._version + 1)):
            log_entry = json.loads(self._root.read_text(version_path))
            for removed_file in log_entry["removed"]:
                self._files.pop(removed_file, None)
            self._files |= {
                name: _DataFile(*stats) for name, stats in log_entry["added"].items()
            }
            self._notes |= log_entry["notes"]
            self._version += 1


class BucketedTable(VersionedTable):
    """A table bucketed and sorted by a unique key, so joins on that key need no shuffle.

    Each write creates one bucket per shuffle partition and stores the bucket count next to its
    files. Spark reads bucketing metadata only from the catalog, so sessions register each write
    they use as an external table. The table is always overwritten in full.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        super().__init__(spark, folder, schema)
        self._bucket_key = key

    def read(self, partitions: None = None) -> DataFrame:
        """Read the current snapshot through the catalog, so the optimizer can use its bucketing."""
        return self._spark.sql(self.query())

    def query(self) -> str:
        """Register the current files in the catalog and return the SQL query that reads them."""
        if not self.files():
            return build_empty_query(self._schema)
        folder = _get_parent_path(self.files()[0])
        key = self._bucket_key
        num_buckets = int(self._root.read_text(f"{folder}/_buckets"))
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_get_catalog_name(folder)} ({self._schema.toDDL()}) "
            f"USING {self._format} CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS "
            "LOCATION :location",
            args={"location": self._root.child(folder)},
        )
        return f"SELECT * FROM {_get_catalog_name(folder)}"

    def unregister_replaced(self) -> None:
        """Drop superseded writes from the catalog. They are external tables, so files are kept."""
        for folder in {_get_parent_path(name) for name in self._unused()}:
            self._spark.sql(f"DROP TABLE IF EXISTS {_get_catalog_name(folder)}")

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Assert that keys are unique, which also puts each bucket in a single task and file.

        Unlike a repartition, this adds no shuffle if the rows are already partitioned by key.
        """
        is_unique = F.count("*").over(Window.partitionBy(self._bucket_key)) == 1
        uniqueness_check = F.assert_true(
            is_unique, f"A {self._bucket_key} is repeated."
        )
        return (
            rows.withColumn("_fault", uniqueness_check)
            .filter(F.isnull("_fault"))
            .drop("_fault")
        )

    def _save(self, rows: DataFrame, write_folder: str) -> dict[str, int]:
        conf = self._spark.conf
        folder = f"data/{write_folder}"
        key = self._bucket_key
        aqe_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        num_buckets = int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
        writer = self.in_buckets(rows).write.format(self._format)
        writer = writer.options(**WRITE_OPTIONS[self._format])
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            _get_catalog_name(folder), path=self._root.own_child(folder)
        )
        self._root.publish_text(f"{folder}/_buckets", str(num_buckets))
        return self._sizes(folder)


def _get_version_path(number: int) -> str:
    return f"versions/v{number:012d}.json"


def _get_catalog_name(folder: str) -> str:
    return f"requestlake_{folder.rpartition('=')[2]}"


def _get_parent_path(name: str) -> str:
    return name.rpartition("/")[0]


def _partition(name: str) -> str:
    return unquote(name.split("/")[2].partition("=")[2])
