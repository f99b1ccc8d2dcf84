"""Tests for versioned and bucketed tables, shared scratch storage and timestamped file names."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from requestlake.errors import ConcurrentWriteError, MissingScratchDirError
from requestlake.frames import create_local_df
from requestlake.scratch import ScratchSpace
from requestlake.session import get_shared_folder
from requestlake.sources import files as folders
from requestlake.sources import tables
from requestlake.sources.files import HadoopFolder
from requestlake.sources.tables import BucketedTable, VersionedTable
from tests.support import (
    configured,
    hash_files,
    get_physical_plan,
    collect_sorted_tuples,
)

SCHEMA = "key string, value int, part string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, folder, rows):
    versioned_table = VersionedTable(spark, folder, SCHEMA, ("part",), key="key")
    versioned_table.append(rows(("a", 1, "01"), ("b", 2, "02")), {"seen": 1})
    return versioned_table


def test_new_table_is_empty(spark, folder):
    table = VersionedTable(spark, folder, SCHEMA)
    assert (table.exists(), table.notes(), table.read().collect()) == (False, {}, [])


def test_overwrite_preserves_existing_files_and_snapshots(table, folder, rows):
    snapshot_df = table.read()
    hashes_before = hash_files(folder)
    table.overwrite(table.read().withColumn("value", F.col("value") * 10), {"other": 2})
    assert collect_sorted_tuples(table.read()) == [("a", 10, "01"), ("b", 20, "02")]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1, "01"), ("b", 2, "02")]
    assert hashes_before.items() <= hash_files(folder).items()
    assert table.notes() == {"seen": 1, "other": 2}
    assert len(table.unused_files()) == 2


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = table.read().withColumn(
        "value", F.raise_error(F.col("key")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df, {"seen": 2})
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (2,)]
    assert table.notes() == {"seen": 1}


def test_replace_partitions_clears_partitions_without_new_rows(table, rows):
    table.append(rows(("c", 3, "a/b=%c*")))
    table.replace_partitions(rows(("d", 4, "02")), ["01", "a/b=%c*"])
    assert collect_sorted_tuples(table.read()) == [("b", 2, "02"), ("d", 4, "02")]


def test_merge_rewrites_only_files_with_changed_keys(table, rows):
    def sum_by_key(df):
        return df.groupBy("key").agg(
            F.sum("value").alias("value"), F.max("part").alias("part")
        )

    unaffected_files = table.read(["02"]).inputFiles()
    table.merge(rows(("a", 5, "03"), ("a", 1, "03"), ("c", 1, "01")), sum_by_key)
    assert collect_sorted_tuples(table.read()) == [
        ("a", 7, "03"),
        ("b", 2, "02"),
        ("c", 1, "01"),
    ]
    assert table.read(["02"]).inputFiles() == unaffected_files


def test_compaction_preserves_rows_and_reduces_file_count(table, rows):
    table.append(rows(("c", 3, "01"), ("d", 4, "01")))
    rows_before = collect_sorted_tuples(table.read())
    table.compact()
    assert collect_sorted_tuples(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 2


def test_outlier_keys_do_not_defeat_file_pruning_after_compaction(spark, folder, rows):
    table = VersionedTable(spark, folder, SCHEMA, key="key")
    with configured(spark, {tables.FILE_BYTES.name: "12000"}):
        for batch in range(8):
            keys = ["", *(f"{batch}{n:03}" for n in range(150))]
            table.append(
                rows(*((key, n, "x") for n, key in enumerate(keys))).coalesce(1)
            )
            table.compact(with_neighbors=True)
    assert len(table.files_within([("0001", "0001")])) == 1
    assert table.read().count() == 8 * 151


def test_new_reader_loads_state_from_latest_log_checkpoint(
    spark, folder, rows, monkeypatch
):
    monkeypatch.setattr(tables, "_VERSIONS_PER_LISTING", 3)
    writer = VersionedTable(spark, folder, SCHEMA, ("part",))
    for n in range(8):
        writer.replace_partitions(
            rows(("a", n, str(n % 4))), [str(n % 4)], {f"note {n}": n}
        )
        reader = VersionedTable(spark, folder, SCHEMA, ("part",))
        assert (set(reader.files()), len(reader.notes())) == (
            set(writer.files()),
            n + 1,
        )
    assert collect_sorted_tuples(reader.read(), "value") == [(4,), (5,), (6,), (7,)]


def test_expire_deletes_only_unreferenced_files_from_current_run(
    table, rows, monkeypatch
):
    monkeypatch.setattr(folders, "_OWN_FOLDERS", set())
    table.overwrite(rows(("c", 3, "01")))
    previous_run_files = table.unused_files()
    table.overwrite(rows(("d", 4, "01")))
    table.expire()
    assert table.unused_files() == previous_run_files != []
    assert collect_sorted_tuples(table.read()) == [("d", 4, "01")]


def test_scratch_tables_are_deleted_on_context_exit_after_error(spark, rows):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        stored_df = scratch.store(rows(("a", 1, "01")))
        paths = [Path(name.removeprefix("file:")) for name in stored_df.inputFiles()]
        assert (
            collect_sorted_tuples(stored_df) == [("a", 1, "01")] and paths[0].exists()
        )
        raise ZeroDivisionError
    assert not paths[0].parent.parent.exists()
    assert Path(get_shared_folder(spark).removeprefix("file:")).exists()


def test_bucketed_join_avoids_shuffle_after_catalog_reset(spark, folder, rows):
    left, right = (
        BucketedTable(spark, f"{folder}/it's {side}", SCHEMA, "key") for side in "lr"
    )
    left.overwrite(rows(*((str(key), key, "l") for key in range(40))))
    right.overwrite(rows(*((str(key), key, "r") for key in range(20, 60))))
    for entry in spark.sql("SHOW TABLES LIKE 'requestlake_w*'").collect():
        spark.sql(f"DROP TABLE {entry.tableName}")
    joined_df = left.read().join(right.read().hint("merge"), "key")
    assert "Exchange" not in get_physical_plan(joined_df)
    assert joined_df.count() == 20
    assert len(left.files()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    with pytest.raises(PySparkException, match="key is repeated"):
        left.overwrite(rows(("a", 1, "l"), ("a", 2, "l")))


def test_timestamped_names_are_unique_and_write_once(spark, folder):
    hadoop_folder = HadoopFolder(spark, folder)
    names = []
    for _ in range(3):
        names.append(hadoop_folder.stamped_name("note", ".txt"))
        hadoop_folder.publish_text(names[-1], "é")
    assert names == sorted(set(names)) == hadoop_folder.glob("note_*")
    with pytest.raises(ConcurrentWriteError):
        hadoop_folder.publish_text(names[0], "other")
    assert hadoop_folder.read_text(names[0]) == "é"


def make_mock_session(master, checkpoint_dir):
    checkpoint_dir_calls = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dir_calls.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        checkpoint_dir_calls,
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dir_calls = make_mock_session("yarn", "hdfs:///shared/")
    assert (get_shared_folder(session), checkpoint_dir_calls) == (
        "hdfs:///shared",
        ["hdfs:///shared/"],
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_mock_session("local[2]", None)[0])).is_dir()
    with pytest.raises(MissingScratchDirError):
        get_shared_folder(make_mock_session("yarn", None)[0])
