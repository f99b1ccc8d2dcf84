"""Tests for shuffle volume, output size and partition size of the jobs."""

import gzip
import json
from datetime import datetime
from hashlib import sha512
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from requestlake.operators.changes import get_latest_portal_requests, upsert_requests
from requestlake.operators.quality import get_rejected_records
from requestlake.operators.validation import claims, shuffle_without_redundant_norms
from requestlake.plans.ingest import ingest_trailing_year
from requestlake.plans.serve import run_serving
from requestlake.plans.validate import run_validation
from requestlake.queries import audits, ingestion, streams, validation
from requestlake.queries.dataset import Dataset
from requestlake.schemas import CLEAN_SCHEMA
from requestlake.session import TASK_BYTES, checkpointed, get_shared_folder
from requestlake.sources.clean_layer import CleanLayer
from requestlake.sources.portal import TablePortal
from requestlake.sources.raw_layer import RawLayer
from requestlake.sources.served import ServedTables
from requestlake.sources.tables import WRITE_OPTIONS
from tests import support

NOW = datetime(2025, 7, 20)
NUM_ROWS = 4_000
# Total size of all descriptors. They are pseudorandom, so shuffle compression cannot shrink them.
TEXT_BYTES = NUM_ROWS * 512


def noise(seed):
    return "".join(sha512(f"{seed} {part}".encode()).hexdigest() for part in range(4))


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    """Write wide records with distinct coordinates, then one duplicate key and one invalid date."""
    folder = tmp_path_factory.mktemp("wide")
    wide_records = (
        {"descriptor": noise(n), "latitude": f"40.7{n:04}"} for n in range(NUM_ROWS)
    )
    raw = support.make_raw_records(
        *wide_records, {"unique_key": "7"}, {"created_date": "junk"}
    )
    portal = [
        {**r, "row_id": r["source_pos"], "published_at": NOW, "updated_at": NOW}
        for r in raw
    ]
    model = {"model_file": "m", "class_labels": ["ROAD"], "intercepts": [0.0]}
    support.write_dataset(
        folder,
        raw_requests=raw,
        portal_requests=portal,
        saved_models=[model],
        past_predictions=[
            {**r, **model, "predicted_agency": "ROAD"} for r in raw[:NUM_ROWS]
        ],
    )
    for path in folder.glob("*_requests.parquet"):
        pq.write_table(pq.read_table(path), path, row_group_size=100)
    return str(folder)


@pytest.fixture
def data(spark, dataset):
    return Dataset(spark, dataset)


def test_validation_into_clean_layer_shuffles_only_duplicate_keys(spark, data, folder):
    def validate():
        return run_validation(data.raw(), f"{folder}/clean", f"{folder}/reports", NOW)

    for _ in range(2):
        assert support.measure_shuffle_bytes(spark, validate) < TEXT_BYTES / 4
    expected_df = claims(data.raw(), NOW).dropna(subset="created_date")
    support.assert_same_rows(
        CleanLayer(spark, f"{folder}/clean").requests(), expected_df
    )


def test_shuffle_without_redundant_norms_restores_normalized_values(spark):
    pairs = [
        ("quay", "QUAY"),
        (" a  b", "A B"),
        (None, ""),
        ("x", None),
        (None, None),
        ("ß", "SS"),
    ]
    input_df = support.make_df(
        spark, [{"city": a, "city_norm": b} for a, b in pairs], CLEAN_SCHEMA
    )
    support.assert_same_rows(
        shuffle_without_redundant_norms(input_df, lambda df: df.repartition(2)),
        input_df,
    )


def test_upsert_does_not_shuffle_bucketed_target(spark, data, folder):
    table = ServedTables(spark, folder).requests
    table.overwrite(data.clean())
    source_df = get_latest_portal_requests(data.portal().filter("row_id < 10"), NOW)
    merged_df = upsert_requests(table.read(), source_df)
    assert (
        support.measure_shuffle_bytes(spark, lambda: table.overwrite(merged_df))
        < TEXT_BYTES / 4
    )
    assert table.read().count() == NUM_ROWS


def test_serving_shuffles_each_text_once(spark, data, folder):
    requests = checkpointed(data.clean())
    models = data.models()
    table = ServedTables(spark, f"{folder}/bucketed").requests
    table.overwrite(requests)
    scoring_bytes = support.measure_shuffle_bytes(
        spark, lambda: run_serving(table.read(), models, folder)
    )
    total_bytes = support.measure_shuffle_bytes(
        spark, lambda: run_serving(requests, models, folder)
    )
    assert total_bytes - scoring_bytes < 1.7 * TEXT_BYTES


def test_finds_rejected_records_without_shuffling_valid_records(
    spark, data, as_if_large
):
    def check_rejected_records():
        assert support.collect_sorted_tuples(
            get_rejected_records(data.raw()), "claimed_pos"
        ) == [(None,), (7,)]

    assert support.measure_shuffle_bytes(spark, check_rejected_records) < TEXT_BYTES / 4


def read_gzipped_records(df):
    paths = (Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    contents = (gzip.decompress(path.read_bytes()) for path in paths)
    return [json.loads(line) for content in contents for line in content.splitlines()]


def test_stream_ingest_writes_compressed_json(spark, dataset):
    assert (
        len(read_gzipped_records(streams.stream_ingest(spark, dataset))) == NUM_ROWS + 1
    )


def test_few_key_conflicts_do_not_shuffle_whole_batch(spark, data, folder):
    layer = CleanLayer(spark, folder)
    batch_df = checkpointed(claims(data.raw(), NOW))
    layer.add(batch_df.filter("unique_key = '7'"))
    assert (
        support.measure_shuffle_bytes(spark, lambda: layer.contest(batch_df))
        < TEXT_BYTES / 4
    )
    assert layer.contest(batch_df).winners.count() == NUM_ROWS


@pytest.fixture
def cramped(spark):
    """Return a session with a single shuffle partition and a limit of 100 kB per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set(TASK_BYTES.name, 100_000)
    return session


def test_prediction_agreement_scales_shuffle_partitions_to_input_size(cramped, dataset):
    counts = streams.stream_prediction_agreement(cramped, dataset)
    assert support.collect_sorted_tuples(counts, "n_matching") == [(NUM_ROWS + 1,)]
    assert int(cramped.conf.get("spark.sql.shuffle.partitions")) > TEXT_BYTES / 100_000


def test_small_dataset_does_not_change_session_config(spark, dataset):
    original_conf = spark.conf.getAll
    Dataset(spark, dataset)
    assert spark.conf.getAll == original_conf


def test_land_raw_writes_compressed_json(spark, dataset):
    assert len(read_gzipped_records(ingestion.land_raw(spark, dataset))) == NUM_ROWS + 1


def test_stream_validation_shuffles_each_text_once(spark, dataset):
    shuffle_bytes = support.measure_shuffle_bytes(
        spark, lambda: streams.stream_validation(spark, dataset)
    )
    assert shuffle_bytes < 2 * TEXT_BYTES


def get_max_partition_rows(df):
    return max(
        n for _, n in checkpointed(df).groupBy(F.spark_partition_id()).count().collect()
    )


def test_deduplication_uses_small_partitions(cramped, dataset):
    assert (
        get_max_partition_rows(validation.drop_missing_required(cramped, dataset))
        < NUM_ROWS / 10
    )
    assert (
        get_max_partition_rows(validation.dedup_keep_first(cramped, dataset))
        < NUM_ROWS / 10
    )


def test_validation_uses_small_partitions(cramped, dataset):
    assert get_max_partition_rows(validation.validate(cramped, dataset)) < NUM_ROWS / 10


def test_trailing_year_ingest_writes_compressed_json(spark, dataset):
    records = read_gzipped_records(ingestion.ingest_trailing_year_job(spark, dataset))
    assert sorted(record["source_pos"] for record in records) == list(
        range(NUM_ROWS + 1)
    )


def test_ingest_compresses_intermediate_files_and_deletes_them_after_landing(
    spark, data, folder, monkeypatch
):
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    original_land = RawLayer.land
    file_sizes = {}

    def spy_land(layer, records, windows):
        input_files = {
            Path(unquote(urlparse(uri).path)) for uri in records.inputFiles()
        }
        for path in input_files | (
            set(checkpoint_dir.rglob("part-*")) - existing_files
        ):
            file_sizes[path] = path.stat().st_size
        original_land(layer, records, windows)

    monkeypatch.setattr(RawLayer, "land", spy_land)
    ingest_trailing_year(TablePortal(data.portal()), folder, NOW)
    assert 0 < sum(file_sizes.values()) < 0.75 * TEXT_BYTES
    assert not any(path.exists() for path in file_sizes)
    positions = support.collect_sorted_tuples(
        RawLayer(spark, folder).records(), "source_pos"
    )
    assert positions == [(position,) for position in range(NUM_ROWS + 1)]


def test_field_profiling_avoids_single_partition_shuffle(cramped, dataset):
    profile = audits.raw_field_profile(cramped, dataset)
    assert ", 1), ENSURE_REQUIREMENTS" not in support.get_physical_plan(profile)
    assert ("descriptor", NUM_ROWS + 1) in support.collect_sorted_tuples(
        profile, "field_name", "distinct_values"
    )


def test_raw_layer_reads_mixed_compressed_and_uncompressed_months(
    spark, data, folder, monkeypatch
):
    february_date = F.replace("created_date", F.lit("-01-"), F.lit("-02-"))
    portal = TablePortal(
        data.portal().union(data.portal().withColumn("created_date", february_date))
    )
    with monkeypatch.context() as patch:
        patch.setitem(WRITE_OPTIONS, "json", {})
        ingest_trailing_year(portal, folder, datetime(2025, 2, 1))
    ingest_trailing_year(portal, folder, NOW)
    layer = RawLayer(spark, folder)
    assert len(read_gzipped_records(layer.pulled(["202502"]))) == NUM_ROWS + 1
    assert layer.records().dropna(subset="unique_key").count() == 2 * (NUM_ROWS + 1)
