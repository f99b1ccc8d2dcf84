"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from requestlake.frames import create_local_df
from requestlake.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    with_doc_ids,
    generate_text,
)
from tests.support import collect_dicts, collect_sorted_tuples

BENCHMARK_QUESTION = generate_text("question", 15)
# The password is a fake test value.
TEXT_WITH_SECRET = f"{generate_text(4, 60)} password=madeupmadeup {generate_text(5, 5)}"
ROWS = with_doc_ids(
    generate_text(0, 200),
    generate_text(0, 200),
    mutate_text(generate_text(0, 200), 1, 3),
    mutate_text(generate_text(0, 200), 2, 30),
    generate_text(1, 60).upper(),
    f"{generate_text(2, 60)} {BENCHMARK_QUESTION}, {generate_text(3, 9)}",
    TEXT_WITH_SECRET,
)
EXTRA_COLUMNS = ("n_words", "kept", "secrets", "given", "contaminated", "_copy")


@pytest.fixture
def dataset(spark, folder):
    def write_tables(rows):
        docs_df = documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs_df = docs_df.withColumns({name: F.lit("mine") for name in EXTRA_COLUMNS})
        docs_df.write.parquet(f"{folder}/documents.parquet")
        benchmark_df = create_local_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
        return folder

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, dataset):
    folder = dataset(ROWS + EDGE_CASE_ROWS)
    input_df = docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    edge_case_ids = [9005, 9006, 9006, 9007]
    expected_ids_by_stage = {
        "quality_rules": [None, 0, 1, 2, 3, 5, 6, 9005, *edge_case_ids],
        "near_duplicates": [None, 0, 3, 5, 6, *edge_case_ids],
        "decontamination": [None, 0, 3, 6, *edge_case_ids],
        "secret_scan": [None, 0, 3, 6, *edge_case_ids],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.schema == input_df.schema
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ] == expected_ids_by_stage[name]
    for row in collect_dicts(docs_df):
        assert row["n_chars"] == len(row["text"])
        assert {row[name] for name in EXTRA_COLUMNS} == {"mine"}
        assert ((row["doc_id"], row["text"]) in ROWS + EDGE_CASE_ROWS) == (
            row["doc_id"] != 6
        )


def test_outputs_token_ids_of_filtered_and_redacted_documents(spark, dataset):
    result = collect_dicts(corpus_pipeline.run(spark, dataset(ROWS)))
    decode = Vocabulary.load().encoding().decode
    redacted_text = TEXT_WITH_SECRET.replace("password=madeupmadeup", "[SECRET]")
    texts = {row["doc_id"]: decode(row["token_ids"]) for row in result}
    assert texts == {0: ROWS[0][1], 3: ROWS[3][1], 6: redacted_text}
    assert all(row["decodes_to_text"] for row in result)


def test_rerun_resumes_from_failed_stage(spark, dataset, monkeypatch):
    def failing_stage(session, docs_df, data_dir):
        return docs_df.filter(
            F.assert_true(F.col("doc_id") < 6, "stopped half way").isNull()
        )

    def run_pipeline(first_stage, last_stage, data_dir):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first_stage), ("last", last_stage)]
        )
        return corpus_pipeline.run(spark, data_dir, output=f"{folder}/output")

    folder = dataset(ROWS)
    with pytest.raises(PySparkException, match="stopped half way"):
        run_pipeline(corpus_pipeline.filter_by_quality, failing_stage, folder)
    resumed_df = run_pipeline(failing_stage, corpus_pipeline.tokenize, f"{folder}/")
    assert [doc_id for (doc_id,) in collect_sorted_tuples(resumed_df, "doc_id")] == [
        0,
        1,
        2,
        3,
        5,
        6,
    ]

    documents(spark, []).write.parquet(f"{folder}/other/documents.parquet")
    with pytest.raises(ValueError, match="another dataset"):
        run_pipeline(failing_stage, failing_stage, f"{folder}/other")


def test_null_and_empty_texts_pass_through_downstream_stages(spark, dataset):
    folder = dataset([(1, None), (2, "")])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert collect_sorted_tuples(
            stage(spark, docs_df, folder)
        ) == collect_sorted_tuples(docs_df)
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, folder)
    assert collect_sorted_tuples(encoded_df) == [(1, [], 0, True), (2, [], 0, True)]


def test_empty_corpus_returns_empty_result(spark, dataset):
    assert corpus_pipeline.run(spark, dataset([])).collect() == []
