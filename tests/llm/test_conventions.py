"""Contract tests for all document operators: empty input and column handling."""

import pytest
from pyspark.sql import functions as F

from requestlake.frames import create_local_df
from requestlake.llm import bpe, quality
from requestlake.llm.decontamination import find_contamination
from requestlake.llm.license_training import train_license_model
from requestlake.llm.licenses import scan_licenses
from requestlake.llm.near_duplicates import similarity_classes
from requestlake.llm.personal_data import sanitize
from requestlake.llm.repeats import remove_repeats
from requestlake.llm.secret_scan import find_secrets
from requestlake.llm.vocabulary import Vocabulary
from tests.llm.corpora import documents, with_doc_ids, generate_text
from tests.support import collect_dicts, run_cases_concurrently


def against_one_item(docs):
    benchmark_df = create_local_df(
        docs.sparkSession, [(1, generate_text(1, 12))], "item_id long, text string"
    )
    return find_contamination(docs, benchmark_df)


OPERATORS = {
    "repeats": remove_repeats,
    "licenses": lambda docs: scan_licenses(docs, train_license_model(docs)),
    "quality": lambda docs: quality.apply_policy(quality.build_ledger(docs)),
    "personal_data": sanitize,
    "near_duplicates": similarity_classes,
    "decontamination": against_one_item,
    "secrets": lambda docs: find_secrets(docs, Vocabulary.load()),
    "bpe": lambda docs: bpe.round_trip(docs, Vocabulary.load()),
}
INTERNAL_COLUMN_NAMES = "n row_key _ROW_KEY _set_key _result _replacements _salt size words term a.b".split()


def check_conventions(spark, name):
    operator = OPERATORS[name]
    empty_df = operator(documents(spark, []))
    assert collect_dicts(empty_df) == []
    added_columns = [
        column for column in empty_df.columns if column not in ("doc_id", "text")
    ]

    # The email address and password are fake. The last text is deliberately invalid UTF-8.
    text = f"{generate_text(1, 90)} a@mail.example password=madeupmadeup.\nAll rights reserved."
    invalid_utf8_df = spark.sql(
        "SELECT 3L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text"
    )
    docs = documents(spark, with_doc_ids(text, text, None)).union(invalid_utf8_df)
    result_df = operator(
        docs.withColumns(
            {column: F.lit("mine") for column in added_columns + INTERNAL_COLUMN_NAMES}
        )
    )
    assert sorted(result_df.columns) == sorted(empty_df.columns + INTERNAL_COLUMN_NAMES)

    def collect_ordered(df):
        return [row.asDict() for row in df.orderBy("doc_id").collect()]

    passthrough_values = dict.fromkeys(INTERNAL_COLUMN_NAMES, "mine")
    assert collect_ordered(result_df) == [
        row | passthrough_values for row in collect_ordered(operator(docs))
    ]


@pytest.fixture(scope="module")
def checks(request, spark):
    yield from run_cases_concurrently(request, spark, check_conventions)


@pytest.mark.parametrize("case", OPERATORS)
def test_handles_empty_input_column_collisions_and_invalid_utf8(checks, case):
    checks[case].result()
