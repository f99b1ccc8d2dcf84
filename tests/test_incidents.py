"""Tests for distinct key counts per incident session and their shuffle cost."""

import random
from datetime import datetime, timedelta

from requestlake.queries.streams import stream_incident_sessions
from tests import support

START = datetime(2025, 1, 15)


def dataset(folder, reports):
    rows = (
        {
            "unique_key": key,
            "incident_zip": "00123",
            "complaint_type": complaint_type,
            "created_date": (START + timedelta(hours=hours)).isoformat(
                timespec="milliseconds"
            ),
        }
        for complaint_type, key, hours in reports
    )
    return support.write_dataset(folder, portal_requests=rows)


def test_non_duplicate_keys_are_shuffled_only_once(spark, folder):
    # The keys are random, so shuffle compression cannot shrink them.
    keys = [random.Random(n).randbytes(512).hex() for n in range(1_000)]
    dataset(
        folder, (("Leak", key, n // 2 * 6 + n % 2 * 2) for n, key in enumerate(keys))
    )

    def check_report_counts():
        assert (
            support.collect_sorted_tuples(
                stream_incident_sessions(spark, folder), "reports"
            )
            == [(2,)] * 500
        )

    assert support.measure_shuffle_bytes(spark, check_report_counts) < 1.5 * sum(
        map(len, keys)
    )


def test_duplicate_key_is_counted_once_per_incident(spark, folder):
    reports_by_type = {
        "copies": [("a", 0), ("a", 0), ("a", 1.5), ("b", 3.5)],
        "alone": [("a", 0), ("a", 2), ("a", 4), (None, 4)],
        "all recur": [("c", 0), ("", 1), ("c", 2), ("", 4)],
        "apart": [("d", 0), ("e", 2), ("f", 4), ("e", 6), ("e", 8.5), ("g", 9)],
        None: [("h", 0), ("i", 0)],
    }
    dataset(
        folder,
        (
            (complaint_type, *report)
            for complaint_type, reports in reports_by_type.items()
            for report in reports
        ),
    )
    incidents = support.collect_sorted_tuples(stream_incident_sessions(spark, folder))
    hour = timedelta(hours=1)
    sessions = [
        (complaint_type, (start - START) / hour, (end - START) / hour, n)
        for _, complaint_type, start, end, n in incidents
    ]
    assert sessions == [
        ("ALL RECUR", 0, 4, 2),
        ("APART", 0, 6, 3),
        ("APART", 8.5, 9, 2),
        ("COPIES", 0, 3.5, 2),
    ]
