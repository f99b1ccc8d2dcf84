"""Synthetic test dataset with ties, boundary values, skewed keys and malformed records."""

import json
import random
from datetime import datetime, timedelta

from tests.support import write_dataset

FIRST_DAY = datetime(2024, 12, 1)
NUM_DAYS = 256
LOW_VOLUME_DAYS = range(40, 80)

BOUNDARY_TIMESTAMPS = (
    "2025-03-09T02:30:00.000",
    "2024-11-03T01:30:00.000",
    "2024-08-12T00:00:00.000",
    "2024-08-11T23:59:59.999",
    "2025-08-12T00:00:00.000",
    "2025-04-01T00:00:00.000",
    "2025-03-31T23:59:59.999",
    "2025-07-20T09:00:00.000",
    "2025-07-20T09:00:00.001",
    "2024-02-29T12:00:00.000",
)
MALFORMED_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025-02-30T00:00:00.000",
    "2025-03-01T24:00:00.000",
    "2025-03-01T23:59:60.000",
    "2025-03-01T10:00:00",
    "2025-03-01 10:00:00.000",
    "2025-03-01T10:00:00.000Z",
    "2025-03-01T10:00:00.000\n",
    " 2025-03-01T10:00:00.000",
    "0000-01-01T00:00:00.000",
    "2025",
)
EDGE_CASE_LATITUDES = (
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "40,7",
    "40.7d",
    "0",
    "40.4",
    "41",
    "4.07e1",
)
EDGE_CASE_LONGITUDES = (None, "west", "-74.3", "-73.6", "-73.59999", " -73.9 ", "73.9")
EDGE_CASE_AGENCIES = (None, "", " ", "road", "ROAD ", "OTHER", "ÉCO", "𝐀", "Ａ")
EDGE_CASE_ZIPS = (None, "123", "00123\n", "١٢٣٤٥", "00007")
EDGE_CASE_TEXTS = (None, "", " ", "N/A", " n/a\t", "none", "Unspecified", "x", "- ! -")

# Maps each complaint type to the agencies it is routed to.
AGENCIES_BY_COMPLAINT_TYPE = {
    "Loud Music": ("CALM",),
    "Pothole": ("ROAD",),
    "Broken Lamp": ("ROAD", "ROAD", "CALM"),
    "Broken Lamps": ("ROAD",),
    "Straße gesperrt": ("ROAD",),
    "No Heat": ("HOME",),
    "Шум ночью": ("CALM", "HOME"),
    "Stray Goat": ("PETS", "CALM"),
}
DESCRIPTORS = (
    "Rear Lot",
    "Rear Lots",
    "rear\u00a0 lot",
    "loud loud LOUD",
    "噪音 很大",
    "Zone_7 b 42",
)


def write_edge_case_dataset(output_dir, seed=7):
    rng = random.Random(seed)
    raw_requests = _generate_raw_requests(rng)
    keys = sorted({record.get("unique_key") for record in raw_requests} - {None})
    return write_dataset(
        output_dir,
        raw_requests=raw_requests,
        portal_requests=_generate_portal_requests(rng, raw_requests),
        landed_files=_generate_landed_files(rng),
        past_predictions=_generate_past_predictions(rng, keys),
        pull_ranges=_generate_pull_ranges(rng),
        **_models(rng),
    )


def _format_timestamp(timestamp):
    return timestamp.isoformat(timespec="milliseconds")


def _random_timestamp(rng):
    day = rng.choice([day for day in range(NUM_DAYS) if day not in LOW_VOLUME_DAYS])
    jitter = timedelta(milliseconds=rng.choice((0, 0, 0, 1, 754_321)))
    return FIRST_DAY + timedelta(days=day, hours=rng.randrange(24)) + jitter


def _maybe_inject_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_record(rng, hot_key="77"):
    created = _maybe_inject_edge_case(
        rng, 0.1, [datetime(2025, 5, 5, 5)], _random_timestamp(rng)
    )
    closed = created + timedelta(hours=rng.choice((-1, 0, 0.5, 1, 1.25, 2, 24, 720)))
    seasonal_type = "No Heat" if created.month in (12, 1, 2) else "Loud Music"
    complaint_type = _maybe_inject_edge_case(
        rng, 0.6, list(AGENCIES_BY_COMPLAINT_TYPE), seasonal_type
    )
    long_descriptor = " ".join(rng.choices(("pothole", "very", "loud", "lot"), k=400))
    descriptor = _maybe_inject_edge_case(
        rng, 0.002, [long_descriptor], rng.choice(DESCRIPTORS)
    )
    key = _maybe_inject_edge_case(rng, 0.33, [hot_key], str(rng.randrange(20_000)))
    latitude, longitude = _maybe_inject_edge_case(
        rng,
        0.35,
        [("40.70", "-73.9")],
        (f"{rng.gauss(40.7, 0.02):.3f}", f"{rng.gauss(-73.9, 0.02):.3f}"),
    )
    unnormalized_type = f"\u2003{complaint_type.lower().replace(' ', ' \n')} "
    return {
        "unique_key": _maybe_inject_edge_case(rng, 0.03, (None, "", " 77", "077"), key),
        "created_date": _maybe_inject_edge_case(
            rng,
            0.06,
            MALFORMED_TIMESTAMPS + BOUNDARY_TIMESTAMPS,
            _format_timestamp(created),
        ),
        "closed_date": _maybe_inject_edge_case(
            rng,
            0.15,
            MALFORMED_TIMESTAMPS + BOUNDARY_TIMESTAMPS,
            _format_timestamp(closed),
        ),
        "agency": _maybe_inject_edge_case(
            rng,
            0.06,
            EDGE_CASE_AGENCIES,
            rng.choice(AGENCIES_BY_COMPLAINT_TYPE[complaint_type]),
        ),
        "complaint_type": _maybe_inject_edge_case(
            rng, 0.1, (*EDGE_CASE_TEXTS, *[unnormalized_type] * 5), complaint_type
        ),
        "descriptor": _maybe_inject_edge_case(rng, 0.3, EDGE_CASE_TEXTS, descriptor),
        "borough": _maybe_inject_edge_case(
            rng, 0.1, (*EDGE_CASE_TEXTS, f"Pier {created.month}"), "Île Nord"
        ),
        "incident_zip": _maybe_inject_edge_case(rng, 0.2, EDGE_CASE_ZIPS, "00123"),
        "city": rng.choice(
            (None, "Old Harbor", "Old Harbour", "Olde Harbour", "Quay", "Quai")
        ),
        "status": rng.choice((None, "Closed", "closed\n", "In  Progress")),
        "latitude": _maybe_inject_edge_case(rng, 0.05, EDGE_CASE_LATITUDES, latitude),
        "longitude": _maybe_inject_edge_case(
            rng, 0.05, EDGE_CASE_LONGITUDES, longitude
        ),
    }


def _generate_raw_requests(rng):
    files = [
        (month, "A")
        for month in ("202412", "202501", "202503", "202504", "202505", "202507")
    ]
    records = [
        {
            **_generate_record(rng),
            "file_month": month,
            "source_file": f"311_{month}_{suffix}.json",
            "source_pos": position,
        }
        for month, suffix in [*files, ("202503", "B")]
        for position in range(1_100)
    ]
    records.append(
        {"file_month": "202508", "source_file": "311_202508_A.json", "source_pos": 0}
    )
    rng.shuffle(records)
    return records


def _generate_portal_requests(rng, raw_requests):
    rows = rng.sample(raw_requests, 2_000) + [
        _generate_record(rng, hot_key="78") for _ in range(3_000)
    ]
    rng.shuffle(rows)
    return [
        {
            **row,
            "row_id": row_id,
            "agency": _maybe_inject_edge_case(rng, 0.2, ["TENB"], row.get("agency")),
            "resolution_note": rng.choice((None, "", 'Said "done".\n')),
            "published_at": _random_timestamp(rng)
            + timedelta(microseconds=rng.choice((0, 7))),
            "updated_at": datetime(2025, rng.choice((3, 8)), 9, 2, 30),
        }
        for row_id, row in enumerate(rows, start=-5)
    ]


def _generate_landed_files(rng):
    def generate_body():
        records = [
            _generate_record(rng, hot_key="79") for _ in range(rng.randrange(1, 30))
        ]
        for record in records:
            record.pop(rng.choice(list(record)))
            record.update(
                rng.choice(
                    (
                        {},
                        {"unique_key": rng.randrange(30_000), "latitude": 40.75},
                        {
                            "Agency": 'say ": 5',
                            "place": {"city": "nested", "point": [1, 2]},
                        },
                        {"floor": -3, "note": None},
                    )
                )
            )
        json_options = {
            "indent": rng.choice((None, 2)),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps(records, **json_options)

    bodies = [generate_body() for _ in range(20)]
    malformed_bodies = ("", "{}", "null", "[1]", "[null]", "[[]]", "[{}] x", "[{}][{}]")
    bodies += ["[]", " [ ]\n", "[{}]"]
    bodies += [
        *malformed_bodies,
        bodies[0][:-1],
        bodies[1][:200],
        bodies[2][:-1] + ", 3]",
    ]
    file_names = [f"311_20250{i % 3 + 1}_{i:03d}.json" for i in range(len(bodies))]
    files = dict(zip(file_names, bodies, strict=True)) | {
        "311_202506_only_empty.json": "[]"
    }
    ignored_names = (
        "311_sample_1.json",
        "311_202501_1.json.bak",
        "311_202501_1.JSON",
        "notes.json",
    )
    files |= dict.fromkeys(ignored_names, generate_body())
    return [{"file_name": name, "body": body} for name, body in files.items()]


def _generate_past_predictions(rng, keys):
    labels_by_model = {
        "model_1": ("ROAD", "OTHER"),
        "model_2": ("CALM", "ROAD", "HOME", "NEVER", "OTHER"),
    }
    return [
        {"unique_key": key, "predicted_agency": rng.choice(labels), "model_file": model}
        for model, labels in labels_by_model.items()
        for key in [*keys, "no such request"]
        if rng.random() < 0.8
    ]


def _generate_pull_ranges(rng):
    bounds = [(_random_timestamp(rng), _random_timestamp(rng)) for _ in range(8)]
    hot_timestamp = datetime(2025, 5, 5, 5)
    bounds += [
        bounds[0],
        (None, hot_timestamp),
        (hot_timestamp, None),
        (hot_timestamp, hot_timestamp),
        (hot_timestamp, hot_timestamp + timedelta(microseconds=1)),
        (hot_timestamp + timedelta(microseconds=1), datetime(2025, 6, 1)),
        (datetime(2025, 3, 9, 2, 30), hot_timestamp),
        (datetime(2020, 1, 31), datetime(2020, 3, 1, 0, 0, 1)),
    ]
    return [
        {"range_id": range_id, "range_start": start, "range_end": end}
        for range_id, (start, end) in enumerate(bounds)
    ]


def _models(rng):
    """Generate model tables: model_a has no terms; model_c has two tied classes and missing values."""
    labels = ["CALM", "HOME", "OTHER", "ROAD"]
    terms = ("loud", "music", "loud loud", "pothole", "strasse", "шум", "rear lot")
    terms += ("lamp", "broken")

    def generate_weights():
        tied, other, road = (round(rng.gauss(0, 6), 1) for _ in range(3))
        return [tied, tied, rng.choice((other, None)), road][: rng.choice((2, 4, 4))]

    return {
        "saved_models": [
            {
                "model_file": "model_c",
                "class_labels": labels,
                "intercepts": [0.0, None, -0.5],
            },
            {
                "model_file": "model_a",
                "class_labels": ["OTHER", "ROAD"],
                "intercepts": [0.0, 0.1],
            },
            {
                "model_file": "model_b",
                "class_labels": labels,
                "intercepts": [0.1, 0.3, 0.2, 0.0],
            },
        ],
        "model_terms": [
            {
                "model_file": model,
                "term": term,
                "idf": rng.uniform(1, 5),
                "weights": generate_weights(),
            }
            for model in ("model_b", "model_c", "model_never_saved")
            for term in terms
        ],
    }
