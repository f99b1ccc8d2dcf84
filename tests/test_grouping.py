"""Tests for connected components, spelling groups and hotspots against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from requestlake.frames import create_local_df
from requestlake.operators.components import connected_components
from requestlake.operators.spelling import SPELLING_FIELDS, group_spelling_variants
from requestlake.queries import audits, operations
from tests.support import (
    collect_dicts,
    expected,
    make_requests_df,
    collect_sorted_tuples,
)


def find_connected_components(nodes, is_adjacent):
    components = {node: {node} for node in nodes}
    for a, b in combinations(nodes, 2):
        if components[a] is not components[b] and is_adjacent(a, b):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[a], components[a]))
    return {frozenset(members) for members in components.values()}


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    diff_pos = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    return (
        diff_pos is None
        or a[diff_pos + 1 :] in (b[diff_pos + 1 :], b[diff_pos:])
        or a[diff_pos:] == b[diff_pos + 1 :]
    )


def brute_force_spelling_groups(requests, fields):
    rows = []
    for field in fields:
        counts = Counter(request[f"{field}_norm"] for request in requests)
        for group in find_connected_components(
            [value for value in counts if len(value) >= 8], one_edit_apart
        ):
            _, canonical = min((-counts[value], value) for value in group)
            rows += [
                (field, v, counts[v], canonical, len(group))
                for v in group
                if len(group) > 1
            ]
    return sorted(rows)


def test_long_chains_and_stars_become_one_component_each(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1000 + n) for n in range(50)]
        + [(-1, -1)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        connected_components(create_local_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1},
        set(range(301)),
        set(range(1000, 1050)),
    ]


def test_detects_single_edit_at_any_position_and_text_length(spark, as_if_large):
    rng, values = random.Random(5), []
    for length in (7, 8, 15, 16, 17, 32, 33, 255, 256, 257, 289, 290, 3_000):
        for edit_pos in {0, 15, 16, 17, length // 2, length - 1} & set(range(length)):
            for replacement in ("", "𝐀", "ÉÉ"):
                base = "".join(rng.choices("AB 噪", k=length))
                values += [base, base[:edit_pos] + replacement + base[edit_pos + 1 :]]
    values += ["A" * length for length in range(6, 40)]
    requests = [{"descriptor_norm": value} for value in values + values[::5]]
    actual_df = group_spelling_variants(
        make_requests_df(spark, *requests), ["descriptor"]
    )
    assert collect_sorted_tuples(actual_df) == brute_force_spelling_groups(
        requests, ["descriptor"]
    )


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_spelling_groups(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    expected_rows = brute_force_spelling_groups(
        collect_dicts(expected(folder, "clean_requests")), SPELLING_FIELDS
    )
    assert (
        collect_sorted_tuples(audits.category_spelling_groups(spark, folder))
        == expected_rows
        != []
    )


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_hotspots(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    cells = defaultdict(Counter)
    for row in collect_dicts(expected(folder, "clean_requests")):
        if not (row["flag_missing_coords"] or row["flag_out_of_bounds_coords"]):
            cell = math.floor(row["latitude"] * 200), math.floor(row["longitude"] * 200)
            cells[cell][row["complaint_type_norm"]] += 1
    mean_count = sum(type_counts.total() for type_counts in cells.values()) / len(cells)
    dense_cells = [
        cell
        for cell, type_counts in cells.items()
        if type_counts.total() >= 2 * mean_count
    ]

    expected_rows = []
    for hotspot in find_connected_components(
        dense_cells, lambda a, b: math.dist(a, b) < 2
    ):
        type_counts = sum((cells[cell] for cell in hotspot), Counter())
        _, top_type = min((-n, name) for name, n in type_counts.items())
        expected_rows.append(
            (*min(hotspot), len(hotspot), type_counts.total(), top_type)
        )
    assert (
        collect_sorted_tuples(operations.complaint_hotspots(spark, folder))
        == sorted(expected_rows)
        != []
    )
