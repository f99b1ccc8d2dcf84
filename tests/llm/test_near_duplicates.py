"""Compare the similarity join with a brute-force all-pairs reference."""

import random

import pytest

from requestlake.llm.near_duplicates import (
    drop_near_duplicates,
    add_link_counts,
    similarity_classes,
)
from requestlake.llm.shingles import SimilarityConfig
from requestlake.llm.token_groups import TokenGroupMatrix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    with_doc_ids,
    generate_text,
    collect_and_check_rows,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    configured,
    run_cases_concurrently,
    collect_sorted_tuples,
)


def brute_force_clusters(rows, config):
    """Map each row to its shingle count, its connected component's minimum ID and its link count."""
    shingle_sets = []
    for _, text in rows:
        words, width = (text or "").encode().lower().split(), config.shingle_words
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def are_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= config.percent * (len(a) + len(b) - overlap)

    neighbors = [
        {j for j, b in enumerate(shingle_sets) if are_similar(a, b)} - {i}
        for i, a in enumerate(shingle_sets)
    ]
    results = {}
    for index, row in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        results[row] = (
            len(shingle_sets[index]),
            min(ids, default=None),
            len(neighbors[index]),
        )
    return results


def make_edge_case_corpus():
    """Build a corpus with near-threshold clusters, a chain with dissimilar ends and tiny shingle sets."""
    rng = random.Random(5)
    base_text = generate_text("base", 120)
    chain_words = generate_text("chain", 400).split()
    variants = [mutate_text(base_text, n, n % 5) for n in range(70)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    shared_prefix_texts = [
        f"{generate_text('passage', 80)} {generate_text(n, 3 + n % 9)}"
        for n in range(40)
    ]
    short_texts = [
        " ".join(rng.choices("aAb", k=rng.randrange(25))) for _ in range(120)
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *short_texts,
        base_text.replace(" ", "\n\t"),
        "É x",
        "é x",
    ]
    rng.shuffle(texts)
    return with_doc_ids(*texts) + EDGE_CASE_ROWS


def check_classes(spark, case):
    (config, group_tokens), rows = case, make_edge_case_corpus()
    with configured(spark, LARGE_SCALE_SETTINGS):
        actual = collect_and_check_rows(
            similarity_classes(documents(spark, rows), config, group_tokens), rows
        )
    expected = brute_force_clusters(rows, config)
    for row in actual:
        assert (row["n_shingles"], row["component_id"]) == expected[
            row["doc_id"], row["text"]
        ][:2]


@pytest.fixture(scope="module")
def checks(request, spark):
    yield from run_cases_concurrently(request, spark, check_classes)


@pytest.mark.parametrize(
    "case",
    [
        (SimilarityConfig(3, 90), 65_536),
        (SimilarityConfig(3, 90), 500),
        (SimilarityConfig(5, 60), 300),
    ],
)
def test_classes_match_brute_force_connected_components(checks, case):
    checks[case].result()


def test_link_counts_match_brute_force(spark):
    rows = make_edge_case_corpus()
    config = SimilarityConfig()
    expected = brute_force_clusters(rows, config)
    for row in collect_and_check_rows(
        add_link_counts(documents(spark, rows), config, group_tokens=1000), rows
    ):
        assert row["n_links"] == expected[row["doc_id"], row["text"]][2]


def test_similarity_threshold_is_inclusive(spark):
    rows = with_doc_ids(
        *map(" ".join, ("abcdefghij", "abcdefghi", "klmnopqrs", "klmnopqr"))
    )
    result_df = similarity_classes(documents(spark, rows), SimilarityConfig(1, 90))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (4, text),
        (3, mutate_text(text, 1, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
    ]
    rows += [(8, ""), (9, "")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(deduplicated_df) == [
        rows[1],
        (7, other_text),
        (8, ""),
        (9, ""),
    ]


def test_large_cluster_needs_few_group_visits_per_document(spark, monkeypatch):
    visit_counts = []
    original_search = TokenGroupMatrix.search

    def counting_search(matrix, visits_df, *args):
        visit_counts.append(visits_df.select("set_id", "target").distinct().count())
        return original_search(matrix, visits_df, *args)

    monkeypatch.setattr(TokenGroupMatrix, "search", counting_search)
    base_text = generate_text("base", 150)
    rows = with_doc_ids(
        base_text, *(mutate_text(base_text, n, 1 + n % 3) for n in range(1500))
    )
    classes_df = similarity_classes(
        documents(spark, rows), SimilarityConfig(3, 90), group_tokens=4000
    )
    assert classes_df.filter("component_id = 0").count() > 1000
    assert sum(visit_counts) < 4 * len(rows)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percentage"):
        similarity_classes(documents(spark, []), SimilarityConfig(3, 0))
