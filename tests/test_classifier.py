"""Tests for the classifier: convergence, leakage-free splits, sampling and model persistence."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from requestlake.errors import NoDataError
from requestlake.frames import create_local_df
from requestlake.operators.classifier import BROADCAST_WEIGHTS, fit_classifier
from requestlake.operators.sampling import uniform_sample
from requestlake.operators.scoring import predict
from requestlake.operators.training import (
    TrainingSet,
    TrainingSettings,
    filter_trainable_rows,
)
from requestlake.plans.enrich import run_enrichment
from requestlake.queries import modeling
from requestlake.sources.models import ModelFolder
from tests.support import (
    LARGE_SCALE_SETTINGS,
    configured,
    collect_dicts,
    expected,
    make_requests_df,
    collect_sorted_tuples,
)

WORDS_BY_LABEL = {
    "A": ("loud", "party", "street"),
    "B": ("hole", "street", "lamp"),
    "C": ("heat", "lamp"),
}
SOLVER_SETTINGS = {
    "broadcast": {},
    "many_tasks": {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "24"},
    "sharded": {BROADCAST_WEIGHTS.name: "10"},
}


class DenseReferenceSolver:
    """Reference logistic regression on dense TF-IDF features, solved with Newton-CG."""

    def __init__(self, rows, c=1.0, balanced=False):
        self.counts = Counter(rows)
        self.labels = sorted({label for _, label in rows})
        doc_freq = Counter(
            term for text, _ in rows for term in set(self.terms_of(text))
        )
        self.idf = {
            term: math.log((1 + len(rows)) / (1 + n)) + 1
            for term, n in doc_freq.items()
            if n >= 5
        }
        class_counts = Counter(label for _, label in rows)
        class_weights = {
            k: len(rows) / len(class_counts) / n if balanced else 1
            for k, n in class_counts.items()
        }
        self.x = np.array([self.features(text) for text, _ in self.counts])
        self.y = np.eye(len(class_counts))[
            [self.labels.index(label) for _, label in self.counts]
        ]
        self.cost = np.array(
            [c * n * class_weights[label] for (_, label), n in self.counts.items()]
        )

    @staticmethod
    def terms_of(text):
        words = re.findall(r"\w\w+", text.lower())
        return Counter(words + [" ".join(pair) for pair in pairwise(words)])

    def features(self, text):
        term_counts = self.terms_of(text)
        tfidf = np.array([term_counts[term] * idf for term, idf in self.idf.items()])
        return np.append(tfidf / (np.linalg.norm(tfidf) or 1), 1)

    def matrix(self, weight_table):
        weights = {
            (label, term): weight
            for label, term, weight in collect_sorted_tuples(weight_table)
        }
        assert len(weights) == len(self.labels) * (len(self.idf) + 1)
        return np.array(
            [[weights[k, term] for k in self.labels] for term in [*self.idf, ""]]
        )

    def log_probabilities(self, w):
        scores = self.x @ w
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    def objective(self, w):
        loss = -(self.y * self.log_probabilities(w)).sum(axis=1)
        return (w[:-1] ** 2).sum() / 2 + self.cost @ loss

    def minimizer(self):
        w = np.zeros((self.x.shape[1], len(self.labels)))
        for _ in range(25):
            step = self._newton_step(w)
            while (
                self.objective(w + step) > self.objective(w)
                and np.abs(step).max() > 1e-12
            ):
                step /= 2
            w += step
        return w

    def _newton_step(self, w):
        p = np.exp(self.log_probabilities(w))
        trainable_mask = np.array([0, 1]) if len(self.labels) == 2 else 1
        penalty_mask = np.append(np.ones(len(self.idf)), 0)[:, None]

        def backpropagate(score_grad, v):
            return (
                self.x.T @ (self.cost[:, None] * score_grad) + penalty_mask * v
            ) * trainable_mask

        step = np.zeros_like(w)
        residual = -backpropagate(p - self.y, w)
        direction = residual.copy()
        for _ in range(40):
            if (residual_sq_norm := (residual**2).sum()) < 1e-12:
                break
            score_delta = self.x @ direction
            hessian_product = backpropagate(
                p * (score_delta - (p * score_delta).sum(axis=1, keepdims=True)),
                direction,
            )
            step_size = residual_sq_norm / (direction * hessian_product).sum()
            step += step_size * direction
            residual -= step_size * hessian_product
            direction = residual + (residual**2).sum() / residual_sq_norm * direction
        return step


def generate_labelled_rows(labels):
    rng = random.Random(3)
    sampled_labels = rng.choices(labels, weights=(8, 3, 1)[: len(labels)], k=400)
    rows = [
        (" ".join(rng.choices(WORDS_BY_LABEL[label], k=2)), label)
        for label in sampled_labels
    ]
    return [*rows, ("? !", labels[0]), ("unheard of", labels[-1])]


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, label string")


@pytest.fixture(scope="module")
def rows(small):
    """Return the labelled rows of the small dataset, computed by the reference SQL."""
    complaint_types = dict(
        collect_sorted_tuples(
            expected(small, "training_rows"), "unique_key", "complaint_type_norm"
        )
    )
    return [
        {**r, "type": complaint_types[r["unique_key"]]}
        for r in collect_dicts(expected(small, "training_set"))
    ]


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def compute_baseline_matches(train, test):
    counts = Counter((row["type"], row["label"]) for row in train)
    majority_label_by_type = dict(
        sorted(counts, key=lambda pair: (-counts[pair], pair), reverse=True)
    )
    return np.array(
        [majority_label_by_type.get(row["type"]) == row["label"] for row in test]
    )


@pytest.mark.parametrize(
    ("labels", "c", "balanced", "solver"),
    [
        ("ABC", 1.0, False, "broadcast"),
        ("AB", 10.0, False, "broadcast"),
        ("ABC", 0.1, True, "broadcast"),
        ("ABC", 0.1, False, "many_tasks"),
        ("ABC", 1.0, True, "sharded"),
        ("AB", 0.1, False, "sharded"),
    ],
)
def test_fit_converges_to_reference_minimum(spark, labels, c, balanced, solver):
    rows = generate_labelled_rows(labels)
    with configured(spark, SOLVER_SETTINGS[solver]):
        model = fit_classifier(
            make_labelled_df(spark, rows), TrainingSettings(c=c), balanced
        )
    reference = DenseReferenceSolver(rows, c, balanced)
    weights = reference.matrix(model.weight_table())
    assert reference.objective(weights) == pytest.approx(
        reference.objective(reference.minimizer()), 1e-3
    )
    assert len(labels) > 2 or not weights[:, 0].any()


def test_saved_weights_are_optimal_on_full_training_set(spark, small, rows):
    reference = DenseReferenceSolver(
        [(row["text"], row["label"]) for row in filter_by_split(rows, "train")]
    )
    weights = reference.matrix(modeling.train_classifier(spark, small))
    assert reference.objective(weights) == pytest.approx(
        reference.objective(reference.minimizer()), 2e-3
    )


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        (generate_labelled_rows("A"), "A"),
        ([("one", "A"), ("two", "B"), ("three", "B")], "B"),
    ],
    ids=["one label", "no terms"],
)
def test_fit_handles_degenerate_training_data(spark, rows, wanted):
    texts_df = create_local_df(
        spark, [("1", "loud"), ("2", "")], "unique_key string, text string"
    )
    predictions_df = predict(texts_df, fit_classifier(make_labelled_df(spark, rows)))
    assert collect_sorted_tuples(predictions_df, "predicted_agency") == [(wanted,)] * 2


def test_sharded_solver_matches_broadcast_solver_after_few_iterations(spark):
    train_df = make_labelled_df(spark, generate_labelled_rows("ABC"))
    training_settings = TrainingSettings(max_iterations=4)
    broadcast_weights = collect_sorted_tuples(
        fit_classifier(train_df, training_settings).weight_table()
    )
    three_partition_settings = {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, SOLVER_SETTINGS["sharded"] | three_partition_settings):
        sharded_weights = collect_sorted_tuples(
            fit_classifier(train_df, training_settings).weight_table()
        )
    assert sharded_weights == [
        pytest.approx(row, abs=1e-9) for row in broadcast_weights
    ]


def test_sharded_solver_converges_on_full_training_set(spark, rows):
    examples = [(row["text"], row["label"]) for row in filter_by_split(rows, "train")]
    with configured(spark, {BROADCAST_WEIGHTS.name: "4000"}):
        model = fit_classifier(make_labelled_df(spark, examples))
    reference = DenseReferenceSolver(examples)
    weights = reference.matrix(model.weight_table())
    assert len(np.unique(weights.round(9))) > 4000
    assert reference.objective(weights) == pytest.approx(
        reference.objective(reference.minimizer()), 2e-3
    )


def test_fit_supports_high_cardinality_labels(spark):
    rows = spark.range(10_001).selectExpr("'loud' AS text", "string(id) AS label")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}):
        assert (
            len(fit_classifier(rows, TrainingSettings(max_iterations=0)).intercepts)
            == 10_001
        )


def test_classes_are_derived_from_training_months_only(spark):
    train = [("202501", "KEPT", 3), ("202501", "RARE", 2)]
    test = [("202503", "RARE", 9), ("202507", "NEW", 9)]
    requests = [
        {"file_month": month, "agency": agency, "complaint_type_norm": "X"}
        for month, agency, n in train + test
        for _ in range(n)
    ]
    untrainable_requests = [
        {"file_month": "202508", "agency": "KEPT"},
        {**requests[0], "agency": ""},
    ]
    rows = filter_trainable_rows(
        make_requests_df(spark, *requests, *untrainable_requests)
    )
    training_set = TrainingSet.of(rows, TrainingSettings(min_class_rows=3))
    assert (
        training_set.test_months,
        training_set.train_rows,
        training_set.test_rows,
    ) == (["202503", "202507"], 5, 18)
    assert set(collect_sorted_tuples(training_set.requests(), "agency", "label")) == {
        ("KEPT", "KEPT"),
        ("RARE", "OTHER"),
        ("NEW", "OTHER"),
    }


def test_sample_is_independent_of_partitioning_and_population_estimate(spark):
    keys_df = spark.range(5_000).selectExpr("CAST(id AS STRING) AS unique_key")
    sample = collect_sorted_tuples(uniform_sample(keys_df, 100, 5_000, seed=42))
    assert len(sample) == 100
    assert (
        collect_sorted_tuples(
            uniform_sample(keys_df.repartition(3), 100, 40_000, seed=42)
        )
        == sample
    )
    assert collect_sorted_tuples(uniform_sample(keys_df, 100, 5_000, seed=43)) != sample


def test_samples_have_exact_size_and_are_uniform(spark, small, rows):
    columns = ("unique_key", "file_month", "label")
    train = {
        tuple(row[name] for name in columns) for row in filter_by_split(rows, "train")
    }
    samples = defaultdict(list)
    for size, *row in collect_sorted_tuples(modeling.training_sample(spark, small)):
        samples[size].append(tuple(row))
    assert sorted(samples[300_000]) == sorted(train)
    assert len(set(samples[1_000]) & train) == len(samples[1_000]) == 1_000
    for column in (1, 2):
        sample_counts = Counter(row[column] for row in samples[1_000])
        for value, n in Counter(row[column] for row in train).items():
            expected_count = 1_000 * n / len(train)
            assert abs(sample_counts[value] - expected_count) <= 4 * math.sqrt(
                expected_count
            )


def make_monthly_requests(spark, test_agency=None):
    requests = [
        {"file_month": month, "agency": label, "complaint_type_norm": text}
        for month in ("202501", "202502", "202503")
        for text, label in generate_labelled_rows("ABC")
    ]
    if test_agency:
        test_overrides = {"agency": test_agency, "descriptor_norm": "never trained on"}
        requests = [
            r if r["file_month"] == "202501" else {**r, **test_overrides}
            for r in requests
        ]
    return make_requests_df(spark, *requests)


def test_model_round_trips_and_partial_saves_are_ignored(spark, tmp_path):
    (tmp_path / "agency_model_99990101T000000Z" / "terms").mkdir(parents=True)
    fitted_model = fit_classifier(make_labelled_df(spark, generate_labelled_rows("AB")))
    ModelFolder(spark, tmp_path).save(fitted_model)
    loaded_model = ModelFolder(spark, tmp_path).latest()
    assert collect_sorted_tuples(loaded_model.weight_table()) == collect_sorted_tuples(
        fitted_model.weight_table()
    )


def test_enrichment_without_training_months_raises_no_data_error(spark, folder):
    with pytest.raises(NoDataError):
        run_enrichment(
            make_monthly_requests(spark).filter("file_month > '202501'"), folder, folder
        )
