"""Training data for the agency classifier, with a time-based split that mirrors production use."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.functions.numbers import total
from requestlake.functions.text import complaint_text
from requestlake.operators.features import MIN_DOC_FREQUENCY, deduplicate_texts
from requestlake.operators.joins import LookupTable
from requestlake.operators.sampling import uniform_sample
from requestlake.session import checkpointed

OTHER = "OTHER"
TRAIN, TEST = "train", "test"

_STALL_ITERATIONS = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Data selection settings and hyperparameters for the classifier.

    ``c`` is the inverse L2 regularization strength: the weight of the summed log loss relative to
    half the squared norm of the weights. Training stops when the relative decrease in that
    objective over ten iterations is less than ``tolerance``.
    """

    test_months: int = 2
    min_class_rows: int = 1_000
    sample_rows: int = 300_000
    seed: int = 42
    min_term_rows: int = MIN_DOC_FREQUENCY
    c: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 5e-4

    def is_fit_done(
        self, loss_history: Sequence[float], squared_grad_norm: float, penalty: float
    ) -> bool:
        """Return whether training has stalled, converged or reached the iteration limit."""
        min_improvement = self.tolerance * loss_history[-1]
        stalled = any(
            loss - loss_history[-1] < min_improvement
            for loss in loss_history[:-_STALL_ITERATIONS]
        )
        # The L2 penalty makes the objective strongly convex, so the gradient bounds the optimality gap.
        converged = squared_grad_norm / (2 * penalty) <= min_improvement
        return stalled or converged or len(loss_history) > self.max_iterations


DEFAULT_SETTINGS = TrainingSettings()


def has_agency() -> Column:
    """Return whether a request has an agency. Only null and the empty string count as missing."""
    return F.coalesce("agency", F.lit("")) != ""


def filter_trainable_rows(requests: DataFrame) -> DataFrame:
    """Keep requests that have both an agency label and non-empty text."""
    text = complaint_text().alias("text")
    return (
        requests.filter(has_agency())
        .select("unique_key", "file_month", "agency", "complaint_type_norm", text)
        .filter(F.col("text") != "")
    )


class TrainingSet:
    """Trainable rows, with the latest months held out and rare agencies grouped into ``OTHER``.

    ``examples`` are the rows deduplicated by month, agency, complaint type and text, with their
    count in ``n``. They are computed once and are sufficient for fitting and evaluation. The
    original rows are only rescanned for per-request output and for sampling.
    """

    def __init__(
        self,
        rows: DataFrame,
        examples: DataFrame,
        month_rows: dict[str, int],
        test_months: Collection[str],
        settings: TrainingSettings,
    ):
        self.spark = rows.sparkSession
        self._rows = rows
        self._examples = examples
        self.month_rows = month_rows
        self.test_months = sorted(test_months)
        self.train_months = sorted(set(month_rows) - set(test_months))
        self.train_rows = sum(month_rows[month] for month in self.train_months)
        self.test_rows = sum(month_rows[month] for month in self.test_months)
        self.settings = settings

    @classmethod
    def of(
        cls, rows: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
    ) -> "TrainingSet":
        """Split the output of ``filter_trainable_rows``, holding out its latest months."""
        examples = checkpointed(
            deduplicate_texts(rows, "file_month", "agency", "complaint_type_norm")
        )
        month_rows = dict(examples.groupBy("file_month").sum("n").collect())
        test_months = sorted(month_rows, reverse=True)[: settings.test_months]
        return cls(rows, examples, month_rows, test_months, settings)

    def as_of(self, test_month: str) -> "TrainingSet":
        """Return a training set that holds out ``test_month`` and excludes all later months."""
        in_range = F.col("file_month") <= test_month
        month_rows = {
            month: n for month, n in self.month_rows.items() if month <= test_month
        }
        rows = self._rows.filter(in_range)
        examples = self._examples.filter(in_range)
        return TrainingSet(rows, examples, month_rows, [test_month], self.settings)

    def split(self) -> Column:
        """Return the ``split`` column, which assigns rows to train or test by ``file_month``."""
        is_test = F.col("file_month").isin(*self.test_months)
        return F.when(is_test, TEST).otherwise(TRAIN).alias("split")

    def classes(self) -> DataFrame:
        """Count each agency's rows per split, and flag whether it is kept as its own class."""

        def count_rows(split: str) -> Column:
            return total(F.when(self.split() == split, F.col("n"))).alias(
                f"{split}_rows"
            )

        has_min_rows = F.col("train_rows") >= self.settings.min_class_rows
        return (
            self._examples.groupBy("agency")
            .agg(count_rows(TRAIN), count_rows(TEST))
            .withColumns(
                {
                    "kept": has_min_rows,
                    "label": F.when(has_min_rows, F.col("agency")).otherwise(OTHER),
                }
            )
        )

    def examples(self, split: str | None = None) -> DataFrame:
        """Return the deduplicated rows of one or both splits, with ``split`` and ``label``."""
        return self._labelled(self._examples, split, spread_by="text")

    def requests(self, split: str | None = None) -> DataFrame:
        """Return the per-request rows of one or both splits, with ``split`` and ``label``."""
        return self._labelled(self._rows, split, spread_by="unique_key")

    def sample(self, size: int) -> DataFrame:
        """Draw a deterministic uniform sample of the training rows."""
        return uniform_sample(
            self.requests(TRAIN), size, self.train_rows, self.settings.seed
        )

    def sampled_examples(self) -> DataFrame:
        """Return the training data, downsampled if it exceeds ``settings.sample_rows`` rows."""
        if self.train_rows <= self.settings.sample_rows:
            return self.examples(TRAIN)
        return self.sample(self.settings.sample_rows)

    @cached_property
    def _kept_labels(self) -> LookupTable:
        row_count = (F.col("train_rows") + F.col("test_rows")).alias("n")
        agency_labels = self.classes().select("agency", "kept", "label", row_count)
        return LookupTable(agency_labels, ["agency"], wanted=F.col("kept"))

    def _labelled(
        self, rows: DataFrame, split: str | None, spread_by: str
    ) -> DataFrame:
        rows = rows.select("*", self.split())
        if split is not None:
            rows = rows.filter(F.col("split") == split)
        labelled = self._kept_labels.attach(rows, [spread_by], how="left")
        return labelled.select(
            *rows.columns, F.coalesce("label", F.lit(OTHER)).alias("label")
        )
