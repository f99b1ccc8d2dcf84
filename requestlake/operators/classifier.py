"""Agency classifier training: TF-IDF and L2-regularized logistic regression."""

import pickle
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.errors import NoDataError
from requestlake.functions.numbers import total
from requestlake.operators.features import (
    deduplicate_texts,
    build_unit_vectors,
    build_vocabulary,
)
from requestlake.operators.fitting.lbfgs import INTERCEPT_FEATURE, Shard, minimize
from requestlake.operators.fitting.log_loss import pack
from requestlake.operators.fitting.passes import (
    BroadcastPoint,
    Objective,
    ShuffledPoint,
)
from requestlake.operators.scoring import AgencyModel
from requestlake.operators.training import DEFAULT_SETTINGS, TrainingSettings
from requestlake.session import IntSetting, checkpointed

# Maximum number of weights (features x classes) to keep on the driver and broadcast to tasks.
# The optimizer stores about 60 values per weight and collects two per weight from each task in each
# pass, so larger models are sharded across the executors. Both modes take the same optimizer steps.
BROADCAST_WEIGHTS = IntSetting("spark.requestlake.broadcastWeights", 2**16)

# Target weights per partition, as a multiple of BROADCAST_WEIGHTS. Each partition gets its own
# shard, but partitions that have most of their features in common share one.
_SHARD_SIZE_FACTOR = 4
# Approximate cap on the input text per partition, regardless of the number of weights.
_TEXT_BYTES_PER_SHARD = 8 * 1024 * 1024


def fit_classifier(
    rows: DataFrame,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    balanced: bool = False,
) -> AgencyModel:
    """Fit the vocabulary, IDF and weights on rows with ``text``, ``label`` and optionally ``n``."""
    return TrainingProblem(rows, settings).solve(settings.c, balanced)


class TrainingProblem:
    """Training data vectorized once into feature blocks, reusable across regularization strengths.

    Rows with the same text and label are deduplicated into one weighted row. Terms that always
    co-occur, such as those of one long text, converge to equal weights, so ``m`` such terms are
    merged into one feature scaled by ``sqrt(m)``. Neither optimization changes the objective.
    """

    def __init__(self, rows: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS):
        self._spark = rows.sparkSession
        self._settings = settings
        examples = checkpointed(deduplicate_texts(rows, "label"))
        size_aggs = F.sum("n"), total(F.octet_length("text"))
        class_stats = (
            examples.groupBy("label").agg(*size_aggs).toArrow().sort_by("label")
        )
        if not class_stats.num_rows:
            raise NoDataError(
                "There are no train rows. The test months need earlier months."
            )
        self._labels = class_stats[0].to_pylist()
        self._class_rows = class_stats[1].to_numpy()
        label_index = F.array_position(F.lit(self._labels), F.col("label")) - 1
        examples = examples.withColumn("label", label_index.cast("int"))

        feature_window = Window.partitionBy("feature")
        self._terms = checkpointed(
            build_vocabulary(examples, settings.min_term_rows)
            .withColumn("feature", F.col("footprint").bitwiseOR(1))
            .withColumn("enlargement", F.sqrt(F.count("*").over(feature_window)))
            .withColumn("leads", F.col("term") == F.min("term").over(feature_window))
            .withColumn(
                "has_word", F.bool_or(~F.col("term").contains(" ")).over(feature_window)
            )
        )
        scaled_idf = (F.col("idf") * F.col("enlargement")).alias("idf")
        rarity = F.struct("has_word", "idf", "feature").alias("rarity")
        self._features = self._terms.filter("leads").select(
            "term", scaled_idf, "feature", rarity
        )
        vectors = build_unit_vectors(
            examples, self._features, "feature", F.max("rarity").alias("rarest")
        )

        feature_limit = max(
            BROADCAST_WEIGHTS.value(self._spark) // len(self._labels), 1
        )
        num_features = self._features.count()
        text_bytes = sum(class_stats[2].to_pylist())
        self._feature_count = num_features
        self._is_sharded = num_features >= feature_limit
        if self._is_sharded:
            shards_by_weights = num_features // (feature_limit * _SHARD_SIZE_FACTOR)
            num_shards = (
                max(1, shards_by_weights, text_bytes // _TEXT_BYTES_PER_SHARD) + 1
            )
            # Most features are rare unigrams and their bigrams. Range-partitioning texts by their
            # rarest word keeps these in one partition, so their weights are never shuffled.
            vectors = vectors.repartitionByRange(
                num_shards, "rarest.feature", "text_id"
            )
        vectors = vectors.select(
            "label",
            "n",
            F.array_append("coordinates", F.lit(INTERCEPT_FEATURE).cast("long")).alias(
                "features"
            ),
            F.array_append("weights", 1.0).alias("values"),
        )
        self._packed = checkpointed(vectors.mapInArrow(pack, "block binary"))

    def solve(self, c: float, balanced: bool = False) -> AgencyModel:
        """Minimize half the squared L2 norm of the weights plus ``c`` times the total log loss.

        With ``balanced``, rows are weighted so that every class contributes equally. With one or
        two labels, the weights of the first label stay at zero.
        """
        counts = self._class_rows
        class_weights = counts.mean() / counts if balanced else np.ones(len(counts))
        # The loss is averaged over the rows, so the penalty is divided by the row count.
        fitted = self._fit(
            Objective(class_weights / counts.sum(), 1 / (c * float(counts.sum())))
        )
        ((_, intercepts),) = fitted.filter(
            F.col("feature") == INTERCEPT_FEATURE
        ).collect()
        term_weights = F.transform(
            "weights", lambda weight: weight / F.col("enlargement")
        )
        terms = self._terms.join(fitted.hint("merge"), "feature").withColumn(
            "weights", term_weights
        )
        return AgencyModel(
            self._labels, intercepts, checkpointed(terms["term", "idf", "weights"])
        )

    def _fit(self, objective: Objective) -> DataFrame:
        blocks = self._packed.rdd.map(lambda row: pickle.loads(row.block))
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self._is_sharded:
                initial_point = ShuffledPoint.origin(
                    blocks, objective, self._feature_count + 1
                )
            else:
                feature_ids = (
                    self._features.select("feature").toArrow()["feature"].to_numpy()
                )
                shard = Shard.origin(
                    np.union1d(feature_ids, [INTERCEPT_FEATURE]), len(self._labels)
                )
                initial_point = BroadcastPoint(blocks, objective, shard)
            should_stop = partial(self._settings.is_fit_done, penalty=objective.penalty)
            return minimize(initial_point, should_stop).weight_table(self._spark)
        finally:
            blocks.unpersist()
