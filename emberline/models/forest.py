"""Random forest risk classifier. Each tree draws its bootstrap sample from the full training set."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from emberline.models.large_forest import LargeForest
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.operators.encoding import label_encode
from emberline.runtime.frames import (
    collect_bounded,
    create_local_df,
    get_existing_columns,
    translate,
)
from emberline.runtime.parallel import run_concurrently
from emberline.runtime.scratch import cached, get_scratch_root
from emberline.schema import FOREST_FEATURES, ID_COLUMN, RISK_COLUMN, SEED
from emberline.sources.files import read_json, write_json

MAX_CLASSES = 100

# MLlib's estimator caches over a kilobyte per row. Above this row count, LargeForest trains level by level instead,
# with the same hyperparameters but different random draws.
MAX_ESTIMATOR_ROWS = 160_000

# MLlib's sampling depends on partitioning, so the partition count is derived from the row count, never the cluster size.
MAX_TRAINING_PARTITIONS = 8
MIN_PARTITION_ROWS = 2_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training parameters.

    ``statistics_mb`` is the per-task memory budget for aggregating split statistics. The default suits the smallest
    executors; a higher value lets MLlib split more nodes per pass over the data. It has no effect above
    ``MAX_ESTIMATOR_ROWS``, where each pass adds a whole level.
    """

    trees: int = 100
    depth: int = 12
    min_rows_to_split: int = 10
    bins: int = 128
    statistics_mb: int = 32
    seed: int = SEED


def classifier_input(
    prepared_df: DataFrame,
    features: Sequence[str] = FOREST_FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the id, available features, risk level and ``keep`` columns, dropping incomplete rows.

    The default features include the measurement that defines the risk level (target leakage), so a forest trained
    on them mostly relearns that rule. Exclude the measurement to evaluate real predictive skill.
    """
    if RISK_COLUMN not in prepared_df.columns:
        raise ValueError(
            f"The prepared table has no {RISK_COLUMN} column; its input needs brightness or frp."
        )
    required_cols = [*get_existing_columns(prepared_df, features), RISK_COLUMN]
    return drop_incomplete_rows(prepared_df, required_cols).select(
        ID_COLUMN, *required_cols, *keep
    )


def encode_target(df: DataFrame, target: str = RISK_COLUMN) -> DataFrame:
    """Add ``label``, the index of the target among the sorted classes present in ``df``."""
    return label_encode(df, [target]).withColumnRenamed(f"{target}_enc", "label")


def _feature_array(features: Sequence[str]) -> Column:
    values = ", ".join(f"coalesce(double({name}), 0D)" for name in features)
    return expr(f"array({values})")


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(_feature_array(features)).alias("_features")


def _label(target: str, classes: Sequence[str]) -> Column:
    """Return the class index column. The class count in its metadata saves MLlib a pass and must be at least two."""
    class_to_index = {name: index for index, name in enumerate(classes)}
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    return translate(col(target), class_to_index, "double").alias(
        "_label", metadata=metadata
    )


def _choose_num_partitions(n_rows: int) -> int:
    return math.ceil(min(n_rows / MIN_PARTITION_ROWS, MAX_TRAINING_PARTITIONS))


def _estimator(n_features: int, settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        rawPredictionCol="_raw",
        probabilityCol="",
        predictionCol="",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        seed=settings.seed,
        maxMemoryInMB=settings.statistics_mb,
        # MLlib's minimum applies to each child, not the parent; requiring half per child enforces the parent minimum.
        minInstancesPerNode=math.ceil(settings.min_rows_to_split / 2),
        # MLlib stops splitting a node if its sampled features are constant, so sample at least two.
        featureSubsetStrategy=str(max(math.isqrt(n_features), 2)),
        # Caching node ids halves training time. Periodic checkpoints to the scratch directory truncate their lineage.
        cacheNodeIds=True,
        checkpointInterval=25,
    )


def _train_forests(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    sizes: dict[str, int],
    settings: ForestSettings,
    depths: Sequence[int],
) -> dict[int, RandomForestClassificationModel | LargeForest]:
    estimators = {
        depth: _estimator(len(features), replace(settings, depth=depth))
        for depth in depths
    }
    label, n_rows, models = _label(target, sorted(sizes)), sum(sizes.values()), {}
    if n_rows > MAX_ESTIMATOR_ROWS and (
        positive_depths := [depth for depth in depths if depth > 0]
    ):
        labelled_df = df.select(ID_COLUMN, *features, label)
        models = LargeForest.fit(
            estimators[max(depths)],
            labelled_df,
            features,
            n_rows,
            max(len(sizes), 2),
            positive_depths,
        )
    if remaining_depths := [depth for depth in estimators if depth not in models]:
        get_scratch_root(df.sparkSession)
        partitioned_df = df.select(ID_COLUMN, *features, target).repartition(
            _choose_num_partitions(n_rows), ID_COLUMN
        )
        with cached(
            partitioned_df.sortWithinPartitions(ID_COLUMN).select(
                _feature_vector(features), label
            )
        ) as examples:
            fit_jobs = [
                partial(estimators[depth].fit, examples) for depth in remaining_depths
            ]
            models.update(
                zip(remaining_depths, run_concurrently(df.sparkSession, fit_jobs))
            )
    return models


@dataclass(frozen=True)
class RiskForest:
    """A trained random forest with its feature names and per-class training counts.

    If the training set was empty, ``model`` is None and no row can be scored.
    """

    features: list[str]
    class_sizes: dict[str, int]
    settings: ForestSettings
    model: RandomForestClassificationModel | LargeForest | None

    @property
    def classes(self) -> list[str]:
        """The class names in alphabetical order, matching the label indices."""
        return sorted(self.class_sizes)

    @property
    def commonest_class(self) -> str | None:
        """The majority class, which serves as the no-skill baseline prediction."""
        return max(self.classes, key=self.class_sizes.get, default=None)

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        target: str = RISK_COLUMN,
        settings: ForestSettings = ForestSettings(),
    ) -> Self:
        """Train on a materialised table. All rows must be complete and have unique ids.

        The result is independent of row order and partitioning.
        """
        return cls.fit_depths(train, features, [settings.depth], target, settings)[0]

    @classmethod
    def fit_depths(
        cls,
        train: DataFrame,
        features: Sequence[str],
        depths: Sequence[int],
        target: str = RISK_COLUMN,
        settings: ForestSettings = ForestSettings(),
    ) -> list[Self]:
        """Train one forest per depth, as :meth:`fit` would. On large tables this costs no more than the deepest one."""
        sizes = dict(
            collect_bounded(train.groupBy(target).count(), "classes", MAX_CLASSES)
        )
        models = (
            _train_forests(train, features, target, sizes, settings, depths)
            if sizes
            else {}
        )
        return [
            cls(
                list(features), sizes, replace(settings, depth=depth), models.get(depth)
            )
            for depth in depths
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``scorable``, per-class ``probabilities`` and ``prediction``, the most probable class.

        Ties resolve to the first class. Rows with a null feature are not scorable and get null outputs.
        """
        if self.model is None:
            votes_df = df.withColumn("_votes", array().cast("array<double>"))
            scorable = lit(False)
        else:
            if isinstance(self.model, LargeForest):
                votes = self.model.votes(_feature_array(self.features))
            else:
                df, votes = self.model.transform(
                    df.select("*", _feature_vector(self.features))
                ), vector_to_array("_raw")
            votes_df = df.withColumn("_votes", F.slice(votes, 1, len(self.classes)))
            scorable = expr(
                " AND ".join(f"{name} IS NOT NULL" for name in self.features)
            )
        classes = lit(self.classes).cast("array<string>")
        probabilities = transform("_votes", lambda votes: votes / self.settings.trees)
        prediction = get(
            classes, expr("int(array_position(_votes, array_max(_votes))) - 1")
        )
        return votes_df.withColumns(
            {
                "scorable": scorable,
                "probabilities": when(
                    scorable, map_from_arrays(classes, probabilities)
                ),
                "prediction": when(scorable, prediction),
            }
        ).drop("_features", "_raw", "_votes")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the normalised Gini importance of each feature, ranked from least to most important."""
        if isinstance(self.model, LargeForest):
            gains = self.model.importances()
        else:
            gains = (
                np.zeros(len(self.features))
                if self.model is None
                else self.model.featureImportances.toArray()
            )
        ranked = sorted(zip((gains / (gains.sum() or 1)).tolist(), self.features))
        rows = [
            (name, importance, position)
            for position, (importance, name) in enumerate(ranked, 1)
        ]
        return create_local_df(
            spark, rows, "feature string, importance double, position int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to a directory, overwriting any existing one."""
        write_json(spark, f"{path}/forest.json", None)
        if is_large := isinstance(self.model, LargeForest):
            self.model.save(spark, f"{path}/large")
        elif self.model is not None:
            self.model.write().overwrite().save(f"{path}/trees")
        metadata = {
            "features": self.features,
            "class_sizes": self.class_sizes,
            "settings": asdict(self.settings),
        }
        write_json(spark, f"{path}/forest.json", metadata | {"is_large": is_large})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a forest written by :meth:`save`. An interrupted save is treated as missing."""
        metadata = read_json(spark, f"{path}/forest.json")
        if metadata is None:
            raise FileNotFoundError(f"No saved forest in {path}.")
        if metadata.get("is_large"):
            model = LargeForest.load(spark, f"{path}/large")
        else:
            model = (
                RandomForestClassificationModel.load(f"{path}/trees")
                if metadata["class_sizes"]
                else None
            )
        return cls(
            metadata["features"],
            metadata["class_sizes"],
            ForestSettings(**metadata["settings"]),
            model,
        )
