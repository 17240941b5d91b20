"""Classifiers for the patient feature table, fitted on a class-rebalanced training set."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardline.functions.columns import double
from wardline.functions.draws import uniform
from wardline.functions.histograms import BoostingParams, Ensemble
from wardline.models.boosting import Booster
from wardline.models.forests import Bagging
from wardline.models.logistic import fit_logistic
from wardline.models.metrics import with_predicted_class
from wardline.models.trees import BOOSTED, FOREST, SavedTrees, build_node_table
from wardline.operators.exchange import collect_model
from wardline.operators.sampling import ClassCounts, SmoteSampler, undersample_majority
from wardline.operators.vectors import FeatureVectors
from wardline.schema import DEFAULT_LOOKBACK, DEFAULT_WINDOW, LABEL
from wardline.sources import filesystem
from wardline.sources.workspace import materialize, new_scratch_path, write_and_read

LOGISTIC = "logistic"
MODEL_KINDS = (BOOSTED, FOREST, LOGISTIC)

# Fitting runs hundreds of short jobs, so each task needs enough rows to justify its startup cost. Tree learners
# sample per partition, so the partition count depends only on the row count, never on the cluster size.
_LEAST_TASK_ROWS = 1_500
_MOST_TASK_ROWS = 200_000
_USUAL_TASKS = 8

# Log-odds magnitude large enough for the probability to round to exactly 0 or 1.
_SATURATED_LOG_ODDS = 750


@dataclass(frozen=True)
class TabularSettings:
    """Model type, resampling rates, and feature window and lookback.

    A fully grown forest is as large as its training set and must fit in memory in every scoring task.
    It is therefore fitted on a seeded sample of about ``max_forest_rows`` rows, or on all rows if there
    are fewer. The other models always use all rows.

    Imputation and rebalancing use exact nearest-neighbour search, which has nearly quadratic cost. For large
    tables, set ``probes`` to the number of inverted file (IVF) lists to search during imputation (typically
    48), and enable ``by_graph`` to look up minority class neighbours in a nearest-neighbour graph.
    """

    kind: Literal["boosted", "forest", "logistic"] = BOOSTED
    over_rate: float = 0.5
    under_rate: float = 0.5
    window: int = DEFAULT_WINDOW
    lookback: int = DEFAULT_LOOKBACK
    n_trees: int = 100
    max_forest_rows: int = 100_000
    probes: int = 0
    by_graph: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if self.kind not in MODEL_KINDS:
            raise ValueError(f"kind must be one of {MODEL_KINDS}, not {self.kind!r}")
        if self.max_forest_rows < 1:
            raise ValueError("max_forest_rows must be positive")

    @property
    def boosting(self) -> BoostingParams:
        return BoostingParams(self.n_trees)

    @property
    def bagging(self) -> Bagging:
        return Bagging(self.n_trees, self.max_forest_rows, seed=self.seed)


@dataclass(frozen=True)
class TrainingRows:
    """Rebalanced training rows for one or more feature subsets.

    Synthetic rows are specific to a subset, whose index is stored in ``slot``. Real rows are
    shared by all subsets and stored once, with a null ``slot``.
    """

    table: FeatureVectors
    subspaces: tuple[tuple[str, ...], ...]
    classes: ClassCounts

    @classmethod
    def rebalance(
        cls,
        train: FeatureVectors,
        subspaces: Sequence[Sequence[str]],
        settings: TabularSettings,
    ) -> TrainingRows:
        """Oversample the minority class with SMOTE, then undersample the majority class."""
        return Rebalancing.of(train, settings).for_lists(subspaces)

    @property
    def real(self) -> FeatureVectors:
        return self.table.map(lambda df: df.where("slot IS NULL").drop("slot"))

    def of_slot(self, slot: int) -> FeatureVectors:
        table = self.table.map(
            lambda df: df.where(f"slot IS NULL OR slot = {slot}").drop("slot")
        )
        return table.only(self.subspaces[slot])


@dataclass(frozen=True)
class Rebalancing:
    """Rebalancing state shared by all feature subsets: the real rows and the random draws for SMOTE."""

    real: FeatureVectors
    interpolation: SmoteSampler | None
    classes: ClassCounts
    n_new: int
    seed: int

    @classmethod
    def of(cls, train: FeatureVectors, settings: TabularSettings) -> Rebalancing:
        classes = ClassCounts.of(train.rows)
        if not classes.common:
            raise ValueError("there are no training patients")
        target_counts = classes.interpolated(settings.over_rate, settings.under_rate)
        real = train.map(
            lambda df: undersample_majority(
                df.select("id", LABEL, "vector"), target_counts, settings.seed
            )
        )
        n_synthetic = target_counts.rare - classes.rare
        sampler = (
            SmoteSampler.draw(train, classes, n_synthetic, seed=settings.seed)
            if n_synthetic
            else None
        )
        return cls(
            real,
            sampler and replace(sampler, by_graph=settings.by_graph),
            target_counts,
            n_synthetic,
            settings.seed,
        )

    def stored(self) -> Rebalancing:
        """Return a materialized copy to avoid recomputation across calls to ``for_lists``."""
        sampler = self.interpolation
        sampler = sampler and replace(
            sampler,
            rare=sampler.rare.map(write_and_read),
            draws=write_and_read(sampler.draws),
        )
        return replace(self, real=self.real.map(write_and_read), interpolation=sampler)

    def for_lists(self, subspaces: Sequence[Sequence[str]]) -> TrainingRows:
        df = self.real.rows.withColumn("slot", lit(None).cast("int"))
        if self.interpolation:
            synthetic_df = self.interpolation.rows(subspaces).rows
            df = df.unionByName(
                synthetic_df.selectExpr("sample_no AS id", LABEL, "vector", "slot")
            )

        n_rows = self.classes.total + self.n_new * (len(subspaces) - 1)
        sorted_df = df.repartition(_partition_count(n_rows), "id").sortWithinPartitions(
            "slot", "id"
        )
        train_df = sorted_df.withColumn(
            "draw", uniform(self.seed, "forest", "id", LABEL)
        ).drop("id")
        table = (
            FeatureVectors(train_df, self.real.features)
            .without_nulls()
            .map(materialize)
        )
        return TrainingRows(table, tuple(map(tuple, subspaces)), self.classes)


@dataclass(frozen=True)
class FittedModel:
    """A fitted classifier with its ordered input features and the settings that define them.

    Boosted trees are stored as a ``nodes`` table, and other model types as MLlib pipeline ``stages``.
    """

    settings: TabularSettings
    features: tuple[str, ...]
    stages: PipelineModel | None = None
    nodes: pa.Table | None = None

    @classmethod
    def fit(
        cls, training: TrainingRows, settings: TabularSettings, slot: int = 0
    ) -> FittedModel:
        """Fit a model on one feature subset. If only one class is present, the model always predicts it."""
        features = training.subspaces[slot]
        classes = training.classes
        if not classes.rare:
            return cls._certain_of(1 - classes.rare_label, settings, features)
        table = training.of_slot(slot)
        if settings.kind == LOGISTIC:
            return cls.from_weights(
                settings, features, fit_logistic(table, [features], classes)[0]
            )
        if settings.kind == BOOSTED:
            booster = Booster.for_rows(training.real.only(features), settings.boosting)
            (ensemble,) = booster.fit(table, [features], classes.total)
            return cls.from_ensemble(settings, features, booster, ensemble)
        sample_df = table.rows.where(
            col("draw") * classes.total < settings.max_forest_rows
        )
        n_partitions = _partition_count(min(classes.total, settings.max_forest_rows))
        sorted_df = materialize(
            sample_df.repartition(n_partitions, "draw").sortWithinPartitions(
                "draw", "vector"
            )
        )
        train_df = sorted_df.select(LABEL, array_to_vector("vector").alias("features"))
        estimator = RandomForestClassifier(
            numTrees=settings.n_trees,
            maxDepth=30,
            cacheNodeIds=True,
            seed=settings.seed,
        )
        return cls(settings, features, PipelineModel([estimator.fit(train_df)]))

    @classmethod
    def from_ensemble(
        cls,
        settings: TabularSettings,
        features: Sequence[str],
        booster: Booster,
        ensemble: Ensemble,
    ) -> FittedModel:
        return cls(
            settings, tuple(features), nodes=booster.nodes_of(ensemble, features)
        )

    @classmethod
    def from_weights(
        cls,
        settings: TabularSettings,
        features: Sequence[str],
        weights: Sequence[float],
    ) -> FittedModel:
        """Build a logistic model from one weight per feature followed by the intercept."""
        terms = [
            f"{double(weight)} * get(vector, {index})"
            for index, weight in enumerate(weights[:-1])
        ]
        margin = " + ".join([*terms, double(weights[-1])])
        return cls.from_formula(settings, features, f"1 / (1 + exp(-({margin})))")

    @classmethod
    def from_formula(
        cls, settings: TabularSettings, features: Sequence[str], probability_expr: str
    ) -> FittedModel:
        """Build a model from a SQL expression over the ``vector`` feature array column."""
        transformer = SQLTransformer(
            statement=f"SELECT *, {probability_expr} AS probability FROM __THIS__"
        )
        return cls(settings, tuple(features), PipelineModel([transformer]))

    @classmethod
    def _certain_of(
        cls, label: int, settings: TabularSettings, features: tuple[str, ...]
    ) -> FittedModel:
        if settings.kind == LOGISTIC:
            return cls.from_formula(settings, features, double(label))
        value = (
            label if settings.kind == FOREST else _SATURATED_LOG_ODDS * (2 * label - 1)
        )
        leaf = dict.fromkeys(
            ["tree_no", "node_no", "threshold", "left_no", "right_no", "gain"],
            np.zeros(1),
        )
        leaf |= {"feature_pos": np.array([-1]), "leaf_value": np.array([value])}
        return cls(settings, features, nodes=build_node_table(**leaf))

    def score(self, table: FeatureVectors) -> DataFrame:
        """Score an imputed table, returning its non-feature columns plus ``probability`` and ``predicted``."""
        inputs = table.only(self.features).without_nulls()
        if self.stages is None:
            return SavedTrees.of(self.settings.kind, self.features, self.nodes).score(
                inputs
            )
        if self.settings.kind == FOREST:
            # Each task deserializes the whole forest while rows are streamed, so one task per core is cheapest.
            inputs = inputs.map(
                lambda df: df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
            )
        scored_df = self.stages.transform(
            inputs.rows.withColumn("features", array_to_vector("vector"))
        )
        if dict(scored_df.dtypes)["probability"] != "double":
            scored_df = scored_df.withColumn(
                "probability", vector_to_array("probability")[1]
            )
        return with_predicted_class(
            scored_df.select(*inputs.rows.drop("vector").columns, "probability")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree model's total split gain, or all zeros if there are no splits."""
        self._require_trees()
        if self.stages is not None:
            return dict(
                zip(
                    self.features,
                    self.stages.stages[-1].featureImportances.toArray().tolist(),
                )
            )
        gains = np.bincount(
            np.maximum(self.nodes["feature_pos"], 0),
            self.nodes["gain"],
            len(self.features),
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def to_nodes(self, spark: SparkSession) -> pa.Table:
        """Convert a tree model to a node table (see ``build_node_table``) that predicts the same probabilities."""
        self._require_trees()
        return (
            self.nodes
            if self.stages is None
            else _read_forest_nodes(spark, self.stages.stages[-1])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.stages is None:
            spark.createDataFrame(self.nodes).coalesce(1).write.parquet(f"{path}/nodes")
        else:
            self.stages.save(f"{path}/stages")
        metadata = {"settings": asdict(self.settings), "features": self.features}
        filesystem.write_bytes(
            spark, f"{path}/model.json", json.dumps(metadata).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        metadata = json.loads(filesystem.read_bytes(spark, f"{path}/model.json"))
        settings = TabularSettings(**metadata["settings"])
        features = tuple(metadata["features"])
        if filesystem.exists(spark, f"{path}/nodes"):
            return cls(
                settings,
                features,
                nodes=collect_model(
                    spark.read.parquet(f"{path}/nodes"), "the saved trees"
                ),
            )
        return cls(settings, features, PipelineModel.load(f"{path}/stages"))

    def _require_trees(self) -> None:
        if self.settings.kind == LOGISTIC:
            raise ValueError("only tree models have splits")


def _partition_count(n_rows: int) -> int:
    return max(
        2,
        min(_USUAL_TASKS, n_rows // _LEAST_TASK_ROWS),
        math.ceil(n_rows / _MOST_TASK_ROWS),
    )


def _read_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> pa.Table:
    """Read the forest's nodes from MLlib's saved format, in which values equal to the threshold also go left."""
    forest.save(path := new_scratch_path(spark, "forest"))
    saved_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes_df = saved_df.selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "split.featureIndex AS feature_pos",
        "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold",
        "leftChild AS left_no",
        "rightChild AS right_no",
        "zeroifnull(try_divide(get(impurityStats, 1), get(impurityStats, 0) + get(impurityStats, 1))) AS leaf_value",
        "gain * aggregate(impurityStats, 0D, (total, weight) -> total + weight) AS gain",
    )
    table = collect_model(nodes_df, "the forest")
    columns = {name: table[name].to_numpy() for name in table.column_names}
    return build_node_table(
        **columns | {"threshold": np.nextafter(columns["threshold"], np.inf)}
    )
