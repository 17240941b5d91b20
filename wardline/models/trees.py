"""Tree ensembles persisted as a node table and an ordered feature table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    col,
    collect_set,
    exp,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardline.functions.arrays import to_matrix
from wardline.models.metrics import with_predicted_class
from wardline.operators.exchange import collect_model, sum_over_batches
from wardline.operators.ranking import rank_features
from wardline.operators.vectors import FeatureVectors
from wardline.sources.tables import SCHEMAS, ddl_to_arrow_schema

# A boosted model sums log-odds over its trees; a forest averages class probabilities.
BOOSTED, FOREST = "boosted", "forest"


def build_node_table(**columns: np.ndarray) -> pa.Table:
    """Build a fitted model's ``tree_nodes`` table from all columns except the model name and ``missing_left``.

    Unused node fields are set to placeholders. Fitted models treat missing values as 0, so both take the same branch.
    """
    is_leaf = columns["feature_pos"] < 0
    schema = ddl_to_arrow_schema(SCHEMAS["tree_nodes"]).remove(0)
    for name, placeholder in {
        "threshold": 0,
        "left_no": -1,
        "right_no": -1,
        "gain": 0,
    }.items():
        columns[name] = np.where(is_leaf, placeholder, columns[name])
    columns |= {
        "leaf_value": np.where(is_leaf, columns["leaf_value"], 0),
        "missing_left": columns["threshold"] > 0,
    }
    return pa.table(columns).select(schema.names).cast(schema)


def feature_lists(model_features: DataFrame) -> dict[str, tuple[str, ...]]:
    """Return the ordered feature names of each model, keyed by model name."""
    features_by_model: dict[str, tuple[str, ...]] = {}
    feature_table = collect_model(model_features, "the models' feature lists")
    for row in feature_table.sort_by(
        [("model_name", "ascending"), ("feature_pos", "ascending")]
    ).to_pylist():
        features_by_model[row["model_name"]] = (
            *features_by_model.get(row["model_name"], ()),
            row["feature"],
        )
    return features_by_model


def model_inputs(table: FeatureVectors, model_features: DataFrame) -> DataFrame:
    """Return each row once per ``model_name``, with that model's ``inputs`` and their null count."""
    input_structs = [
        struct(lit(name).alias("model_name"), table.pick(features).alias("inputs"))
        for name, features in feature_lists(model_features).items()
    ]
    inputs_df = table.rows.select("*", inline(array(*input_structs))).drop("vector")
    return inputs_df.withColumn(
        "n_missing", size("inputs") - size(array_compact("inputs"))
    )


@dataclass(frozen=True)
class SavedTrees:
    """A fitted tree ensemble. ``nodes`` holds parallel arrays in which each leaf points to itself as its child."""

    name: str
    features: tuple[str, ...]
    nodes: dict[str, np.ndarray]

    @classmethod
    def load(
        cls, model_features: DataFrame, tree_nodes: DataFrame, name: str = BOOSTED
    ) -> SavedTrees:
        if name not in (BOOSTED, FOREST):
            raise ValueError(
                f"a saved tree model is {BOOSTED!r} or {FOREST!r}, not {name!r}"
            )
        model_filter = col("model_name") == name
        table = collect_model(
            tree_nodes.where(model_filter).drop("model_name"), f"tree model {name!r}"
        )
        return cls.of(
            name, feature_lists(model_features.where(model_filter))[name], table
        )

    @classmethod
    def of(cls, name: str, features: tuple[str, ...], table: pa.Table) -> SavedTrees:
        table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        arrays = {field: table[field].to_numpy() for field in table.column_names}

        tree_key = arrays["tree_no"].astype(np.int64) << 32
        is_leaf = arrays["feature_pos"] < 0
        left, right = (
            np.searchsorted(
                tree_key + arrays["node_no"],
                tree_key + np.where(is_leaf, arrays["node_no"], arrays[side]),
            )
            for side in ("left_no", "right_no")
        )
        nodes = {
            "tree_no": arrays["tree_no"],
            "node_no": arrays["node_no"],
            "roots": np.flatnonzero(arrays["node_no"] == 0),
            "leaf": is_leaf,
            "feature": np.maximum(arrays["feature_pos"], 0),
            "threshold": arrays["threshold"],
            "children": np.stack(
                [right, left, np.where(arrays["missing_left"], left, right)]
            ),
            "value": arrays["leaf_value"],
        }
        return cls(name, features, nodes)

    def leaf_total(self, table: FeatureVectors) -> Column:
        """Sum each row's leaf values across all trees. Missing inputs follow the node's default direction."""
        broadcast_nodes = table.rows.sparkSession.sparkContext.broadcast(self.nodes)
        n_features = len(self.features)

        @arrow_udf("double")
        def sum_leaves_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _sum_leaves(broadcast_nodes.value, to_matrix(vectors, n_features))
            )

        return sum_leaves_udf(table.pick(self.features))

    def probability(self, table: FeatureVectors) -> Column:
        """Return the predicted probability of class 1."""
        leaf_sum = self.leaf_total(table)
        return (
            1 / (1 + exp(-leaf_sum))
            if self.name == BOOSTED
            else leaf_sum / len(self.nodes["roots"])
        )

    def score(self, table: FeatureVectors) -> DataFrame:
        """Add ``probability`` and ``predicted`` columns and drop the feature vector."""
        return with_predicted_class(
            table.rows.withColumn("probability", self.probability(table)).drop("vector")
        )

    def visits(self, table: FeatureVectors) -> np.ndarray:
        """Count the rows that reach each node."""
        broadcast_nodes = table.rows.sparkSession.sparkContext.broadcast(self.nodes)
        n_features = len(self.features)

        def count_visits(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
            nodes, visit_counts = broadcast_nodes.value, 0
            for batch in batches:
                inputs = to_matrix(batch["inputs"], n_features)
                row_idx = np.tile(np.arange(len(inputs)), len(nodes["roots"]))
                node_idx = nodes["roots"].repeat(len(inputs))
                while len(node_idx):
                    visit_counts += np.bincount(node_idx, minlength=len(nodes["leaf"]))
                    row_idx = row_idx[~nodes["leaf"][node_idx]]
                    node_idx = node_idx[~nodes["leaf"][node_idx]]
                    node_idx = next_nodes(
                        nodes, node_idx, inputs[row_idx, nodes["feature"][node_idx]]
                    )
            return [visit_counts]

        df = table.rows.select(table.pick(self.features).alias("inputs"))
        (visit_counts,) = sum_over_batches(
            df, [self.nodes["leaf"].shape], count_visits, df.rdd.getNumPartitions()
        )
        broadcast_nodes.destroy()
        return visit_counts.astype(np.int64)


def next_nodes(
    nodes: dict[str, np.ndarray], node_idx: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    """Return the child node index selected by each value of the split feature."""
    return nodes["children"][
        np.where(np.isnan(values), 2, values < nodes["threshold"][node_idx]), node_idx
    ]


def _sum_leaves(nodes: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    row_idx = np.arange(len(inputs))
    leaf_sum = np.zeros(len(inputs))
    for root in nodes["roots"]:
        node_idx = np.full(len(inputs), root)
        while not nodes["leaf"][node_idx].all():
            node_idx = next_nodes(
                nodes, node_idx, inputs[row_idx, nodes["feature"][node_idx]]
            )
        leaf_sum += nodes["value"][node_idx]
    return leaf_sum


def score_with_models(table: FeatureVectors, *models: SavedTrees) -> DataFrame:
    """Score each row once per ``model_name`` in a single pass, adding ``probability`` and ``predicted``."""
    score_structs = [
        struct(
            lit(model.name).alias("model_name"),
            model.probability(table).alias("probability"),
        )
        for model in models
    ]
    scored_df = table.rows.withColumn("_scores", array(*score_structs)).select(
        "*", inline_outer("_scores")
    )
    return with_predicted_class(scored_df.drop("vector", "_scores"))


def compute_feature_importances(
    model_features: DataFrame, tree_nodes: DataFrame
) -> DataFrame:
    """Compute each feature's normalized gain importance and rank per model, and flag features shared across models.

    A boosted model uses the mean gain of a feature's splits; a forest sums the feature's fraction
    of each tree's total gain.
    """
    tree_gain = F.sum("gain").over(Window.partitionBy("model_name", "tree_no"))
    scores_df = (
        tree_nodes.where("feature_pos >= 0")
        .withColumn("share", try_divide("gain", tree_gain))
        .groupBy("model_name", "feature_pos")
        .agg(
            when(col("model_name") == BOOSTED, avg("gain"))
            .otherwise(F.sum("share"))
            .alias("score")
        )
    )
    importance = zeroifnull(
        try_divide("score", F.sum("score").over(Window.partitionBy("model_name")))
    )
    importance_df = model_features.join(
        scores_df, ["model_name", "feature_pos"], "left"
    ).withColumn("importance", importance)
    ranked_df = rank_features(
        importance_df,
        "importance",
        "importance_rank",
        ties="feature_pos",
        by=["model_name"],
    )
    return mark_shared_features(ranked_df.drop("score"))


def mark_shared_features(df: DataFrame) -> DataFrame:
    """Add a ``shared`` flag that is true when a ``feature`` appears under more than one ``model_name``."""
    return df.withColumn(
        "shared",
        size(collect_set("model_name").over(Window.partitionBy("feature"))) > 1,
    )
