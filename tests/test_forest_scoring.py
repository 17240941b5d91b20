"""Test that a forest is deserialized once per core, regardless of the number of input partitions."""

from pyspark import SparkContext

from tests.comparing import assert_same_rows
from tests.test_forests import FEATURE_NAMES, make_synthetic_vectors
from wardline.models.tabular import FittedModel, TabularSettings, TrainingRows
from wardline.sources.workspace import materialize


def test_many_partitions_are_scored_in_one_task_per_core(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    vectors = make_synthetic_vectors(spark, 0)
    settings = TabularSettings("forest", n_trees=2)
    model = FittedModel.fit(
        TrainingRows.rebalance(vectors, [FEATURE_NAMES], settings), settings
    )

    scores_df = model.score(vectors.map(lambda df: materialize(df.repartition(12))))

    assert scores_df.rdd.getNumPartitions() == 3
    assert_same_rows(scores_df, model.score(vectors))
