"""Test that score explanations reuse the size-bounded partitions from imputation."""

from pyspark import SparkContext

from tests.measuring import count_tasks_by_stage
from wardline.queries.scoring import explain_patient_scores


def test_imputed_rows_are_not_reshuffled(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    results = []
    conf = {"spark.sql.shuffle.partitions": 7}
    count_tasks_by_stage(
        spark, lambda: results.append(explain_patient_scores(spark, awkward_dir)), conf
    )
    assert results[0].rdd.getNumPartitions() == 2
