"""Test that running several training shards in one task does not change their results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from wardline.operators.exchange import sum_over_batches


def test_shards_in_same_task_are_aggregated_separately(spark, any_limits):
    def aggregate_shard(batches) -> list[np.ndarray]:
        return [np.array([1, sum(map(len, batches)) ** 2])]

    df = spark.range(60_000, numPartitions=2).selectExpr("id DIV 15000 AS shard")
    (total,) = sum_over_batches(
        df, [(2,)], aggregate_shard, 4, [np.float32], apart_by="shard"
    )
    assert total.tolist() == [4, 4 * 15_000**2]
