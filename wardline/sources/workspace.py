"""The shared folder, named by ``spark.checkpoint.dir``, that holds intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def write_and_read(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Unlike ``materialize``, this allows column pruning but doesn't preserve partitioning.
    """
    path = path or new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_split_partitions(
    rows: DataFrame, partition_col: Column, n_partitions: int
) -> list[DataFrame]:
    """Write ``rows`` once and return a DataFrame per ``partition_col`` value in ``range(n_partitions)``.

    Partition pruning ensures that each DataFrame reads only its own files.
    """
    path = new_scratch_path(rows.sparkSession, "parts")
    partitioned_df = rows.withColumn("_part", partition_col)
    partitioned_df.hint("rebalance", "_part").write.partitionBy("_part").parquet(path)
    staged_df = rows.sparkSession.read.schema(partitioned_df.schema).parquet(path)
    return [
        staged_df.where(f"_part = {partition_id}").drop("_part")
        for partition_id in range(n_partitions)
    ]
