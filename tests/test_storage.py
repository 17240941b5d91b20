"""Tests for CSV exports and versioned tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from wardline.plans.prepare import store_in_order
from wardline.queries.inputs import load_stays
from wardline.sources.exports import read_csv, write_csv
from wardline.sources.stored import (
    CommitLog,
    KeyedTable,
    read_latest_version,
    replace_table,
)
from wardline.sources.workspace import materialize, new_scratch_path


def test_csv_round_trip_preserves_nulls_large_ids_and_float_precision(spark, tmp_path):
    df = spark.createDataFrame(
        [(2**62 + 1, 0.1 + 0.2, None), (-1, None, None)],
        "id long, x double, nothing int",
    )
    write_csv(df, str(tmp_path / "rows"))
    assert sorted(
        read_csv(spark, str(tmp_path / "rows"), df.schema).collect()
    ) == sorted(df.collect())


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,hr\n1,80.5\n2,NaN\n3,\n")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("hr", "double")]
    assert sorted(df.collect()) == [(1, 80.5), (2, None), (3, None)]


def test_exports_never_overwrite(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    replace_table(spark.range(2), path)

    def fail_before_commit_marker(folder: str) -> None:
        spark.range(9).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        CommitLog(spark, path).commit(2, fail_before_commit_marker)
    assert read_latest_version(spark, path).count() == 2
    replace_table(spark.range(3), path)
    assert read_latest_version(spark, path).count() == 3


def test_upserts_are_idempotent_and_compacted(spark, tmp_path):
    table = KeyedTable(
        CommitLog(spark, str(tmp_path)),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for batch_id in range(1, 8):
        for _ in range(2):
            table.upsert(batch_id, spark.range(batch_id).selectExpr("id", "1L AS n"))
        assert len(table.live_folders()) == batch_id.bit_count()
    assert dict(table.read().collect()) == {key: 7 - key for key in range(7)}
    with pytest.raises(ValueError, match="before batch 8"):
        table.upsert(9, spark.range(1).selectExpr("id", "1L AS n"))


def test_stored_stays_are_sorted_within_each_file(
    spark, awkward_dir, tmp_path, low_limits
):
    store_in_order(load_stays(spark, awkward_dir), ["id", "step_no"], str(tmp_path))
    parts = [pq.read_table(part) for part in tmp_path.rglob("*.parquet")]
    assert len(parts) > 1
    assert all(
        part.equals(part.sort_by([("id", "ascending"), ("step_no", "ascending")]))
        for part in parts
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_uses_reliable_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    df = materialize(spark.range(100).select(rand()))
    assert len(set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints) == 1
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()
