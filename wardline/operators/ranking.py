"""Row numbering, ranking and top-row selection without sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    floor,
    isnull,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from wardline.functions.draws import uniform
from wardline.settings import compute_task_count
from wardline.sources.workspace import materialize

_BUCKETS = 16_384
_ROWS_PER_RANGE = (1_000, 20_000_000)


def number_in_order(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based ``position`` ordered by ``order_cols``, and the total row count as ``group_size``."""
    n_partitions = min(
        _BUCKETS, compute_task_count(df.sparkSession, df.count(), *_ROWS_PER_RANGE)
    )
    # Range boundaries are sampled, so materialize the bucket IDs to keep them consistent across both uses.
    bucketed_df = materialize(
        df.repartitionByRange(n_partitions, *order_cols).withColumn(
            "_bucket", spark_partition_id()
        )
    )
    return _number_by_bucket(bucketed_df, order_cols, within=())


def number_at_random(
    df: DataFrame, key: str, seed: int, purpose: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``position`` in a random order determined only by the keys, ``seed`` and ``purpose``.

    Rows are numbered separately for each group of the ``within`` columns, which must have low
    cardinality. ``group_size`` is the group's row count.
    """
    randomized_df = df.withColumn("_draw", uniform(seed, purpose, key))
    bucketed_df = randomized_df.withColumn("_bucket", floor(col("_draw") * _BUCKETS))
    return _number_by_bucket(bucketed_df, ["_draw", key], within).drop("_draw")


def _number_by_bucket(
    df: DataFrame, order_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Number rows within each bucket, offset by the total size of the preceding buckets.

    Each group has at most ``_BUCKETS`` buckets, which bounds the size of the broadcast offsets table.
    """
    bucket_keys = [*within, "_bucket"]
    group_window = Window.partitionBy(*within)
    offsets_df = (
        df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (F.sum("count").over(group_window.orderBy("_bucket")) - col("count")).alias(
                "_start"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    position = (
        col("_start")
        + row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_cols))
        - 1
    )
    return (
        df.join(broadcast(offsets_df), bucket_keys)
        .withColumn("position", position)
        .drop("_bucket", "_start")
    )


def rank_features(
    scores_df: DataFrame,
    score_col: str,
    rank_col: str,
    ties: str = "feature",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based rank by descending score, nulls last, to a table with one row per feature."""
    window = Window.partitionBy(*by).orderBy(desc_nulls_last(score_col), ties)
    return scores_df.withColumn(rank_col, row_number().over(window))


def top_row_per_group(
    df: DataFrame, by: Sequence[str], score_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the highest-scoring row in each group, breaking ties by the lowest ``tiebreak_col``."""
    top_row = min_by(
        struct("*"), struct(isnull(score_col), -col(score_col), tiebreak_col)
    )
    return df.groupBy(*by).agg(top_row.alias("best")).select("best.*")
