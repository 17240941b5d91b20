"""Length-bucketed batching of padded sequences, with a limit on time steps per batch.

With a fixed batch size, every sequence is padded to the longest in its batch, so one pooled stay costs its
length times the batch size. This module instead splits long stays into chunks and batches as many chunks of
similar length as the limit allows. No output row exceeds the limit, and padding is under 1/8 of each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
)

from wardline.functions.columns import vector_sql
from wardline.operators.panel import number_steps
from wardline.operators.ranking import number_in_order
from wardline.operators.sequences import NETWORK_INPUTS
from wardline.operators.stays import Stays
from wardline.sources.workspace import materialize, write_and_read

BATCH_STEPS, PIECE_STEPS = 1_024, 256

# Padded lengths are rounded up to this many significant bits, giving at most a few hundred length buckets.
_LENGTH_BITS = 4


def pack_by_length(
    hourly: Stays,
    keep: Sequence[str] = (),
    columns: Sequence[str] = NETWORK_INPUTS,
    batch_steps: int = BATCH_STEPS,
    piece_steps: int = PIECE_STEPS,
) -> DataFrame:
    """Return one row per zero-based ``batch_no``, with ``padded_steps`` and arrays of one element per chunk.

    The arrays hold the key, the per-stay columns in ``keep``, the zero-based ``first_step``, the unpadded
    ``n_steps`` and the zero-padded ``inputs``. Batches are filled in ascending order of padded length, key and
    first step, so the result is independent of how long stays are sliced.
    """
    if not 0 < piece_steps <= batch_steps:
        raise ValueError("a piece must have at least one step, and fit in a batch")
    chunk_keys = [hourly.spec.key, "first_step"]
    chunks_df = write_and_read(_split_sequences(hourly, keep, columns, piece_steps))
    padding_sql = (
        f"array_repeat(array_repeat(0D, {len(columns)}), padded_steps - n_steps)"
    )
    padded_inputs = expr(
        f"zip_with(inputs, n_steps, (steps, n_steps) -> concat(steps, {padding_sql}))"
    )

    fields = [*chunk_keys, *keep, "n_steps", "inputs"]
    assigned_df = chunks_df.join(
        _assign_batch_numbers(
            chunks_df.select(*chunk_keys, "n_steps"),
            chunk_keys,
            batch_steps,
            piece_steps,
        ),
        chunk_keys,
    )
    sorted_chunks = sort_array(collect_list(struct(*fields)))
    batches_df = assigned_df.groupBy("batch_no", "padded_steps").agg(
        sorted_chunks.alias("all")
    )
    return batches_df.select(
        "batch_no", "padded_steps", *(f"all.{name}" for name in fields)
    ).withColumn("inputs", padded_inputs)


def unpack(batches_df: DataFrame) -> DataFrame:
    """Explode batches into one row per chunk and strip the padding."""
    fields = batches_df.drop("batch_no", "padded_steps").columns
    return batches_df.select(inline(arrays_zip(*fields))).withColumn(
        "inputs", expr("slice(inputs, 1, n_steps)")
    )


def _split_sequences(
    hourly: Stays, keep: Sequence[str], columns: Sequence[str], piece_steps: int
) -> DataFrame:
    first_step_sql = f"(step_no - 1) DIV {piece_steps} * {piece_steps}"
    inputs_sql = (
        f"sort_array(collect_list(struct(step_no, {vector_sql(columns)} AS step))).step"
    )
    steps = number_steps(hourly).with_columns({"first_step": first_step_sql})
    return steps.aggregate(
        {"n_steps": "int(count(*))", "inputs": inputs_sql}, by=["first_step", *keep]
    )


def _assign_batch_numbers(
    lengths_df: DataFrame, chunk_keys: list[str], batch_steps: int, piece_steps: int
) -> DataFrame:
    """Compute each chunk's ``padded_steps`` and ``batch_no`` using only its keys and length."""
    bucket_width = f"shiftleft(1, greatest(length(bin(n_steps)) - {_LENGTH_BITS}, 0))"
    padded_steps = expr(
        f"int(least(ceil(n_steps / {bucket_width}) * {bucket_width}, {piece_steps}))"
    )
    numbered_df = materialize(
        number_in_order(
            lengths_df.withColumn("padded_steps", padded_steps),
            ["padded_steps", *chunk_keys],
        )
    )

    chunks_per_batch = f"({batch_steps} DIV padded_steps)"
    n_batches = expr(f"ceil(count(*) / {chunks_per_batch})").alias("n_batches")
    buckets_df = numbered_df.groupBy("padded_steps").agg(
        F.min("position").alias("first_position"), n_batches
    )
    first_batch = F.sum("n_batches").over(Window.orderBy("padded_steps")) - col(
        "n_batches"
    )
    joined_df = numbered_df.join(
        broadcast(buckets_df.withColumn("first_batch", first_batch)), "padded_steps"
    )
    batch_no_sql = (
        f"first_batch + (position - first_position) DIV {chunks_per_batch} AS batch_no"
    )
    return joined_df.selectExpr(*chunk_keys, "padded_steps", batch_no_sql)
