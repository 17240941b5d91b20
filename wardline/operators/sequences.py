"""Builds the hourly inputs for the recurrent models, as rows or as one matrix per stay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, row_number

from wardline.functions.columns import double, aliased_columns, quoted, vector_sql
from wardline.operators.activity import (
    count_name,
    rate_name,
    with_rolling_counts,
    with_running_rates,
)
from wardline.operators.features import RATES
from wardline.operators.impute import Means, fill_empty_columns
from wardline.operators.iterative import fill_iteratively
from wardline.operators.panel import filter_to_lookback
from wardline.operators.ranking import number_in_order
from wardline.operators.stays import SLICE, Stays
from wardline.schema import (
    ANCHOR,
    DEFAULT_LOOKBACK,
    DEFAULT_WINDOW,
    FEED_SPEC,
    LABS,
    MEASURES,
    OFFSET,
    RECORD_FIELDS,
)
from wardline.settings import CHUNK_STEPS
from wardline.sources.workspace import materialize

INPUT_VITALS = ("hr", "map_bp", "o2sat", "resp", "sbp")
INPUTS_WITH_GAPS = ("gender", *INPUT_VITALS)
NETWORK_INPUTS = (ANCHOR, *INPUTS_WITH_GAPS, "iculos", *RATES, OFFSET)


@dataclass(frozen=True)
class InputChoice:
    """Feature selection and imputation settings for a network's hourly inputs.

    The inputs are the ``plain`` panel columns, the rolling counts of the ``counted`` labs, the rates of
    the ``rated`` labs, and the offset from the anchor. ``clip`` limits regression-imputed values to the
    range observed in the stay.
    """

    plain: Sequence[str] = (ANCHOR, *INPUTS_WITH_GAPS, "iculos")
    counted: Sequence[str] = ()
    rated: Sequence[str] = LABS
    window: int = DEFAULT_WINDOW
    lookback: int = DEFAULT_LOOKBACK
    filling: Literal["mean", "regression"] = "mean"
    clip: bool = True

    def __post_init__(self) -> None:
        if self.filling not in ("mean", "regression"):
            raise ValueError(
                f"filling must be 'mean' or 'regression', not {self.filling!r}"
            )
        invalid_cols = (
            {*self.plain} - ({ANCHOR, *RECORD_FIELDS} - {FEED_SPEC.event})
        ) | ({*self.counted, *self.rated} - {*MEASURES})
        if invalid_cols or len(set(self.inputs)) < len(self.inputs):
            raise ValueError(
                f"inputs must be distinct, and can't be made of {sorted(invalid_cols)}"
            )

    @property
    def counts(self) -> tuple[str, ...]:
        return tuple(count_name(lab, self.window) for lab in self.counted)

    @property
    def rates(self) -> tuple[str, ...]:
        return tuple(map(rate_name, self.rated))

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.plain, *self.counts, *self.rates, OFFSET)

    @property
    def with_gaps(self) -> tuple[str, ...]:
        return tuple(name for name in self.plain if name not in (ANCHOR, "iculos"))


def hourly_inputs(panel: Stays, settings: InputChoice = InputChoice()) -> Stays:
    """Add the configured lab counts and rates, then filter each stay to the lookback window.

    Counts and rates are computed before filtering so that they include the earlier hours.
    """
    if settings.counted:
        panel = with_rolling_counts(panel, settings.counted, settings.window)
    if settings.rated:
        panel = with_running_rates(panel, settings.rated)
    return filter_to_lookback(panel, settings.lookback)


def fill_null_inputs(
    hourly: Stays, means: Means, columns: Sequence[str] = NETWORK_INPUTS
) -> Stays:
    """Convert the columns to double and fill nulls with the training mean, or 0 if there is none."""
    return hourly.with_columns(
        {
            name: f"coalesce({quoted(name)}, {double(means.get(name) or 0)})"
            for name in columns
        }
    )


def build_imputed_inputs(
    panel: Stays, means: Means, settings: InputChoice, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key, the ``keep`` columns, ``n_filled`` and the imputed inputs for the lookback window.

    Regression imputation uses the stay's other inputs as predictors, excluding the rolling counts. It
    falls back to the training mean, or 0, only for columns that are null for the entire stay.
    """
    null_count_sql = (
        " + ".join(f"int({name} IS NULL)" for name in settings.with_gaps) or "0"
    )
    hourly = fill_null_inputs(
        hourly_inputs(panel, settings), {}, [*settings.counts, *settings.rates]
    )
    hourly = hourly.with_columns({"n_gaps": null_count_sql})
    if settings.filling == "mean":
        imputed_df = fill_null_inputs(hourly, means, settings.inputs).rows()
    else:
        prefilled = fill_empty_columns(
            hourly, {name: means.get(name) or 0 for name in settings.with_gaps}
        )
        regression_cols = [
            name for name in settings.inputs if name not in settings.counts
        ]
        imputed_df = fill_iteratively(
            prefilled,
            regression_cols,
            [*keep, "n_gaps", *settings.counts],
            clip=settings.clip,
        )
    return imputed_df.selectExpr(
        panel.spec.key, *keep, "n_gaps AS n_filled", *map(quoted, settings.inputs)
    )


def to_chunks(
    hourly: Stays, keep: Sequence[str] = (), columns: Sequence[str] = NETWORK_INPUTS
) -> Stays:
    """Collect ordered rows into ``inputs`` arrays of length ``n_steps``, one per short stay or long-stay chunk.

    Each chunk becomes a slice of its long stay. The ``keep`` columns must be constant within a stay.
    """
    key = hourly.spec.key
    order_cols = hourly.spec.order
    step_sql = f"struct({', '.join(order_cols)}, {vector_sql(columns)} AS step)"
    agg_cols = aliased_columns(
        {
            "n_steps": "int(count(*))",
            "inputs": f"sort_array(collect_list({step_sql})).step",
        }
    )

    def collect_chunks(df: DataFrame) -> DataFrame:
        position = (
            row_number().over(Window.partitionBy(key, SLICE).orderBy(*order_cols)) - 1
        )
        numbered_df = df.withColumn(
            "_chunk", floor(position / CHUNK_STEPS.of(df.sparkSession))
        )
        chunks_df = numbered_df.groupBy(key, SLICE, "_chunk", *keep).agg(*agg_cols)
        return chunks_df.withColumn(
            SLICE, expr(f"shiftleft(bigint({SLICE}), 32) + _chunk")
        ).drop("_chunk")

    return hourly.map(lambda df: df.groupBy(key, *keep).agg(*agg_cols), collect_chunks)


def materialize_chunks(chunks: Stays) -> Stays:
    """Materialize chunks for reuse."""
    return reclassify_single_chunk_stays(chunks.map(materialize))


def reclassify_single_chunk_stays(chunks: Stays) -> Stays:
    """Reclassify all long stays as short if none has more than one chunk."""
    if (
        chunks.long is None
        or not chunks.long.groupBy(chunks.spec.key).count().where("count > 1").isEmpty()
    ):
        return chunks
    return Stays(chunks.spec, chunks.rows())


def assemble_sequences(chunks: Stays) -> DataFrame:
    """Concatenate chunks into one row per stay, regardless of length. Scoring and training use chunks directly."""

    def concat_chunks(df: DataFrame) -> DataFrame:
        inputs_sql = (
            f"flatten(sort_array(collect_list(struct({SLICE}, inputs))).inputs)"
        )
        group_cols = df.drop(SLICE, "n_steps", "inputs").columns
        return df.groupBy(*group_cols).agg(
            *aliased_columns({"n_steps": "int(sum(n_steps))", "inputs": inputs_sql})
        )

    return chunks.map_long(concat_chunks).rows()


def pad_in_batches(
    sequences_df: DataFrame, batch_size: int = 64, key: str = "id"
) -> DataFrame:
    """Batch sequences in ascending key order and zero-pad each to the longest in its batch.

    ``mask`` is true for non-zero values, so only ``n_steps`` distinguishes real zeros from padding.
    Batches are assigned using only keys and lengths, which requires a second scan of ``sequences_df``.
    """
    batches_df = (
        number_in_order(sequences_df.select(key, "n_steps"), [key])
        .selectExpr(key, "n_steps", f"position DIV {batch_size} AS batch_no")
        .select(
            key,
            "batch_no",
            F.max("n_steps").over(Window.partitionBy("batch_no")).alias("padded_steps"),
        )
    )
    padding_sql = (
        "array_repeat(array_repeat(0D, size(inputs[0])), padded_steps - n_steps)"
    )
    return (
        sequences_df.join(batches_df, key)
        .withColumn("inputs", expr(f"concat(inputs, {padding_sql})"))
        .withColumn(
            "mask",
            expr("transform(inputs, step -> transform(step, value -> value != 0))"),
        )
    )
