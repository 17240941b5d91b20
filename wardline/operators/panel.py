"""Truncates stays at onset, labels them and aligns them on an anchor hour.

The onset is a stay's first row with the event. A *panel* contains the onset row and the rows without
the event, so that models never train on hours in which the patient is already known to be septic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardline.functions.columns import aliased_columns
from wardline.operators.stays import Stays
from wardline.schema import (
    ANCHOR,
    DEFAULT_LOOKBACK,
    FEED_SPEC,
    LABEL,
    OFFSET,
    PanelSpec,
)


def truncate_and_align(stays: Stays, strict: bool = False) -> Stays:
    """Build the panel, adding each stay's label and anchor hour, and each row's offset from the anchor.

    The anchor is the onset hour, or the last hour if the stay has no onset. Rows where the event
    returns to 0 after the onset are kept, with positive offsets, unless ``strict`` is set.
    """
    event_col = stays.spec.event
    time_col = stays.spec.time
    sort_key = f"struct({', '.join(stays.spec.order)})"
    condition = (
        f"_onset IS NULL OR {sort_key} <= _onset"
        if strict
        else f"{event_col} = 0 OR {sort_key} = _onset"
    )
    last_hour = time_col if strict else f"if({event_col} = 0, {time_col}, NULL)"
    anchor = f"coalesce(_onset.{time_col}, _last_hour)"
    return (
        stays.with_totals(
            {
                "_onset": ("min", f"if({event_col} = 1, {sort_key}, NULL)"),
                "_last_hour": ("max", last_hour),
            }
        )
        .where(condition)
        .with_columns(
            {
                LABEL: "if(_onset IS NULL, 0, 1)",
                ANCHOR: anchor,
                OFFSET: f"{time_col} - {anchor}",
            }
        )
        .drop("_onset", "_last_hour")
    )


def truncate_at_onset(df: DataFrame, spec: PanelSpec = FEED_SPEC) -> DataFrame:
    """Return the panel rows without labels or offsets.

    Only onset candidates are shuffled (one per stay per task), so this is cheaper than
    ``truncate_and_align`` when the result will be aggregated.
    """
    row_number = F.row_number().over(Window.partitionBy(spec.key).orderBy(*spec.order))
    onsets_df = (
        df.where(f"{spec.event} = 1")
        .withColumn("_position", row_number)
        .where("_position = 1")
    )
    return df.where(f"{spec.event} = 0").unionByName(onsets_df.drop("_position"))


def stay_anchors(df: DataFrame, spec: PanelSpec = FEED_SPEC) -> DataFrame:
    """Compute the label and anchor hour of each panel stay, using partial aggregation over three columns."""
    onset = f"min({spec.time}) FILTER (WHERE {spec.event} = 1)"
    last_hour = f"max({spec.time})"
    agg_exprs = {LABEL: f"max({spec.event})", ANCHOR: f"coalesce({onset}, {last_hour})"}
    return (
        df.where(f"{spec.event} IN (0, 1)")
        .groupBy(spec.key)
        .agg(*aliased_columns(agg_exprs))
    )


def filter_to_lookback(panel: Stays, lookback: int = DEFAULT_LOOKBACK) -> Stays:
    """Keep rows from ``lookback`` hours before the anchor onward, measured by time rather than row count."""
    return panel.where(f"{OFFSET} >= {-lookback}")


def with_hours_to_last(stays: Stays) -> Stays:
    """Add each stay's last hour, and the time remaining until it as ``hours_to_last``."""
    time_col = stays.spec.time
    return stays.with_totals({f"last_{time_col}": ("max", time_col)}).with_columns(
        {"hours_to_last": f"{time_col} - last_{time_col}"}
    )


def number_steps(stays: Stays) -> Stays:
    """Add ``step_no``, the one-based row number within each stay."""
    return stays.with_running({"step_no": ("sum", "1L")})


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``origin`` holds each source's keyword name."""
    tagged_dfs = [
        df.select(lit(origin).alias("origin"), "*") for origin, df in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
