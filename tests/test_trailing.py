"""Tests for single-pass trailing window statistics against an explode-and-aggregate reference."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_hours_df, random_stay
from tests.measuring import count_tasks_by_stage
from wardline.functions.columns import nan_to_null
from wardline.operators.features import features_at_every_hour, summarize_stays
from wardline.operators.stays import Stays
from wardline.operators.trailing import summarize_trailing
from wardline.schema import FEED_SPEC, PanelSpec

SPEC = PanelSpec("id", ("hour", "row_id"))
STATISTICS = {"level": ("mean", "min", "max", "std", "median"), "row_id": ("max",)}


@pytest.mark.parametrize(("lookback", "batch_rows"), [(0, 10_000), (4, 7), (4, 1)])
def test_handles_duplicate_and_missing_hours_across_arrow_batches(
    spark, lookback, batch_rows
):
    rng, results = np.random.default_rng(0), []
    columns = {
        "id": rng.geometric(0.3, 200),
        "hour": rng.integers(20, size=200),
        "row_id": range(200),
    }
    level = np.where(rng.random(200) < 0.5, np.nan, rng.normal(size=200))
    df = nan_to_null(spark.createDataFrame(pd.DataFrame({**columns, "level": level})))
    exploded_df = df.selectExpr(
        "id", "row_id", "level", f"explode(sequence(hour, hour + {lookback})) AS hour"
    )
    expected_df = summarize_stays(
        Stays.bounded(exploded_df, SPEC), STATISTICS, ["hour"]
    ).join(df, ["id", "hour"], "semi")

    summary_df = summarize_trailing(df, SPEC, STATISTICS, lookback).select(
        *expected_df.columns
    )
    conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    count_tasks_by_stage(spark, lambda: results.append(summary_df.toArrow()), conf)

    assert_same_rows(results[0], expected_df)


def test_short_stays_are_not_exploded(spark, capsys):
    hours_df = make_hours_df(
        spark, random_stay(np.random.default_rng(0), 1, [1, 2, 3], None)
    )
    features_at_every_hour(Stays.bounded(hours_df, FEED_SPEC)).explain()
    assert "Generate" not in capsys.readouterr().out
