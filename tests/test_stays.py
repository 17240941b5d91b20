"""Test that slicing long stays preserves window function results and mitigates data skew."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from wardline.operators.slicing import Slicing, find_slicing
from wardline.operators.stays import SLICE, Stays
from wardline.queries.features import patient_features
from wardline.queries.sequences import sequence_features_with_windows
from wardline.schema import PanelSpec
from wardline.sources.workspace import write_and_read

READINGS = PanelSpec("device", ("tick", "serial"))


@pytest.fixture(scope="module")
def readings() -> pd.DataFrame:
    """Generate skewed readings: two devices are hot keys, and one of them has nearly all its rows at a single tick."""
    rng = np.random.default_rng(0)
    devices = rng.choice(
        ["busy", "stuck", *"abcdefghijklmnopqrstuvwxyz"],
        3000,
        p=[0.37, 0.37, *[0.01] * 26],
    )
    ticks = np.where(
        (devices == "stuck") & (rng.random(3000) < 0.9), 5, rng.integers(-20, 20, 3000)
    )
    serials = rng.permutation(3000)
    values = rng.integers(-9, 9, 3000)
    return pd.DataFrame(
        {"device": devices, "tick": ticks, "serial": serials, "x": values}
    )


def assert_windows_match_reference(stays: Stays, readings: pd.DataFrame) -> None:
    stays = stays.with_trailing({"recent": ("sum", "x")}, 4).with_running(
        {"so_far": ("sum", "x"), "low": ("min", "x")}
    )
    actual = (
        stays.with_totals({"total": ("sum", "x")})
        .rows()
        .toPandas()
        .set_index("serial")
        .sort_index()
    )
    x = readings.sort_values(["tick", "serial"]).set_index("serial").groupby("device").x
    expected = {
        "recent": x.rolling(5, min_periods=1).sum().droplevel(0),
        "so_far": x.cumsum(),
        "low": x.cummin(),
        "total": x.transform("sum"),
    }
    for name, values in expected.items():
        assert actual[name].tolist() == values.sort_index().tolist(), name


def test_windows_do_not_depend_on_slicing(spark, readings, any_limits):
    assert_windows_match_reference(
        Stays.of(spark.createDataFrame(readings), READINGS), readings
    )


def test_windows_span_empty_and_small_slices(spark, readings):
    sample = readings[readings.device == "busy"].head(50)
    df = spark.createDataFrame(sample)
    slicing = Slicing(lit(True), col("tick"), len(sample))
    assert_windows_match_reference(
        Stays(READINGS, df.limit(0), df.withColumn(SLICE, slicing.slice_no), slicing),
        sample,
    )


def test_slices_respect_size_limit_with_duplicate_ticks(spark, readings, low_limits):
    stays = Stays.of(spark.createDataFrame(readings), READINGS)
    slice_sizes = stays.long.groupBy("device", SLICE).count().toPandas()
    assert set(slice_sizes.device) == {"busy", "stuck"}
    assert slice_sizes["count"].max() <= 100


def test_slicing_is_skipped_without_long_stays(spark, readings, low_limits):
    assert (
        find_slicing(
            spark.createDataFrame(readings[readings.device.str.len() == 1]), READINGS
        )
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sliced_join_matches_dataframe_join(spark, readings, low_limits, how):
    readings_df = spark.createDataFrame(readings)
    owners_df = spark.createDataFrame(
        [("busy", 1), ("a", 2), ("unknown", 3), (None, 4)], "device string, owner int"
    )
    joined_df = Stays.of(readings_df, READINGS).join(owners_df, how).rows()
    assert sorted(joined_df.collect()) == sorted(
        readings_df.join(owners_df, "device", how).collect()
    )


@pytest.mark.parametrize("query", [patient_features, sequence_features_with_windows])
def test_long_stays_are_scanned_from_source_once(
    spark, awkward_dir, low_limits, monkeypatch, query
):
    materialized_dfs = []

    def spy_write_and_read(df):
        materialized_dfs.append(df)
        return write_and_read(df)

    monkeypatch.setattr("wardline.operators.stays.write_and_read", spy_write_and_read)
    result = query(spark, awkward_dir)
    plans = [
        df._jdf.queryExecution().sparkPlan().collectLeaves()
        for df in (result, *materialized_dfs)
    ]
    leaves = [plan.apply(i) for plan in plans for i in range(plan.size())]
    paths = [
        str(leaf.relation().location().rootPaths())
        for leaf in leaves
        if "parquet" in leaf.nodeName()
    ]
    assert materialized_dfs and sum("icu_hours" in path for path in paths) == 2
