"""Test panels and features for a few stays against hand-computed values."""

import re

import pytest

from tests.made_up import make_hours_df
from wardline.functions.clinical import WARD_INDICATORS, rate_bin
from wardline.functions.columns import select_features
from wardline.operators.features import (
    FEATURES,
    feature_names,
    join_feature_tables,
    risk_scores,
    stay_features,
)
from wardline.operators.panel import truncate_and_align
from wardline.operators.sequences import InputChoice, hourly_inputs
from wardline.operators.stays import Stays
from wardline.queries.features import (
    patient_features,
    rolling_lab_counts,
    summed_risk_score,
)
from wardline.schema import LABS, WINDOW_LABS

COLUMNS = ("id", "iculos", "hr", "sbp", "resp", "lactate", "sepsislabel")
ROWS = [
    *((1, hour, 70 + hour, 120, 16, 2, 0) for hour in range(1, 15)),
    # Starts after hour 1 and meets both risk criteria.
    (2, 3, 80, 100, 22, 2, 0),
    (2, 4, None, 110, 18, None, 0),
    (2, 5, 100, 90, 24, 4, 1),
    (2, 6, 120, 80, 30, 5, 1),
    # Sepsis onset is on the first row.
    (3, 1, 90, None, None, None, 1),
    (3, 2, 95, 90, 25, 3, 1),
    # The label returns to 0 after onset.
    (4, 1, 60, 120, 16, None, 0),
    (4, 2, 70, 120, 16, 1, 1),
    (4, 3, 80, 120, 16, None, 0),
]


@pytest.fixture(scope="module")
def stays(spark) -> Stays:
    return Stays.of(make_hours_df(spark, [dict(zip(COLUMNS, row)) for row in ROWS]))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stay_features(stays):
    features_df = stay_features(stays)
    assert features_df.columns == ["id", "label", *FEATURES] and len(FEATURES) == 81
    columns = [
        "label",
        "max_iculos",
        "sofa__max",
        "hr__median",
        "hr__std",
        "5w_sum_lactate__mean",
        "freq_lactate",
    ]
    assert [
        tuple(row) for row in features_df.orderBy("id").select(columns).collect()
    ] == [
        pytest.approx((0, 14, 0, 79, 11**0.5, 63 / 11, 1)),
        pytest.approx((1, 5, 1, 90, 200**0.5, 4 / 3, 0.4)),
        pytest.approx((1, 1, 0, 90, None, 0, 0)),
        pytest.approx((1, 2, 0, 70, 10, 2 / 3, 1 / 3)),
    ]


def test_long_stay_with_null_dataset_keeps_features(spark, low_limits):
    hours_df = make_hours_df(
        spark, [{"id": 1, "iculos": 3, "hr": heart_rate} for heart_rate in range(301)]
    )
    features_df = stay_features(
        Stays.of(hours_df.selectExpr("*", "string(NULL) AS dataset")), keep=["dataset"]
    )
    assert features_df.select(
        "id", "dataset", "hr__median", "sbp__median"
    ).collect() == [(1, None, 150, None)]


def test_window_and_lookback_are_configurable(stays):
    features_df = stay_features(stays, window=2, lookback=1)
    assert tuple(features_df.columns[2:]) == feature_names(2)
    assert tuple(
        features_df.where("id = 1").select("2w_sum_lactate__mean", "hr__median").first()
    ) == (3, 83.5)


@pytest.mark.parametrize(("strict", "offsets"), [(False, [-1, 0, 1]), (True, [-1, 0])])
def test_only_strict_truncation_drops_negative_rows_after_onset(stays, strict, offsets):
    truncated_df = truncate_and_align(stays, strict).where("id = 4").rows()
    assert sorted(row.time_bm for row in truncated_df.collect()) == offsets


def test_risk_score_sums_worst_hour_and_median_components(stays):
    assert dict(
        risk_scores(truncate_and_align(stays)).select("id", "score").collect()
    ) == {1: 0, 2: 4, 3: 0, 4: 0}


@pytest.mark.parametrize("window", [None, 3])
@pytest.mark.parametrize("rates", [False, True])
def test_hourly_inputs_support_all_option_combinations(stays, window, rates):
    settings = InputChoice(
        counted=WINDOW_LABS if window else (),
        rated=LABS if rates else (),
        window=window,
    )
    columns = hourly_inputs(truncate_and_align(stays), settings).rows().columns
    assert ("3w_sum_ph" in columns, "freq_ph" in columns) == (window is not None, rates)


def test_unit3_requires_both_units_null_or_both_zero(spark):
    units_df = spark.createDataFrame(
        [(1, 0), (0, 1), (0, 0), (None, None), (None, 0), (1, None)],
        "unit1 int, unit2 int",
    )
    assert [
        row[0] for row in units_df.selectExpr(WARD_INDICATORS["unit3"]).collect()
    ] == [0, 0, 1, 1, 0, 0]


def test_rate_bins(spark):
    rates_df = spark.createDataFrame(
        [0.0, 0.15, 0.16, 0.49, 0.5, 1.49, 2.5, 3.0], "double"
    )
    assert [row[0] for row in rates_df.selectExpr(rate_bin("value")).collect()] == [
        0,
        0,
        0.5,
        0.5,
        1,
        1,
        3,
        3,
    ]


def test_select_features_by_name_substring_and_exclusion(spark):
    df = spark.createDataFrame(
        [], "id long, freq_a double, `5w_a` double, freq_b double"
    )
    assert select_features(df, ["freq_b", "5w_a"]).columns == ["freq_b", "5w_a"]
    assert select_features(df, contains="freq").columns == ["freq_a", "freq_b"]
    assert select_features(df, exclude=["id", "freq_a"]).columns == ["5w_a", "freq_b"]


def test_feature_tables_are_joined_on_row_id(stays):
    hours_df = stays.rows("row_id", "hr")
    truncated_df = truncate_and_align(stays).rows("row_id", "time_bm")
    assert join_feature_tables("row_id", hours_df, truncated_df).count() == 21
    assert (
        join_feature_tables("row_id", hours_df, truncated_df, how="left").count() == 23
    )
    with pytest.raises(ValueError, match="hr"):
        join_feature_tables("row_id", hours_df, hours_df)


@pytest.mark.parametrize("query", [patient_features, rolling_lab_counts])
def test_typical_stays_need_one_shuffle_one_sort_and_no_python_udfs(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_unused_columns_are_pruned(spark, awkward_dir):
    scanned_cols = re.search(
        r"FileScan parquet \[(.*?)]",
        get_executed_plan(summed_risk_score(spark, awkward_dir)),
    )[1]
    assert set(re.findall(r"(\w+)#", scanned_cols)) == {
        "row_id",
        "id",
        "sbp",
        "resp",
        "iculos",
        "sepsislabel",
    }
