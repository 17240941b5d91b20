"""Queries that derive hourly and per-patient features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.clinical import (
    RISK_FLAG,
    WARD_INDICATORS,
    fast_resp_flag,
    low_sbp_flag,
)
from wardline.functions.columns import aliased_columns
from wardline.operators.activity import (
    count_name,
    last_observed,
    observation_counts,
    with_rolling_counts,
    with_running_rates,
)
from wardline.operators.features import (
    RATES,
    features_for_lookbacks,
    join_feature_tables,
    nest_features,
    risk_scores,
    stay_features,
    stay_maxima,
)
from wardline.operators.panel import truncate_at_onset
from wardline.queries.inputs import load_panel, load_sets, load_stays
from wardline.schema import LABS, MEASURES
from wardline.sources.tables import read_hours

COMPARED_LOOKBACKS = (5, 10, 24)


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 81 features per patient, covering the hours up to onset or discharge and lab test frequencies."""
    return nest_features(stay_features(load_stays(spark, data_dir)))


def features_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient features with lookback windows of 5, 10 and 24 hours for comparison."""
    features_df = nest_features(
        features_for_lookbacks(load_stays(spark, data_dir), COMPARED_LOOKBACKS)
    )
    return features_df.selectExpr("lookback", "* EXCEPT (lookback)")


def rolling_lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lab's results over a rolling window of the current panel row and the five preceding rows."""
    return with_rolling_counts(load_panel(spark, data_dir), LABS).rows(
        "row_id", "id", "iculos", *map(count_name, LABS)
    )


def running_lab_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab's cumulative result count divided by the elapsed hours of stay, for every panel row."""
    return with_running_rates(load_panel(spark, data_dir), LABS).rows(
        "row_id", "id", "iculos", *RATES
    )


def lab_counts_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's panel rows and results per lab."""
    return observation_counts(truncate_at_onset(read_hours(spark, data_dir)), LABS)


def last_observed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's last non-null value of every vital and lab, with the hour it was measured."""
    return last_observed(truncate_at_onset(read_hours(spark, data_dir)), MEASURES)


def unit_and_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null-filled ward indicators and low systolic pressure and high respiratory rate flags per hourly row."""
    flags = {
        **WARD_INDICATORS,
        "low_sbp": low_sbp_flag(),
        "fast_resp": fast_resp_flag(),
        "sofa": RISK_FLAG,
    }
    return read_hours(spark, data_dir).select(
        "row_id", "id", "iculos", *aliased_columns(flags)
    )


def summed_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's risk score (0 to 4) from systolic pressure and respiratory rate thresholds."""
    scores = risk_scores(load_panel(spark, data_dir))
    return scores.select(
        "id",
        "label",
        "sbp_median",
        "resp_median",
        "hour_points",
        "median_points",
        "score",
        "flag",
    )


def patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient for chart review: demographics, dataset split, lactate count and risk score."""
    panel = truncate_at_onset(read_hours(spark, data_dir))
    return join_feature_tables(
        "id",
        stay_maxima(panel, ["gender", "age"]),
        load_sets(spark, data_dir),
        observation_counts(panel, ["lactate"]),
        summed_risk_score(spark, data_dir).select("id", "score"),
        how="left",
    )
