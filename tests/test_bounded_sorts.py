"""Test that steps that sort hourly rows scale their task count with input size without changing the results."""

from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows
from tests.made_up import make_hours_df, random_stay
from tests.measuring import count_tasks_by_stage
from wardline.functions.columns import nan_to_null
from wardline.operators.activity import last_observed, with_rolling_counts
from wardline.operators.features import (
    features_ahead_of_anchor,
    features_at_every_hour,
    stay_features,
)
from wardline.operators.stays import Stays
from wardline.plans.prepare import split_and_store
from wardline.plans.tabular import Patients
from wardline.settings import GROUP_ROWS, SORTED_ROWS
from wardline.streaming.hours import CURRENT_HOURS


@pytest.fixture(scope="module")
def hours(spark) -> DataFrame:
    """Synthetic stays: 40 with 10 rows each, plus one with 300 rows that gets split into slices."""
    rng = np.random.default_rng(0)
    rows = [
        row
        for patient in range(40)
        for row in random_stay(rng, patient, list(range(1, 11)), None)
    ]
    rows += random_stay(rng, 40, list(range(1, 31)) * 10, None)
    return nan_to_null(make_hours_df(spark, rows)).coalesce(2).localCheckpoint()


def assert_sorted_in_many_tasks(
    spark, build_df: Callable[[], DataFrame], copies: int = 1
) -> None:
    results = []
    conf = {SORTED_ROWS.key: 20 * copies, GROUP_ROWS.key: 100}
    assert (
        max(
            count_tasks_by_stage(
                spark, lambda: results.append(build_df().toArrow()), conf
            )
        )
        >= 20
    )
    assert_same_rows(results[0], build_df())


def test_features_at_every_hour(spark, hours):
    assert_sorted_in_many_tasks(
        spark, lambda: features_at_every_hour(Stays.of(hours)), copies=11
    )


def test_features_ahead_of_anchor(spark, hours):
    assert_sorted_in_many_tasks(
        spark, lambda: features_ahead_of_anchor(Stays.of(hours), [0, 3]), copies=2
    )


def test_last_observed_values(spark, hours):
    assert_sorted_in_many_tasks(spark, lambda: last_observed(hours, ["hr", "lactate"]))


def test_split_and_store(spark, hours, tmp_path_factory):
    def write_and_read_split() -> DataFrame:
        split_and_store(hours, path := f"{tmp_path_factory.mktemp('split')}/sides")
        return spark.read.parquet(path).coalesce(1)

    assert_sorted_in_many_tasks(spark, write_and_read_split)


def test_deduplication_to_latest_record(spark, hours):
    assert_sorted_in_many_tasks(
        spark, lambda: CURRENT_HOURS.merge(CURRENT_HOURS.prepare(hours))
    )


def test_stay_features(spark, hours):
    assert_sorted_in_many_tasks(
        spark, lambda: stay_features(Stays.of(hours.where("id < 40")))
    )


def test_patient_features_with_dataset_assignments(spark, hours):
    splits_df = spark.range(40, numPartitions=1).selectExpr("id", "'train' AS dataset")
    assert_sorted_in_many_tasks(
        spark, lambda: Patients.of(hours, splits_df, datasets=["train"]).table.flat()
    )


def test_rolling_counts_for_long_stay(spark, hours):
    single_stay_df = hours.withColumn("id", hours["id"] * 0)
    assert_sorted_in_many_tasks(
        spark, lambda: with_rolling_counts(Stays.of(single_stay_df), ["lactate"]).rows()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_stays", [1, 100])
def test_join_shuffles_hours_once_with_or_without_broadcast(
    spark, hours, how, broadcast_stays
):
    splits_df = spark.range(3, 50).selectExpr("id", "'train' AS dataset")
    captured = {}

    def run_join() -> None:
        df = (
            Stays.of(hours)
            .join_in_bounded_tasks(splits_df, how)
            .short_in_bounded_tasks()
            .rows("id", "row_id", "dataset")
        )
        captured.update(
            plan=df._jdf.queryExecution().executedPlan().toString(), rows=df.toArrow()
        )

    conf = {SORTED_ROWS.key: 20, "spark.wardline.broadcastStays": broadcast_stays}
    assert (
        max(
            count_tasks_by_stage(
                spark, run_join, {**conf, "spark.sql.autoBroadcastJoinThreshold": -1}
            )
        )
        >= 20
    )
    assert captured["plan"].count("Exchange") == 2 and (
        "Broadcast" in captured["plan"]
    ) == (broadcast_stays == 100)
    assert_same_rows(
        captured["rows"],
        hours.join(splits_df, "id", how).select("id", "row_id", "dataset"),
    )
