"""Test feed audit edge cases that the SQL parity tests don't cover."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.made_up import make_hours_table
from wardline.queries.panel import audit_stays


@pytest.fixture
def zone_with_summer_time(spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_arrival_order_ignores_session_dst_transition(
    spark, tmp_path, zone_with_summer_time, any_limits
):
    before_dst = datetime(2024, 3, 10, 1)
    arrival_times = [before_dst + timedelta(minutes=minute) for minute in range(240)]
    arrival_times[7] = arrival_times[-1]
    rows = [
        {"id": 1, "iculos": hour, "received_at": received_at}
        for hour, received_at in enumerate(arrival_times)
    ]
    pq.write_table(make_hours_table(rows), tmp_path / "icu_hours.parquet")
    assert audit_stays(spark, str(tmp_path)).first().late_rows == 1


def test_same_value_in_different_column_conflicts_but_nan_vs_null_does_not(
    spark, tmp_path
):
    versions = {
        1: [{"hr": 80}, {"o2sat": 80}],
        2: [{"hr": float("nan")}, {}],
        3: [{"hr": 0.0}, {"hr": -0.0}],
    }
    rows = [
        {"id": patient, "iculos": 1, **values}
        for patient in versions
        for values in versions[patient]
    ]
    pq.write_table(make_hours_table(rows), tmp_path / "icu_hours.parquet")
    assert dict(
        audit_stays(spark, str(tmp_path)).select("id", "conflicting_hours").collect()
    ) == {1: 1, 2: 0, 3: 0}
