"""Tests that streams and incremental refreshes match batch results regardless of arrival order, batching or restarts."""

import json
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_hours_df, make_hours_table
from wardline.models.trees import SavedTrees
from wardline.operators.features import nest_features
from wardline.plans.refresh import FeatureStore
from wardline.queries import incremental_sql
from wardline.queries.features_sql import PATIENT_FEATURES
from wardline.queries.inputs import load_tree_tables
from wardline.settings import HISTORY_FILE_ROWS
from wardline.sources.history import HistoryTable
from wardline.sources.stored import CommitLog
from wardline.sources.tables import read_hours, stream_hours
from wardline.streaming.features import (
    read_features,
    read_scores,
    start_features,
    start_scores,
)
from wardline.streaming.files import build_latest_predictions_table, start_ingest
from wardline.streaming.hours import (
    CURRENT_HOURS,
    DAILY_RISK_FLAGS,
    LAB_ACTIVITY,
    ONSET_STATE,
)


def write_stream_part(source_path: str, feed_dir, part: int, n_parts: int = 3) -> None:
    table = pq.read_table(source_path)
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(list(range(part, len(table), n_parts))),
        feed_dir / f"part-{part}.parquet",
    )


@pytest.mark.parametrize(
    ("table", "sql"),
    [
        pytest.param(
            CURRENT_HOURS, incremental_sql.STREAM_UPSERT_HOURS, id="current_hours"
        ),
        pytest.param(ONSET_STATE, incremental_sql.STREAM_ONSET_STATE, id="onset_state"),
        pytest.param(
            LAB_ACTIVITY, incremental_sql.STREAM_LAB_ACTIVITY, id="lab_activity"
        ),
        pytest.param(
            DAILY_RISK_FLAGS,
            incremental_sql.STREAM_DAILY_RISK_FLAGS,
            id="daily_risk_flags",
        ),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, awkward_dir, tmp_path, table, sql
):
    feed_dir = tmp_path / "feed"
    for parts in ([2], [0, 1]):
        for part in parts:
            write_stream_part(f"{awkward_dir}/icu_hours.parquet", feed_dir, part)
        result = table.catch_up(
            stream_hours(spark, str(feed_dir), files_per_batch=1),
            str(tmp_path / "table"),
        )
    assert CommitLog(spark, str(tmp_path / "table")).latest() == 3
    assert_same_rows(result, run_sql(sql, awkward_dir))


@pytest.mark.parametrize("stored_before_the_crash", [False, True])
def test_failed_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, stored_before_the_crash
):
    source_path = f"{awkward_dir}/icu_hours.parquet"
    original_commit = CommitLog.commit

    def failing_commit(commit_log, number, write):
        if stored_before_the_crash:
            original_commit(commit_log, number, write)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "commit", failing_commit)
        ONSET_STATE.catch_up(stream_hours(spark, source_path), str(tmp_path))
    result = ONSET_STATE.catch_up(stream_hours(spark, source_path), str(tmp_path))
    assert_same_rows(result, run_sql(incremental_sql.STREAM_ONSET_STATE, awkward_dir))


def test_streaming_features_match_batch_result_after_each_restart(
    spark, awkward_dir, tmp_path
):
    feed_dir = tmp_path / "icu_hours.parquet"
    table_path = str(tmp_path / "table")
    for parts in ([2], [0, 1]):
        for part in parts:
            write_stream_part(f"{awkward_dir}/icu_hours.parquet", feed_dir, part)
        start_features(
            stream_hours(spark, str(feed_dir), files_per_batch=1), table_path
        ).awaitTermination()
        assert_same_rows(
            nest_features(read_features(spark, table_path)),
            run_sql(PATIENT_FEATURES, str(tmp_path)),
        )


def test_refresh_is_idempotent_and_updates_only_patients_in_batch(spark, tmp_path):
    first_batch = [
        {"id": patient_id, "iculos": 5, "hr": 80} for patient_id in (1, 2, 3)
    ]
    second_batch = [
        {"row_id": 10, "id": 2, "iculos": 2, "sepsislabel": 1},
        {"row_id": 11, "id": 3, "iculos": 50, "gender": None},
        {"row_id": 12, "id": 4, "iculos": 1},
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.apply(1, make_hours_df(spark, first_batch))
    # Modify patient 1's history outside the store to verify that it is not read again.
    history_df = make_hours_df(spark, [{**first_batch[0], "hr": 0}, *first_batch[1:]])
    for _ in range(2):
        store.apply(2, make_hours_df(spark, second_batch), history_df)
        assert sorted(
            store.read()
            .select("id", "change", "label", "max_iculos", "hr__max")
            .collect()
        ) == [
            (1, "kept", 0, 5, 80),
            (2, "updated", 1, 2, 80),
            (4, "inserted", 0, 1, None),
        ]


def test_history_lookup_prunes_files_by_patient_id(spark, awkward_dir, tmp_path):
    hours_df = read_hours(spark, awkward_dir)
    history = HistoryTable(CommitLog(spark, str(tmp_path)))
    spark.conf.set(HISTORY_FILE_ROWS.key, "100")
    try:
        for batch_id in (1, 2, 3, 3):
            history.append(batch_id, hours_df.where(f"row_id % 3 = {batch_id - 1}"))
    finally:
        spark.conf.unset(HISTORY_FILE_ROWS.key)

    pruned_df = history.covering(spark.range(40, 41))

    ids_by_file = {
        path.name: pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.glob("*[23]/*/rows/*.parquet")
    }
    assert {os.path.basename(path) for path in pruned_df.inputFiles()} == {
        name for name in ids_by_file if 40 in ids_by_file[name]
    }
    assert len(pruned_df.inputFiles()) <= 4 < 15 < len(ids_by_file)
    assert_same_rows(pruned_df.where("id = 40"), hours_df.where("id = 40"))
    assert history.covering(spark.range(-5, 0)).isEmpty()


def test_late_rows_update_delete_and_reinsert_scores(spark, awkward_dir, tmp_path):
    model = SavedTrees.load(*load_tree_tables(spark, awkward_dir))
    feed_dir = tmp_path / "icu_hours.parquet"
    table_path = tmp_path / "table"
    batches = [
        [
            {"row_id": patient_id, "id": patient_id, "iculos": 5, "hr": 80}
            for patient_id in (1, 2, 3)
        ],
        [
            {"row_id": 4, "id": 2, "iculos": 2, "sepsislabel": 1},
            {"row_id": 5, "id": 3, "iculos": 50, "gender": None},
        ],
        [
            {"row_id": 6, "id": 3, "iculos": 45, "lactate": 6},
            {"row_id": 7, "id": 9, "iculos": 1},
        ],
    ]
    feed_dir.mkdir()
    for name in ("model_features", "tree_nodes"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")

    for batch_id, (rows, expected_ids) in enumerate(
        zip(batches, [[1, 2, 3], [1, 2], [1, 2, 3, 9]])
    ):
        pq.write_table(make_hours_table(rows), feed_dir / f"{batch_id}.parquet")
        start_scores(
            stream_hours(spark, str(feed_dir)), str(table_path), model
        ).awaitTermination()
        scores = read_scores(spark, str(table_path)).toArrow()
        assert sorted(scores["id"].to_pylist()) == expected_ids
        assert_same_rows(
            scores, run_sql(incremental_sql.STREAM_PATIENT_SCORES, str(tmp_path))
        )
    assert sorted(
        pq.read_table(CommitLog(spark, f"{table_path}/scores").folder(3))[
            "id"
        ].to_pylist()
    ) == [3, 9]
