"""End-to-end CLI tests: train and save models, then score a directory of synthetic patient files."""

from collections import Counter

import pytest

from tests.comparing import assert_same_rows, read_csv_folder, run_sql
from tests.made_up import make_edge_case_files, write_files
from wardline.cli import main
from wardline.models.trees import SavedTrees
from wardline.queries import exploration_sql, incremental_sql
from wardline.queries.inputs import load_tree_tables
from wardline.sources.stored import read_latest_version
from wardline.streaming.features import read_scores
from wardline.streaming.files import build_latest_predictions_table, read_ingested
from wardline.streaming.hours import ONSET_STATE

# One prediction per file with at least one valid line. Two files belong to patient 1.
SCORED_IDS = [1, *range(1, 16), *range(20, 25)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("drop")
    write_files(
        path,
        {
            name: content
            for name, content in make_edge_case_files().items()
            if content is not None
        },
    )
    return str(path)


def test_train_tabular_model_and_score_directory(spark, awkward_dir, folder, tmp_path):
    train_dir = tmp_path / "trained"
    score_dir = tmp_path / "scored"
    main(
        [
            "train",
            awkward_dir,
            str(train_dir),
            "--kind=forest",
            "--n-trees=5",
            "--window=3",
            "--save-model",
        ]
    )
    main(
        [
            "score-fitted",
            folder,
            str(score_dir),
            f"--model={train_dir}/model",
            f"--imputer={train_dir}/imputer",
        ]
    )
    assert (
        sorted(read_csv_folder(score_dir / "predictions", header=None)[0]) == SCORED_IDS
    )
    labelled_counts = read_csv_folder(score_dir / "metrics")[
        ["tp", "fp", "fn", "tn"]
    ].sum(axis=1)
    assert labelled_counts.tolist() == [len(SCORED_IDS) - 2]


def test_train_network_and_score_directory(spark, awkward_dir, folder, tmp_path):
    train_dir = tmp_path / "trained"
    score_dir = tmp_path / "scored"
    main(
        [
            "train-network",
            awkward_dir,
            str(train_dir),
            "--n-layers=1",
            "--max-epochs=1",
            "--bidirectional",
        ]
    )
    main(["score-network", folder, str(score_dir), f"--model={train_dir}"])
    predictions = read_csv_folder(score_dir / "predictions")
    # Unlike the tabular feature pipeline, the network also accepts files with no gender.
    assert (list(predictions), sorted(predictions.ID)) == (
        ["ID", "SepsisLabel"],
        [*SCORED_IDS, 25],
    )

    with pytest.raises(ValueError, match="other settings"):
        main(["train-network", awkward_dir, str(train_dir), "--n-layers=2"])


def test_report_can_be_rerun(spark, awkward_dir, tmp_path, capsys):
    outputs = []
    for _ in range(2):
        main(["report", awkward_dir, str(tmp_path), "--hourly"])
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1] and "class_trajectories" in outputs[0]
    assert (
        read_latest_version(spark, str(tmp_path / "vital_correlation_matrix")).count()
        == 36
    )


def test_cohort_report_tables_match_reference_sql(spark, awkward_dir, tmp_path):
    main(["report", awkward_dir, str(tmp_path)])
    assert len(list(tmp_path.iterdir())) == 10
    for name in (
        "category_counts",
        "feature_completeness",
        "binned_rate_distribution",
        "feature_histograms",
    ):
        expected = run_sql(getattr(exploration_sql, name.upper()), awkward_dir)
        assert_same_rows(read_latest_version(spark, str(tmp_path / name)), expected)


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    main(["query", awkward_dir, "category_counts", f"--output={tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4


def test_imported_files_can_be_streamed(spark, folder, tmp_path):
    main(["import-files", folder, f"{tmp_path}/data"])
    main(
        [
            "follow",
            f"{tmp_path}/data/icu_hours.parquet",
            f"{tmp_path}/onsets",
            "--table=onset-state",
        ]
    )
    imported_df = spark.read.parquet(f"{tmp_path}/data/patient_sets.parquet")
    septic_df = (
        ONSET_STATE.read(spark, f"{tmp_path}/onsets")
        .where("label = 1")
        .join(imported_df, "id")
    )
    assert sorted(row.patient_id for row in septic_df.collect()) == [4, 8, 12, 20, 21]


def test_ingest_and_validate_quarantine_same_lines(spark, folder, tmp_path):
    main(["validate", folder, f"{tmp_path}/checked"])
    main(["ingest", folder, f"{tmp_path}/loaded"])
    quarantined_df = spark.read.parquet(f"{tmp_path}/checked/bad_lines")
    malformed_lines = [
        "3.5||70|1",
        "4||fast|1",
        "5||1e999|1",
        "2|2",
        "3|",
        "|0",
        "4|1|",
    ]
    repeated_header, *_, truncated_line = make_edge_case_files()["train/_22.psv"].split(
        "\n"
    )
    malformed_lines += [repeated_header, truncated_line]
    assert sorted(row.line for row in quarantined_df.collect()) == sorted(
        malformed_lines
    )
    assert_same_rows(
        read_ingested(spark, f"{tmp_path}/loaded", "bad_lines"), quarantined_df
    )


def test_incoming_files_are_scored(spark, awkward_dir, folder, tmp_path):
    main(["score-arrivals", awkward_dir, folder, str(tmp_path)])
    predictions_df = build_latest_predictions_table(
        SavedTrees.load(*load_tree_tables(spark, awkward_dir))
    ).read(spark, str(tmp_path))
    assert dict(predictions_df.select("id", "n_files").collect()) == Counter(SCORED_IDS)


def test_streaming_scores_match_reference_sql(spark, awkward_dir, tmp_path):
    main(
        [
            "follow-scores",
            awkward_dir,
            f"{awkward_dir}/icu_hours.parquet",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        read_scores(spark, str(tmp_path)),
        run_sql(incremental_sql.STREAM_PATIENT_SCORES, awkward_dir),
    )
