"""Test patient file parsing, validation and preparation. All files, including malformed ones, are synthetic."""

from pathlib import Path

import pandas as pd
import pytest

from tests.comparing import assert_same_rows, read_csv_folder
from tests.made_up import make_files_df
from wardline.operators.sequences import NETWORK_INPUTS
from wardline.plans.loading import import_from_files, prepare_from_files, validate_files
from wardline.queries.inputs import load_panel
from wardline.schema import PANEL_FIELDS


def test_quarantines_rejected_files_and_bad_lines(spark, tmp_path):
    file_contents = {
        "p_1.psv": "ICULOS\r\n1\r\n\r\nICULOS\r\n2|3",
        "p_2.psv": "\nICULOS\n1",
        "p_3.psv": "ICULOS\n",
        "notes": "x",
    }
    validate_files(make_files_df(spark, file_contents), str(tmp_path))
    rejected = dict(spark.read.parquet(str(tmp_path / "rejected_files")).collect())
    assert rejected == {
        "p_2.psv": "bad_header",
        "p_3.psv": "no_rows",
        "notes": "bad_name",
    }
    bad_lines_df = spark.read.parquet(str(tmp_path / "bad_lines"))
    assert sorted(bad_lines_df.collect()) == [
        ("p_1.psv", 4, "ICULOS"),
        ("p_1.psv", 5, "2|3"),
    ]


def test_prepared_tables_match_returned_summary(spark, awkward_dir, tmp_path):
    stays = prepare_from_files(
        spark, f"{awkward_dir}/patient_files.parquet", str(tmp_path)
    ).toPandas()
    train_dir_stays = stays[stays.file_path.str.startswith("train/")]
    assert train_dir_stays.dataset.value_counts().to_dict() == {"train": 11, "val": 3}
    assert set(stays.drop(train_dir_stays.index).dataset) == {"test"}
    assert "test/23" not in set(stays.file_path)

    means = read_csv_folder(tmp_path / "means").set_index("feature")["mean"]
    for dataset, summary in stays.groupby("dataset"):
        panel = read_csv_folder(tmp_path / "panels" / f"dataset={dataset}")
        sequences = read_csv_folder(tmp_path / "sequences" / f"dataset={dataset}")
        assert (tuple(panel.columns), len(panel)) == (
            PANEL_FIELDS,
            summary.panel_rows.sum(),
        )
        assert tuple(sequences.columns) == (*NETWORK_INPUTS, "label", "id")
        assert len(sequences) == summary.sequence_rows.sum()
        assert sorted(sequences.hr) == pytest.approx(
            sorted(panel[panel.time_bm >= -10].hr.fillna(means["hr"]))
        )
        if dataset == "train":
            pd.testing.assert_series_equal(
                means[list(PANEL_FIELDS)], panel.mean(), check_names=False
            )


def test_import_and_prepare_produce_same_stays_and_split(spark, awkward_dir, tmp_path):
    bundle_path = f"{awkward_dir}/patient_files.parquet"
    import_dir = str(tmp_path / "imported")
    stays = import_from_files(spark, bundle_path, import_dir)
    row_counts = load_panel(spark, import_dir).aggregate(
        {"panel_rows": "count(*)"}, by=["label", "max_iculos"]
    )
    actual = (
        stays.join(row_counts, "id").drop("id").withColumnRenamed("patient_id", "id")
    )
    assert_same_rows(
        actual,
        prepare_from_files(spark, bundle_path, str(tmp_path / "prepared")).select(
            actual.columns
        ),
    )
