"""Tests that intermediate parsed records use less storage than the source text files."""

from pathlib import Path

import pandas as pd
import pytest
from wardline.plans.loading import import_from_files
from wardline.schema import FILE_HEADER
from wardline.sources.tables import read_hours, read_table

N_FILES, N_HOURS = 20, 500


@pytest.fixture
def delivery(tmp_path) -> Path:
    """Write synthetic patient files with heart rate as the only measurement."""
    record = {"HR": 80, "Gender": 1, "ICULOS": range(1, N_HOURS + 1), "SepsisLabel": 0}
    stay_pdf = pd.DataFrame(record, columns=FILE_HEADER)
    train_dir = tmp_path / "delivery" / "train"
    train_dir.mkdir(parents=True)
    for patient_id in range(N_FILES):
        stay_pdf.to_csv(
            train_dir / f"patient_{patient_id}.psv", sep="|", na_rep="NaN", index=False
        )
    return train_dir.parent


def get_folder_size(folder: Path | str) -> int:
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


def test_import_intermediate_data_is_smaller_than_input(spark, delivery, tmp_path):
    size_before = get_folder_size(
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir")
    )
    import_from_files(spark, str(delivery), f"{tmp_path}/tables")
    assert get_folder_size(checkpoint_dir) - size_before < get_folder_size(delivery)
    assert read_hours(spark, f"{tmp_path}/tables").count() == N_FILES * N_HOURS
