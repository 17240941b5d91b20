"""Test data builders. All patients, measurements and malformed files are synthetic."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardline.schema import FILE_HEADER, LABS, MEASURES, RECORD_FIELDS, RECORD_TYPES

POOLED_ID = 0
START = datetime(2024, 2, 20)

_HOURS_SCHEMA = pa.schema(
    [
        ("row_id", pa.int64()),
        ("id", pa.int64()),
        *(
            (name, pa.float64() if dtype == "double" else pa.int32())
            for name, dtype in RECORD_TYPES.items()
        ),
        ("received_at", pa.timestamp("us")),
    ]
)
_VITAL_BASELINES = {
    "hr": 85,
    "o2sat": 96,
    "temp_c": 37,
    "sbp": 115,
    "map_bp": 80,
    "resp": 19,
    "glucose": 130,
}


def make_hours_table(rows: list[dict]) -> pa.Table:
    """Build an Arrow table of hourly rows. Omitted columns are null, except required ones, which get defaults."""
    defaults = {"gender": 1, "sepsislabel": 0, "received_at": START}
    records = [{"row_id": row_id, **defaults, **row} for row_id, row in enumerate(rows)]
    return pa.Table.from_pylist(records, _HOURS_SCHEMA)


def make_hours_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_hours_table(rows))


def make_files_df(
    spark: SparkSession, contents_by_path: dict[str, str | None]
) -> DataFrame:
    return spark.createDataFrame(_make_files_table(contents_by_path))


def _make_files_table(contents_by_path: dict[str, str | None]) -> pa.Table:
    arrival_times = [
        START + timedelta(hours=i // 2) for i in range(len(contents_by_path))
    ]
    contents = pa.array(contents_by_path.values(), pa.string())
    return pa.table(
        {
            "file_path": list(contents_by_path),
            "body": contents,
            "received_at": arrival_times,
        }
    )


def random_stay(
    rng: np.random.Generator, patient: int, hours: list[int], onset: int | None
) -> list[dict]:
    """Generate a stay with sparse labs, a mix of NaN and null, and late-arriving rows.

    Septic stays have a higher heart rate and more lab results.
    """
    septic = onset is not None
    baselines = {
        name: _VITAL_BASELINES.get(name, 10) * rng.uniform(0.9, 1.1)
        for name in MEASURES
    }
    baselines["hr"] += 20 * septic
    admitted_at = START + timedelta(hours=int(rng.integers(0, 300)))
    units = [(1, 0), (0, 1), (0, 0), (None, None), (None, 0), (1, None)][
        rng.integers(6)
    ]
    rows = []
    for hour in hours:
        row = {
            "id": patient,
            "iculos": hour,
            "sepsislabel": int(septic and hour >= onset),
            "gender": patient % 2,
        }
        row |= {
            "age": 20.5 + patient % 60,
            "hospadmtime": -float(patient % 97),
            "unit1": units[0],
            "unit2": units[1],
        }
        row["received_at"] = admitted_at + timedelta(
            hours=hour + 60 * (rng.random() < 0.05)
        )
        for name in MEASURES:
            observed_prob = (
                0 if name == "etco2" else 0.1 + 0.2 * septic if name in LABS else 0.85
            )
            missing_value = [None, float("nan")][rng.integers(2)]
            row[name] = (
                baselines[name] * rng.uniform(0.9, 1.1)
                if rng.random() < observed_prob
                else missing_value
            )
        rows.append(row)
    return rows


def format_psv(rows: list[dict], columns: tuple[str, ...] = RECORD_FIELDS) -> str:
    headers = dict(zip(RECORD_FIELDS, FILE_HEADER))
    lines = [[headers[name] for name in columns]]
    lines += [
        ["NaN" if pd.isna(row.get(name)) else str(row[name]) for name in columns]
        for row in rows
    ]
    return "".join("|".join(fields) + "\n" for fields in lines)


def make_edge_case_hours() -> list[dict]:
    """Generate typical stays, edge cases and a skewed key: a pooled septic stay with a third of all rows."""
    rng = np.random.default_rng(7)
    rows = []
    for patient in range(1, 71):
        hours = [
            int(hour)
            for hour in np.cumsum(
                rng.choice([0, 1, 1, 1, 1, 1, 3], rng.integers(2, 35))
            )
        ]
        rows += random_stay(
            rng, patient, hours, hours[-2] if patient % 5 == 0 else None
        )

    duplicated_stay = random_stay(rng, 72, list(range(1, 9)), 7)
    rows += duplicated_stay + [{**row, "id": 73} for row in duplicated_stay]
    rows += random_stay(rng, 74, [0], None)
    rows += random_stay(rng, 75, [4, 4, 5], 4)
    rows += [
        {**row, "sepsislabel": int(row["iculos"] == 3)}
        for row in random_stay(rng, 76, [1, 2, 3, 3, 4, 20], 3)
    ]
    rows += [{**row, "gender": None} for row in random_stay(rng, 77, [1, 2, 3], None)]
    rows += [
        {"id": 78, "iculos": 1},
        {"id": 78, "iculos": 1, "hr": float("nan")},
        {"id": 78, "iculos": 2, "gender": 0},
    ]
    rows += [
        {"id": 79, "iculos": 1},
        {"id": 79, "iculos": 40, "gender": None, "received_at": datetime(2024, 3, 5)},
    ]
    rows += random_stay(rng, 2**62 + 1, [1, 2], None)

    pooled_stay = random_stay(
        rng, POOLED_ID, rng.integers(0, 25, len(rows) // 2).tolist(), None
    )
    rows += [
        {**row, "sepsislabel": int(16 <= row["iculos"] <= 20 and rng.random() < 0.95)}
        for row in pooled_stay
    ]
    return [rows[i] for i in rng.permutation(len(rows))]


def make_edge_case_files() -> dict[str, str | None]:
    rng = np.random.default_rng(11)

    def make_stay(patient: int) -> list[dict]:
        return random_stay(
            rng, patient, list(range(1, 6 + patient)), 4 if patient % 4 == 0 else None
        )

    splits = {
        patient: "test" if patient % 3 == 0 else "train" for patient in range(1, 16)
    }
    contents_by_path = {
        f"{split}/patient_{patient}.psv": format_psv(make_stay(patient))
        for patient, split in splits.items()
    }
    return contents_by_path | {
        "train/readmit_001.psv": format_psv(make_stay(2)),
        "test/a_b_20.x.psv": "\N{BYTE ORDER MARK}"
        + format_psv(make_stay(4)).replace("\n", "\r\n\r\n"),
        "train/ward 3_21.psv": format_psv(
            make_stay(8)[::-1], RECORD_FIELDS[::-1]
        ).rstrip("\n"),
        "train/_22.psv": format_psv(make_stay(5)) + format_psv(make_stay(3))[:-40],
        "test/23": format_psv(make_stay(6), RECORD_FIELDS[:-1]),
        "test/p_24.psv": "ICULOS|Remark|HR|Gender\n1|温 ok|+8.1e1|1.0\n2|| 70 |\n3.5||70|1\n4||fast|1\n5||1e999|1\n",
        "train/p_25.psv": "ICULOS|SepsisLabel\n1|0\n2|2\n3|\n|0\n4|1|\n",
        "train/p_26.psv": format_psv([]),
        "train/p_27.psv": "",
        "test/p_28.psv": None,
        "test/p_29.psv": "HR|SepsisLabel\n80|0\n",
        "test/p_30.psv": "ICULOS|HR|HR\n1|80|81\n",
        "train/patient_31 (copy).psv": format_psv(make_stay(1)),
    }


def write_edge_case_tables(output_dir: Path, models_from: Path) -> None:
    datasets = ["train", "train", "val", "train", "test", "train", "val"]
    dataset_by_patient = {
        patient: datasets[patient % 7] for patient in range(82) if patient != 11
    }
    dataset_by_patient |= {8: None, 9: "Train", 72: "train", 73: "train"}
    list_entries = [(3, "review")] * 300 + [(POOLED_ID, "bootstrap")] * 2
    list_entries += [
        (3, "bootstrap"),
        (None, "bootstrap"),
        (999, "review"),
        (5, "Excluded"),
    ]
    list_entries += [(None, "excluded"), (7, "excluded"), (7, "excluded")]
    tables = {
        "icu_hours": make_hours_table(make_edge_case_hours()),
        "patient_files": _make_files_table(make_edge_case_files()),
        "patient_sets": pa.table(
            {
                "id": list(dataset_by_patient),
                "dataset": list(dataset_by_patient.values()),
            }
        ),
        "patient_lists": pa.table(
            list(map(list, zip(*list_entries))), names=["id", "list_name"]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in ("model_features", "tree_nodes", "rnn_weights"):
        shutil.copyfile(models_from / f"{name}.parquet", output_dir / f"{name}.parquet")


def write_files(output_dir: Path, contents_by_path: dict[str, str]) -> None:
    for path, content in contents_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content.encode())
