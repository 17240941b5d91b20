"""Jobs that validate a delivery of patient files and load it into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.operators.panel import truncate_and_align
from wardline.operators.ranking import number_in_order
from wardline.operators.sampling import split_at_random
from wardline.operators.sequences import NETWORK_INPUTS, fill_null_inputs, hourly_inputs
from wardline.operators.stays import Stays
from wardline.plans.prepare import write_training_means
from wardline.schema import (
    ANCHOR,
    DEFAULT_LOOKBACK,
    FILES_SPEC,
    LABEL,
    OFFSET,
    PANEL_FIELDS,
    RECORD_FIELDS,
)
from wardline.session import run_concurrently
from wardline.sources.exports import write_csv
from wardline.sources.patient_files import (
    bad_lines,
    file_verdicts,
    good_records,
    parse_by_file,
    read_folder,
    rejected_files,
)
from wardline.sources.tables import table_path
from wardline.sources.workspace import materialize, write_and_read

_SUBFOLDER = "substring_index(file_path, '/', 1)"


def _quarantine(parsed: DataFrame, output: str) -> DataFrame:
    """Write the ``rejected_files`` and ``bad_lines`` quarantine tables and return each file's validation result."""
    validation_results = file_verdicts(parsed)
    tables = {
        "rejected_files": rejected_files(validation_results),
        "bad_lines": bad_lines(parsed),
    }
    writes = [
        partial(df.write.parquet, f"{output}/{name}") for name, df in tables.items()
    ]
    run_concurrently(parsed.sparkSession, writes)
    return validation_results


def validate_files(files: DataFrame, output: str) -> DataFrame:
    """Parse a delivery once and quarantine invalid files and lines. Raw text is retained only for invalid lines."""
    parsed = parse_by_file(files).selectExpr(
        "file_path",
        "id",
        "rejection",
        "labelled",
        "line_no",
        "good",
        "if(good OR line_no = 1, NULL, line) AS line",
    )
    return _quarantine(materialize(parsed), output)


def labelled_panel(parsed: DataFrame) -> Stays:
    """Build the panel from the labelled files, treating each file as one stay."""
    return truncate_and_align(
        Stays.bounded(good_records(parsed.where("labelled")), FILES_SPEC)
    )


def prepare_from_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    train_fraction: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Convert the ``train`` and ``test`` subdirectories into ``panels``, ``means`` and ``sequences`` CSV tables.

    The train/validation split is done at file level. Returns one row per file, with its dataset and the
    number of rows written for it.
    """
    panel = labelled_panel(_parse_train_and_test(spark, input_dir)).map(materialize)
    count_exprs = {
        "panel_rows": "count(*)",
        "sequence_rows": f"count_if({OFFSET} >= {-DEFAULT_LOOKBACK})",
    }
    stays = materialize(
        _assign_datasets(
            panel.aggregate(count_exprs, by=["id", LABEL, ANCHOR]), train_fraction, seed
        )
    )

    splits = stays.select("file_path", "dataset")
    means = dict(
        write_training_means(panel, splits, f"{output}/means")
        .select("feature", "mean")
        .collect()
    )
    panel = panel.join(splits)
    tables = {
        "panels": panel.rows(*PANEL_FIELDS, "dataset"),
        "sequences": fill_null_inputs(hourly_inputs(panel), means).rows(
            *NETWORK_INPUTS, LABEL, "id", "dataset"
        ),
    }
    run_concurrently(
        spark,
        [
            partial(write_csv, df, f"{output}/{name}", ["dataset"])
            for name, df in tables.items()
        ],
    )
    return stays.select("file_path", "id", "dataset", LABEL, ANCHOR, *count_exprs)


def import_from_files(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    train_fraction: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Ingest the ``train`` and ``test`` subdirectories into a data directory for reports and training.

    Two files may share a patient id, so each labelled file gets a surrogate ``id``. Returns the stored
    ``patient_sets`` table: that id with its ``dataset``, ``file_path`` and original ``patient_id``.
    """
    # Records are mostly nulls, which take no space in Parquet but occupy their full width in a checkpoint.
    records = write_and_read(
        good_records(
            _parse_train_and_test(spark, input_dir).where("labelled"), "received_at"
        )
    )
    stays = _assign_datasets(
        records.selectExpr("file_path", "id AS patient_id").distinct(),
        train_fraction,
        seed,
    )
    splits = number_in_order(stays, ["file_path"]).selectExpr(
        "position AS id", "dataset", "file_path", "patient_id"
    )
    splits.write.parquet(table_path(data_dir, "patient_sets"))
    splits = spark.read.parquet(table_path(data_dir, "patient_sets"))

    hours = records.drop("id").join(splits, "file_path")
    hours = hours.selectExpr(
        "shiftleft(id, 24) + line_no AS row_id", "id", *RECORD_FIELDS, "received_at"
    )
    hours.write.parquet(table_path(data_dir, "icu_hours"))
    return splits


def _parse_train_and_test(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_by_file(
        read_folder(spark, input_dir).where(f"{_SUBFOLDER} IN ('train', 'test')")
    )


def _assign_datasets(files: DataFrame, train_fraction: float, seed: int) -> DataFrame:
    """Add a ``dataset`` column: 'test' for files under ``test``, randomly 'train' or 'val' for those under ``train``."""
    files = materialize(files)
    train_val_files = split_at_random(
        files.where(f"{_SUBFOLDER} = 'train'"), "file_path", train_fraction, seed
    )
    return train_val_files.unionByName(
        files.where(f"{_SUBFOLDER} = 'test'").withColumn("dataset", lit("test"))
    )
