"""Cohort selection by class, time range, dataset split and named patient list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from wardline.functions.columns import quoted, text
from wardline.operators.stays import Stays
from wardline.schema import DATASETS, LABEL, OFFSET
from wardline.settings import get_shuffle_partitions

DATASET_OR_NONE = f"if(dataset IN ({', '.join(map(text, DATASETS))}), dataset, 'none')"

# Maximum number of copies of one row generated by a single task.
_COPIES_PER_TASK = 256


def select_cohort(
    panel: Stays,
    label: int | None = None,
    offsets: tuple[int, int] | None = None,
    having: Sequence[str] = (),
) -> Stays:
    """Filter rows by class label, inclusive offset range and non-null values in the ``having`` columns."""
    conditions = [f"{quoted(name)} IS NOT NULL" for name in having]
    if label is not None:
        conditions.append(f"{LABEL} = {label}")
    if offsets is not None:
        conditions.append(f"{OFFSET} BETWEEN {offsets[0]} AND {offsets[1]}")
    return panel.where(" AND ".join(conditions) or "true")


def filter_by_dataset(splits_df: DataFrame, *datasets: str) -> DataFrame:
    """Return the rows whose ``dataset`` exactly matches one of the given names."""
    return splits_df.where(col("dataset").isin(*datasets))


def with_dataset(
    stays: Stays, splits_df: DataFrame, datasets: Sequence[str] | None = None
) -> Stays:
    """Add each stay's ``dataset`` (null if unassigned). If ``datasets`` is given, keep only stays in those datasets."""
    return (
        stays.join(splits_df, "left")
        if datasets is None
        else stays.join(filter_by_dataset(splits_df, *datasets))
    )


def exclude_listed_patients(patients_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Anti-join patients against the list entries, ignoring null and duplicate entries."""
    return patients_df.join(
        entries_df.select("id").dropna().distinct(), "id", "left_anti"
    )


def repeat_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``copy_no`` from 1.

    ``max_copies`` is the maximum value of ``copies``. If it is large, each row's copies are split
    into ranges and repartitioned across the cluster before they are exploded.
    """
    df = df.where("copies > 0").selectExpr(
        "*", f"explode(sequence(1L, copies, {_COPIES_PER_TASK})) AS _first"
    )
    if max_copies > _COPIES_PER_TASK:
        df = df.repartition(get_shuffle_partitions(df.sparkSession))
    copy_numbers = (
        f"sequence(int(_first), int(least(_first + {_COPIES_PER_TASK - 1}, copies)))"
    )
    return df.selectExpr("*", f"explode({copy_numbers}) AS copy_no").drop(
        "_first", "copies"
    )


def listed_histories(stays: Stays, entries_df: DataFrame) -> DataFrame:
    """Return each listed patient's rows once per occurrence in each ``list_name``.

    Entries are aggregated before the join, so each history is shuffled once regardless of its number of copies.
    """
    counts_df = (
        entries_df.dropna(subset="id")
        .groupBy("id", "list_name")
        .agg(count("*").alias("copies"))
    )
    max_copies = counts_df.agg(F.max("copies")).first()[0] or 0
    lists_df = counts_df.groupBy("id").agg(
        collect_list(struct("list_name", "copies")).alias("_lists")
    )
    return repeat_rows(
        stays.join(lists_df).rows().selectExpr("*", "inline(_lists)").drop("_lists"),
        max_copies,
    )
