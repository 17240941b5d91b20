"""Test that splitting and rebalancing produce exact counts, sample without bias and ignore row order."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tests.comparing import run_sql
from wardline.operators.ranking import top_row_per_group, number_in_order
from wardline.operators.sampling import ClassCounts, sample_copy_counts, split_at_random
from wardline.plans.prepare import split_and_store
from wardline.queries.imputation_sql import IMPUTE_NEAREST_PATIENTS
from wardline.queries.inputs import load_hours_and_sets
from wardline.queries.sampling import synthesize_minority
from wardline.queries.sampling_sql import MINORITY_NEIGHBOURS


def patients(spark, n_negative: int, n_positive: int):
    return spark.range(n_negative + n_positive).selectExpr(
        "id", f"int(id >= {n_negative}) AS label"
    )


@pytest.mark.parametrize(
    ("sizes", "rates", "expected"),
    [
        ((100, 10), (0.3449, 0.5034), {0: 67, 1: 34}),
        ((10, 100), (0.29, None), {0: 29, 1: 100}),
        ((100, 10), (None, 0.5034), {0: 19, 1: 10}),
        ((10, 10), (0.5, 0.5), {0: 10, 1: 10}),
        ((7, 0), (0.5, 0.5), {0: 7}),
        ((0, 7), (0.5, 0.5), {1: 7}),
    ],
)
def test_class_sizes_after_rebalancing(spark, sizes, rates, expected):
    sampled = sample_copy_counts(patients(spark, *sizes), *rates).toPandas()
    assert len(sampled) == sum(sizes)
    assert sampled.groupby("label").copies.sum().to_dict() == expected
    is_minority = sampled.label == int(sizes[1] <= sizes[0])
    assert (sampled.copies[is_minority] >= 1).all() and (
        sampled.copies[~is_minority] <= 1
    ).all()


def test_interpolation_requires_two_minority_samples():
    assert ClassCounts(1, 10, 100).interpolated(0.5, 0.5) == ClassCounts(1, 50, 100)
    assert ClassCounts(1, 1, 100).interpolated(0.5, 0.5) == ClassCounts(1, 1, 2)
    with pytest.raises(ValueError, match="rate"):
        ClassCounts(1, 10, 100).rebalanced(0, None)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    df = patients(spark, 300, 20)
    baseline = sorted(sample_copy_counts(df, 0.3, 0.5, seed=1).collect())
    assert (
        sorted(
            sample_copy_counts(
                df.orderBy(desc("id")).repartition(3), 0.3, 0.5, seed=1
            ).collect()
        )
        == baseline
    )
    assert sorted(sample_copy_counts(df, 0.3, 0.5, seed=2).collect()) != baseline


def test_oversamples_with_replacement(spark):
    extra_copies = (
        sample_copy_counts(patients(spark, 20_000, 2000), 0.5, None)
        .where("label = 1")
        .toPandas()
        .copies
        - 1
    )
    assert extra_copies.mean() == 4 and extra_copies.var() == pytest.approx(4, rel=0.15)


def test_split_is_exact_and_uniform_across_id_ranges(spark):
    split = split_at_random(spark.range(10_004)).toPandas()
    is_train = split.dataset == "train"
    assert is_train.sum() == 8003
    assert is_train.groupby(split.id // 2501).mean().tolist() == pytest.approx(
        [0.8] * 4, abs=0.03
    )


def test_split_writes_each_patient_to_a_single_dataset(
    spark, awkward_dir, tmp_path, low_limits
):
    path = str(tmp_path / "split")
    split = split_and_store(load_hours_and_sets(spark, awkward_dir)[0], path)
    assert sorted(
        spark.read.parquet(path).groupBy("id", "dataset").count().collect()
    ) == sorted(split.collect())


def test_smote_interpolates_between_neighbours(spark, awkward_dir):
    def flatten_to_pandas(table) -> pd.DataFrame:
        pdf = table.flatten().to_pandas()
        return pdf.drop(columns="freq").join(pd.DataFrame(pdf.freq.tolist()))

    synthetic = flatten_to_pandas(synthesize_minority(spark, awkward_dir).toArrow())
    real = flatten_to_pandas(run_sql(IMPUTE_NEAREST_PATIENTS, awkward_dir)).set_index(
        "id"
    )
    pairs = run_sql(MINORITY_NEIGHBOURS, awkward_dir).to_pandas()
    train_assignments = pd.read_parquet(f"{awkward_dir}/patient_sets.parquet").query(
        "dataset == 'train'"
    )
    train = real[real.index.isin(train_assignments.id)]

    assert sorted(synthetic.sample_no) == list(
        range(1, (train.label == 0).sum() // 2 - train.label.sum() + 1)
    )
    assert set(zip(synthetic.base_id, synthetic.neighbour_id)) <= set(
        zip(pairs.id, pairs.neighbour_id)
    )
    assert synthetic.fraction.between(0, 1, inclusive="left").all()
    base = real.loc[synthetic.base_id].to_numpy()
    neighbour = real.loc[synthetic.neighbour_id].to_numpy()
    np.testing.assert_allclose(
        synthetic[real.columns],
        base + synthetic[["fraction"]].to_numpy() * (neighbour - base),
        atol=1e-9,
    )


def test_row_numbers_follow_sort_order(spark):
    numbered = number_in_order(
        spark.range(500).selectExpr("id * id - 99 AS id").repartition(5), ["id"]
    )
    assert [row.position for row in numbered.orderBy("id").collect()] == list(
        range(500)
    )


def test_top_row_per_group_breaks_ties_by_earliest_candidate(spark):
    rows = [(1, 1, "a", 0.5), (1, 2, "b", 0.7), (1, 3, "c", 0.7), (2, 1, "a", 0.0)]
    scores = spark.createDataFrame(rows, "trial int, place int, name string, f1 double")
    assert sorted(top_row_per_group(scores, ["trial"], "f1", "place").collect()) == [
        rows[1],
        rows[3],
    ]
