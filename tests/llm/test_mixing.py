from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.made_up import collect_by_doc_id, split_words
from wardline.llm import mixing
from wardline.llm.mixing import Recipe, mix_sources, plan_mix
from wardline.llm.queries import read_documents, source_mix
from wardline.llm.subset_sum import fit_budget

# Document word counts per source, 3,000 in total. In code point order, the source weights are 5, 2, 1, 5, 2 and 1.
_SIZES = {
    "": [10, 20],
    "B": [100] * 2,
    "a": [10] * 200 + [0],
    "b": [0, 0],
    "é": range(1, 25),
    None: [400, 30, 40],
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (source, "word\t" * size or None)
        for source, sizes in _SIZES.items()
        for size in sizes
    ]
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )


def test_targets_are_capped_redistributed_and_met(docs):
    sources = dict(docs.select("doc_id", "source").collect())
    plan = collect_by_doc_id(plan_mix(docs))

    sampled_words = Counter()
    for doc_id, row in plan.items():
        assert (row.source_size, row.taken) == (
            sum(_SIZES[sources[doc_id]]),
            row.copies * row.size,
        )
        assert row.copies <= 3
        sampled_words[sources[doc_id]] += row.taken
    # Two sources hit the cap immediately and two more after redistribution, leaving 1,410 words for those of weight 1.
    targets = {"": 90, "B": 600, "a": 705, "b": 0, "é": 900, None: 705}
    assert {
        sources[doc_id]: row.target for doc_id, row in plan.items()
    } == pytest.approx(targets)
    assert sampled_words == {**targets, "a": 700, None: 540}


def test_mix_depends_on_seed_but_not_partitioning(docs):
    plan = collect_by_doc_id(plan_mix(docs))

    copy_counts = Counter(
        row.doc_id for row in mix_sources(docs.repartition(7)).collect()
    )

    assert copy_counts == {
        doc_id: row.copies for doc_id, row in plan.items() if row.copies
    }
    assert collect_by_doc_id(plan_mix(docs, Recipe(seed=1))) != plan


def test_query_is_within_one_word_of_most_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    plan = collect_by_doc_id(source_mix(spark, data_dir))
    residuals = {}

    for doc in read_documents(spark, data_dir).collect():
        row = plan[doc.doc_id]
        assert row.size == len(split_words(doc.text))
        residuals[doc.source] = residuals.get(doc.source, row.target) - row.taken
    assert np.median(np.abs(list(residuals.values()))) <= 0.5
    assert max(map(abs, residuals.values())) < 20


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), max_size=4),
    st.integers(0, 400),
    st.integers(0, 3),
)
def test_fit_budget_finds_closest_subset_sum_for_small_budgets(
    counts_by_size, budget, seed
):
    sizes, counts = np.array(sorted(counts_by_size.items()), np.int64).reshape(-1, 2).T
    subset_sums = {
        int(np.dot(choice, sizes))
        for choice in product(*(range(count + 1) for count in counts))
    }

    selected_counts = fit_budget(sizes, counts, budget, seed)

    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ sizes == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_meets_large_budget_exactly_and_proportionally():
    sizes = np.arange(1, 20_000, 3)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3

    selected_counts = fit_budget(sizes, counts, budget)

    assert selected_counts @ sizes == budget
    assert selected_counts / counts == pytest.approx(1 / 3, rel=1e-3)


def test_fit_budget_grows_reserve_until_large_budget_is_met():
    sizes = np.array([1_000, 1_001])
    counts = np.array([1_000, 1_000])
    subset_sums = np.add.outer(*(size * np.arange(1_001) for size in sizes)).ravel()

    for budget in (60_000, 500_000, 300_700, 1_234_567, 1_900_001):
        assert (
            abs(fit_budget(sizes, counts, budget) @ sizes - budget)
            == np.abs(subset_sums - budget).min()
        )
    assert (
        0
        < abs(fit_budget(sizes, counts, 500_000, max_reserve=65_536) @ sizes - 500_000)
        <= 500
    )


def test_targets_match_exact_cap_and_redistribute_reference(spark):
    sizes = np.random.default_rng(0).lognormal(3, 2, 25).astype(int).tolist()
    rows = [(i, f"s{i:02}", "w " * size) for i, size in enumerate(sizes)]
    weights, targets = {i: (5, 2, 1)[i % 3] for i in range(25)}, {}
    while True:
        words_per_weight = Fraction(
            sum(sizes) - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped := {
                i: 3 * sizes[i]
                for i in weights
                if words_per_weight * weights[i] > 3 * sizes[i]
            }
        ):
            break
        weights, targets = {
            i: weight for i, weight in weights.items() if i not in capped
        }, targets | capped

    plan = collect_by_doc_id(
        plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    )

    expected = targets | {
        i: float(words_per_weight * weight) for i, weight in weights.items()
    }
    assert {i: row.target for i, row in plan.items()} == pytest.approx(expected)


def test_sampling_breaks_ties_by_id_and_never_splits_empty_or_long_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "uniform", lambda *_: lit(0.5))
    texts = ["", "word " * 300_000, *["one two"] * 10]
    docs = spark.createDataFrame(
        [(doc_id, "s", text) for doc_id, text in enumerate(texts)][::-1],
        ["doc_id", "source", "text"],
    )

    plan = collect_by_doc_id(plan_mix(docs, Recipe(budget_share=300_006 / 300_020)))

    assert [plan[doc_id].taken for doc_id in range(12)] == [
        0,
        300_000,
        2,
        2,
        2,
        *[0] * 7,
    ]
