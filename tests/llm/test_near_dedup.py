from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import pytest

from tests.llm.made_up import (
    ODD_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    reference_components,
    random_text,
    build_shingles,
)
from wardline.llm import linking
from wardline.llm.components import LINKS_SCHEMA, connected_components
from wardline.llm.key_filter import exclude_possible_matches, filter_possible_matches
from wardline.llm.near_dedup import SearchForestParams, mark_near_copies
from wardline.llm.prefix_filter import find_candidate_links
from wardline.llm.queries import near_copies, read_documents


def _assert_matches_brute_force(actual, texts):
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    component_ids = reference_components(shingle_sets)
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    }


def test_components_match_brute_force(spark, corpus_limits):
    base_text = random_text("family", 120)
    passage = random_text("passage", 60)
    chain = random_text("chain", 200)
    long_text = random_text(1, 60_000)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *(apply_random_edits(base_text, seed % 7, seed) for seed in range(45)),
        *(f"{random_text(seed, 8 + seed)} {passage}" for seed in range(20)),
        *(" ".join(chain.split()[start : start + 100]) for start in range(0, 100, 10)),
        *(
            long_text,
            apply_random_edits(long_text, 500, 0),
            "go " * 5,
            "GO " * 50,
            "go " * 4,
        ),
    ]
    texts = assign_doc_ids(random.Random(1).sample(texts, len(texts)))

    _assert_matches_brute_force(
        collect_by_doc_id(mark_near_copies(documents(spark, texts))), texts
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = {}
    for seed in range(400):
        words = random_text(seed, 104).split()
        # The truncated copy shares 75 of 100 shingles for even seeds and 74 for odd seeds.
        texts |= {
            2 * seed: " ".join(words),
            2 * seed + 1: " ".join(words[: 79 - seed % 2]),
        }

    actual = collect_by_doc_id(mark_near_copies(documents(spark, texts)))

    is_duplicate = [not actual[2 * seed + 1].kept for seed in range(400)]
    assert sum(is_duplicate[::2]) >= 199
    assert not any(is_duplicate[1::2])


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())

    _assert_matches_brute_force(collect_by_doc_id(near_copies(spark, data_dir)), texts)


def test_higher_recall_requires_more_trees():
    assert (
        SearchForestParams.reaching(0.9, 0.75).trees
        < SearchForestParams.reaching(0.999, 0.75).trees
    )
    assert SearchForestParams.reaching(0.999, 1.0).trees == 1
    with pytest.raises(ValueError, match="recall"):
        SearchForestParams.reaching(1.0, 0.75)


def test_connected_components_of_shuffled_path_and_star_graphs(spark, corpus_limits):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
        (7, 7),
    ]

    actual = dict(
        connected_components(spark.createDataFrame(edges * 2, LINKS_SCHEMA)).collect()
    )

    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(0, 50_000, 5).selectExpr("int(id) AS id")

    candidate_ids = {
        row.id for row in filter_possible_matches(df, keys_df, "id").collect()
    }

    assert (
        candidate_ids >= set(range(0, 50_000, 5))
        and len(candidate_ids) < 10_000 + 90_000 / 100
    )
    assert exclude_possible_matches(df, keys_df, "id").count() == 100_000 - len(
        candidate_ids
    )


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_prefix_filter_keeps_every_similar_pair_with_different_labels(spark, percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    sets += sets[:7]
    rows = [
        (0, 4, item, item % 4, len(shingles), sorted(shingles))
        for item, shingles in enumerate(sets)
    ]
    schema = (
        "group long, blocks long, item long, label long, size int, shingles array<long>"
    )

    candidates = find_candidate_links(
        spark.createDataFrame(rows, schema), percent
    ).collect()

    groups = [
        {row.group for row in candidates if row.item == item}
        for item in range(len(sets))
    ]
    leader_groups = [
        {row.group for row in candidates if row.item == item and row.leads}
        for item in range(len(sets))
    ]
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if (a - b) % 4]
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert similar_pairs and all(
        groups[a] & leader_groups[b] or leader_groups[a] & groups[b]
        for a, b in similar_pairs
    )


@pytest.mark.parametrize("has_bare_template", [False, True])
def test_templated_pages_produce_bounded_tile_rows(
    spark, monkeypatch, has_bare_template
):
    """Pages are similar to the bare template but not to each other. Comparing all block pairs would take 60 rows per page."""
    template = random_text("template", 164)
    original_compare = linking._compare
    tile_row_counts = []
    texts = {page: f"{template} {random_text(page, 40)}" for page in range(1_200)}
    texts |= {-1: template} if has_bare_template else {}
    monkeypatch.setattr(
        linking,
        "_compare",
        lambda df, *args: tile_row_counts.append(df.count())
        or original_compare(df, *args),
    )
    monkeypatch.setattr(
        linking, "BLOCK_SHINGLES", replace(linking.BLOCK_SHINGLES, default=45_000)
    )

    actual = collect_by_doc_id(mark_near_copies(documents(spark, texts)))

    assert sum(row.kept for row in actual.values()) == (
        1 if has_bare_template else 1_200
    )
    assert sum(tile_row_counts) < 8 * 1_200
