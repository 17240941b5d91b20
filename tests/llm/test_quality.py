from __future__ import annotations

import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, lit, translate

from tests.llm.made_up import ODD_TEXTS, collect_by_doc_id, random_text, split_words
from wardline.llm.quality import QualityThresholds, apply_quality_rules
from wardline.llm.queries import document_quality, read_documents

_SCHEMA = "doc_id long, text string, source string"


def _reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_match_reference(spark):
    repeated = random_text("half", 25)
    texts = [
        *ODD_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c\n\n \n \na b c x a b c\nA b c x a b c",
        "ab c d a bc d #*$%&|<>",
        random_text(1, 49),
        random_text(2, 50),
        f"{repeated} {random_text(3, 50)} {repeated}",
        f"{repeated} {random_text(4, 49)} {repeated}",
        random_text("long", 150_000, "ab"),
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], _SCHEMA
    )

    actual = collect_by_doc_id(apply_quality_rules(docs))

    assert [actual[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(_reference_counts, texts)
    )
    assert all(
        row.kept != row.base_failed and row.clean_text == (texts[doc_id] or "")
        for doc_id, row in actual.items()
    )


@pytest.mark.parametrize("host", ["busy", None])
def test_removes_boilerplate_lines_per_host(spark, host):
    banner = random_text("banner", 60)
    rows = [
        (
            doc_id,
            f"Page {doc_id}: {banner}\n{random_text(doc_id, 80)}\n---\nALL rights, reserved",
            host,
        )
        for doc_id in range(8, 14)
    ]
    rows += [
        (20, f"page 7 {banner.upper()}!\n{random_text(20, 20)}", host),
        (21, f"Page 1: {banner}\nall rights reserved", "other"),
        (22, "\n".join([random_text(22, 60), *["only here"] * 9]), host),
    ]
    docs = spark.createDataFrame(rows, _SCHEMA)

    actual = collect_by_doc_id(apply_quality_rules(docs))

    assert (actual[8].removed_lines, actual[8].clean_text, actual[8].kept) == (
        [0, 3],
        f"{random_text(8, 80)}\n---",
        True,
    )
    assert (actual[20].clean_text, actual[20].base_failed, actual[20].kept) == (
        random_text(20, 20),
        False,
        False,
    )
    assert [
        (actual[doc_id].removed_lines, actual[doc_id].kept_share, actual[doc_id].kept)
        for doc_id in (21, 22)
    ] == [([], 1, True)] * 2
    with_share_threshold = collect_by_doc_id(
        apply_quality_rules(docs, limits=QualityThresholds(max_line_share=0.8))
    )
    assert with_share_threshold[8].removed_lines == [0]


def test_unrelated_documents_do_not_affect_results(spark):
    texts = (
        [random_text("template", 60)] * 6
        + [random_text("rare", 60)] * 5
        + [f"Home\n{random_text(seed, 60)}" for seed in range(6)]
    )
    docs = spark.createDataFrame(
        [(doc_id, text, "host") for doc_id, text in enumerate(texts)], _SCHEMA
    )
    unique_word = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    unrelated_docs = spark.range(100, 50_100).select("id", unique_word, lit("host"))

    baseline = collect_by_doc_id(apply_quality_rules(docs))
    with_unrelated = collect_by_doc_id(
        apply_quality_rules(docs.union(unrelated_docs)).where("doc_id < 100")
    )

    outcomes = [
        (baseline[doc_id].removed_lines, baseline[doc_id].kept)
        for doc_id in range(len(texts))
    ]
    assert outcomes == [([0], False)] * 6 + [([], True)] * 5 + [([0], True)] * 6
    assert with_unrelated == baseline


def test_keeps_lines_below_min_line_size(spark):
    docs = spark.createDataFrame(
        [
            (doc_id, f"Yes.\n{random_text(doc_id, 60)}\nHome", "host")
            for doc_id in range(6)
        ],
        _SCHEMA,
    )

    actual = collect_by_doc_id(
        apply_quality_rules(docs, limits=QualityThresholds(min_line_size=4))
    )

    assert [row.removed_lines for row in actual.values()] == [[2]] * 6


def test_query_matches_reference_and_uses_no_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = document_quality(spark, data_dir)

    expected = {
        row.doc_id: _reference_counts(row.text)
        for row in read_documents(spark, data_dir).collect()
    }
    assert {row.doc_id: row[1:7] for row in result_df.collect()} == expected
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_removed_lines_and_kept_flags_match_reference(spark, data_root):
    docs = read_documents(spark, str(data_root / "sf0.01"))
    rows, normalized_lines = docs.collect(), {}
    for row in rows:
        alnum_lines = (
            regex.sub(r"[^\p{L}\p{N}]", "", line.lower())
            for line in (row.text or "").split("\n")
        )
        normalized_lines[row.doc_id] = [
            regex.sub(r"\p{N}+", "0", line) for line in alnum_lines
        ]
    doc_frequency = Counter(
        (row.source, line)
        for row in rows
        for line in set(normalized_lines[row.doc_id])
        if line
    )

    actual = collect_by_doc_id(
        apply_quality_rules(docs, limits=QualityThresholds(max_line_documents=1))
    )

    for row in rows:
        lines, result = normalized_lines[row.doc_id], actual[row.doc_id]
        removed = [
            i for i, line in enumerate(lines) if doc_frequency[row.source, line] > 1
        ]
        is_mostly_boilerplate = 2 * sum(len(lines[i]) for i in removed) > sum(
            map(len, lines)
        )
        clean_text = "\n".join(
            line
            for i, line in enumerate((row.text or "").split("\n"))
            if i not in removed
        )
        assert (result.removed_lines, result.kept, result.clean_text) == (
            removed,
            not (result.base_failed or is_mostly_boilerplate),
            clean_text,
        )
    assert any(not row.kept and not row.base_failed for row in actual.values())
