from __future__ import annotations

import random
import re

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
from wardline.llm.paragraph_dedup import LshParams, remove_repeated_paragraphs
from wardline.llm.queries import read_documents, repeated_paragraphs


def _reference_paragraphs(text: bytes) -> list[list[int]]:
    """Return the word indices of each paragraph."""
    segments, n_words = [], 0
    for line in text.split(b"\n"):
        segments.append(list(range(n_words, n_words := n_words + len(line.split()))))
    for _ in ("up to blank lines", "across them"):
        merged, prev_is_short = [], False
        for segment in segments:
            is_short = 0 < len(segment) < 25
            merged += [
                merged.pop() + segment if prev_is_short and is_short else segment
            ]
            prev_is_short = is_short
        segments = [segment for segment in merged if segment]
    return [
        segment for segment in segments if len(segment) >= 25 or len(segment) == n_words
    ]


def _reference_paragraph_dedup(texts: dict[int, str | None]) -> dict[int, str]:
    """Deduplicate by brute force: compare all paragraph pairs and check each 25-word window against all earlier ones."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    words, removed, first_seen = (
        {doc_id: text.lower().split() for doc_id, text in encoded.items()},
        set(),
        {},
    )
    paragraph_keys = [
        (doc_id, *indices)
        for doc_id, text in encoded.items()
        for indices in _reference_paragraphs(text)
    ]
    shingle_sets = {
        key: build_shingles(b" ".join(words[key[0]][key[1] : key[-1] + 1]).decode())
        for key in paragraph_keys
    }
    for key, first_key in reference_components(shingle_sets).items():
        removed |= {(key[0], i) for i in key[1:] if key != first_key}
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - 24):
            first_id, first_start = first_seen.setdefault(
                tuple(doc_words[start : start + 25]), (doc_id, start)
            )
            if doc_id > first_id or start >= first_start + 25:
                removed |= {(doc_id, i) for i in range(start, start + 25)}

    def build_clean_text(doc_id: int) -> bytes:
        leading_whitespace, *raw_words = re.split(rb"(?<!\S)(?=\S)", encoded[doc_id])
        return leading_whitespace + b"".join(
            word for i, word in enumerate(raw_words) if (doc_id, i) not in removed
        )

    return {doc_id: build_clean_text(doc_id).decode() for doc_id in encoded}


def test_query_matches_reference_on_multi_paragraph_texts(spark, data_root, tmp_path):
    texts = dict(
        read_documents(spark, str(data_root / "sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    # Add synthetic near-duplicates that exact matching misses: replace every 21st word, or the 24th of each long line.
    for i, text in enumerate([text for text in texts.values() if text][:40]):
        pattern = [r"((?:\S+ ){20})\S+", r"(?m)^((?:\S+ ){23})\S+"][i % 2]
        texts[10**9 + i] = re.sub(pattern, r"\1changed", text)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    actual = collect_by_doc_id(repeated_paragraphs(spark, str(tmp_path)))

    assert {
        doc_id: row.clean_text for doc_id, row in actual.items()
    } == _reference_paragraph_dedup(texts)


def test_lsh_matches_paragraphs_at_threshold_but_not_below(spark):
    texts = {}
    for seed in range(2_000):
        words = random_text(seed, 104).split()
        # The copy shares 75 of 100 shingles for even seeds and 74 for odd seeds. No exact match reaches min_words.
        texts |= {
            2 * seed: " ".join(words),
            2 * seed + 1: " ".join(words[: 79 - seed % 2]),
        }

    actual = collect_by_doc_id(
        remove_repeated_paragraphs(documents(spark, texts), min_words=100)
    )

    is_duplicate = [actual[2 * seed + 1].n_removed > 0 for seed in range(2_000)]
    assert sum(is_duplicate[::2]) >= 985 and not any(is_duplicate[1::2])


def test_keeps_first_paragraph_of_each_component(spark, corpus_limits):
    """Each text is one paragraph of exactly ``min_words`` words, so span matching adds nothing to pairwise comparison."""
    chain = random_text("chain", 200).split()
    texts = [
        apply_random_edits(random_text(seed % 3, 90), seed % 5, seed)
        for seed in range(60)
    ]
    texts += [" ".join(chain[start : start + 90]) for start in range(0, 100, 9)]
    texts = assign_doc_ids(random.Random(0).sample(texts, len(texts)))
    component_ids = reference_components(
        {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    )

    actual = collect_by_doc_id(
        remove_repeated_paragraphs(documents(spark, texts), min_words=90)
    )

    expected = {
        doc_id: text if component_ids[doc_id] == doc_id else ""
        for doc_id, text in texts.items()
    }
    assert {doc_id: row.clean_text for doc_id, row in actual.items()} == expected


def test_removes_duplicates_and_preserves_other_text(spark):
    paragraph = random_text("paragraph", 60)
    repeated = random_text("twice", 30)
    long_text = random_text("long", 100_000)
    cases = [
        (f"{random_text(1, 30)}\n{paragraph}\n{random_text(2, 30)}",) * 2,
        (
            f"{random_text(3, 30)}\n{apply_random_edits(paragraph, 1, 0).replace('a', 'A')}\n\nEnd.",
            f"{random_text(3, 30)}\nEnd.",
        ),
        (f"{repeated}\nBetween.\n{repeated}", f"{repeated}\nBetween.\n"),
        (long_text, long_text),
        (long_text, ""),
        *((text, "" if text == "Two  WORDS\n" else text or "") for text in ODD_TEXTS),
        *((text, "" if build_shingles(text) else text or "") for text in ODD_TEXTS),
    ]
    texts = assign_doc_ids(text for text, _ in cases)

    actual = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))

    assert [actual[doc_id].clean_text for doc_id in texts] == [
        expected for _, expected in cases
    ]
    for row in actual.values():
        assert (
            row.n_bytes - len(row.clean_text.encode())
            == row.n_removed
            == sum(stop - start for start, stop in row.spans)
        )


def test_detects_passages_embedded_in_other_paragraphs(spark):
    texts = {}
    for seed in range(100):
        passage = random_text(("passage", seed), 50)
        for i, variant in enumerate([passage, passage.replace(" ", "\n", seed % 7)]):
            texts[2 * seed + i] = (
                f"{random_text((seed, i), 30 + seed)} {variant} {random_text((i, seed, 1), 80)}"
            )

    actual = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))

    for seed in range(100):
        assert actual[2 * seed].n_removed == 0
        ((start, stop),) = actual[2 * seed + 1].spans
        removed = " ".join(texts[2 * seed + 1].encode()[start:stop].decode().split())
        assert (
            removed in random_text(("passage", seed), 50) and removed.count(" ") >= 24
        )


def test_removes_duplicate_passages_in_full(spark):
    """The earliest text contains only part of each passage, which must not mask the match between the other two."""
    cases = [
        ("la " * 200, "la " * 25),
        ("do " * 30,) * 2,
        (f"{'do ' * 30}{random_text(0, 60)}", random_text(0, 60)),
    ]
    for length in range(24, 80):
        passage = random_text(("passage", length), length)
        repeated = random_text(("own", length), length)
        a, b, c, d, e, f, g = (random_text((length, part), 40) for part in range(7))
        cross_doc_duplicate = f"{d} {passage} {e}"
        within_doc_duplicate = f"{repeated} {f} {repeated} {g}"
        cases += [
            (f"{a} {' '.join(passage.split()[2:22])}",) * 2,
            (f"{b} {passage} {c}",) * 2,
            (cross_doc_duplicate, f"{d} {e}" if length >= 25 else cross_doc_duplicate),
            (
                within_doc_duplicate,
                f"{repeated} {f} {g}" if length >= 25 else within_doc_duplicate,
            ),
        ]
    texts = assign_doc_ids(text for text, _ in cases)

    actual = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))

    assert [actual[doc_id].clean_text for doc_id in texts] == [
        expected for _, expected in cases
    ]


def test_deduplicates_short_lines_and_short_documents(spark):
    def wrap_words(words: list[str], width: int) -> str:
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    # Changing a middle word leaves no exact 25-word match, so the verses can only match by similarity.
    verse = random_text("verse", 48).split()
    note = random_text("note", 24)
    footer = random_text("footer", 8)
    edited_verse = [*verse[:24], "changed", *verse[25:]]
    before, after = (
        wrap_words(random_text(side, 40).split(), 8) for side in ("before", "after")
    )
    cases = [
        (wrap_words(verse, 6),) * 2,
        (wrap_words(edited_verse, 9), ""),
        (wrap_words([*verse[:23], "other", *verse[24:]], 4).replace("\n", "\n\n"), ""),
        (
            f"{before}\n\n{wrap_words([*verse[:24], 'third', *verse[25:]], 7)}\n\n{after}",
            f"{before}\n\n{after}",
        ),
        (note, note),
        (note, ""),
        (footer, footer),
        *((f"{random_text(seed, 40)}\n{footer}",) * 2 for seed in range(3)),
    ]
    texts = assign_doc_ids(text for text, _ in cases)

    actual = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))

    assert [actual[doc_id].clean_text for doc_id in texts] == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize(
    ("recall", "threshold"), [(0.99, 0.75), (0.999, 0.5), (0.9, 0.9), (0.99, 1.0)]
)
def test_lsh_params_meet_target_recall(recall, threshold):
    params = LshParams.reaching(recall, threshold)

    assert 1 - (1 - threshold**params.rows) ** params.bands >= recall
