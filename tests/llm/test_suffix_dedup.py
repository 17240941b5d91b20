from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    ODD_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    random_text,
)
from wardline.llm.previous_factors import longest_previous_factors
from wardline.llm.queries import read_documents, repeated_strings
from wardline.llm.suffix_dedup import remove_repeated_strings


def _reference_suffix_dedup(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removed_mask[start : start + length] = b"\1" * length
        seen.update(substrings)
        clean_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed_mask),
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            clean_bytes,
        )
    return results


@pytest.mark.parametrize("length", [50, 17])
def test_substring_removal_matches_reference(spark, corpus_limits, length):
    ascii_text = random_text(0, 40, "abcdefgh")
    passage = random_text("passage", 12)
    long_text = random_text("long", 12_000)
    texts = [
        *ODD_TEXTS * 2,
        *(
            ascii_text,
            f"<{ascii_text[3:52]}>",
            f"<{ascii_text[60:110]}>",
            ascii_text[110:160] + ascii_text[:50],
        ),
        *(
            random_text("halves", 10)[:30],
            random_text("halves", 10)[30:],
            random_text("halves", 10),
        ),
        random_text("own", 20) * 3,
        *(
            f"{random_text(seed, seed)} {passage} {random_text(-seed, 3)}"
            for seed in range(30)
        ),
        *(
            "a" * 5_000,
            "a" * 49,
            "b" + "a" * 50,
            "ab" * 300,
            "ba" * 26,
            "\0" * 60,
            "\0" * 55 + "x",
        ),
        *(long_text, apply_random_edits(long_text, 300, 0)),
        *(
            "".join(random.Random(seed).choices(["ab" * 9, "a" * 20, "b"], k=12))
            for seed in range(25)
        ),
    ]
    texts = assign_doc_ids(texts)

    actual = collect_by_doc_id(remove_repeated_strings(documents(spark, texts), length))

    assert {
        doc_id: row[1:] for doc_id, row in actual.items()
    } == _reference_suffix_dedup(texts, length)


def test_query_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = _reference_suffix_dedup(
        dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    )

    actual = collect_by_doc_id(repeated_strings(spark, data_dir))

    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(clean_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, n_removed, spans, clean_bytes) in expected.items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=3, max_size=9), st.integers(0, 5)),
        min_size=1,
        max_size=12,
    )
)
def test_longest_previous_factors_match_brute_force(fragments):
    def find_longest_match_length(suffix: str, position: int) -> int:
        earlier_texts = [
            text for text, other_position in fragments if other_position < position
        ]
        return max(
            (
                n
                for n in range(3, len(suffix) + 1)
                if any(suffix[:n] in text for text in earlier_texts)
            ),
            default=0,
        )

    texts, positions = zip(*fragments)
    data = np.frombuffer("".join(texts).encode(), np.uint8)

    actual = longest_previous_factors(
        data, np.array(list(map(len, texts))), np.array(positions), 3
    )

    expected = [
        find_longest_match_length(text[start:], position)
        for text, position in fragments
        for start in range(len(text) - 2)
    ]
    assert actual.tolist() == expected
