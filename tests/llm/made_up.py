"""Synthetic documents and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession

ODD_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "Two  WORDS\n",
    "nul\x00inside and no-break em　wide\u0085next",
    "École ÉCOLE école İstanbul ǅ ß",
    "日本語のテキストには空白がありません。" * 6,
    "emoji 👩‍👩‍👧 and é and ▁marker▁ <s> </s> <unk> <0x41>",
    "it's  we'll   they're\n\n\nend \n",
)


def random_text(
    seed: Hashable, n_words: int, letters: str = "abcdefghijklmnopqrstuvwxyzéü"
) -> str:
    """Generate a text of random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: Hashable) -> str:
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by increasing ids that start negative and quickly exceed the 32-bit range."""
    return {(index - 3) * 1_000_000_007: text for index, text in enumerate(texts)}


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    rows = random.Random(0).sample(list(texts.items()), len(texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(sets: Mapping[Hashable, set]) -> dict:
    """Map each key to the smallest key in its connected component, linking all pairs with Jaccard >= 0.75."""
    labels = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 4 * len(sets[left] & sets[right]) >= 3 * len(
            sets[left] | sets[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
