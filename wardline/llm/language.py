"""Language identification using a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    substring,
    transform,
)

from wardline.functions.draws import uniform
from wardline.llm import byte_cnn
from wardline.llm.batches import (
    LOWER_CASE,
    flatten_bytes,
    concat_ranges,
    lengths_to_run_ids,
)
from wardline.llm.byte_cnn import PADDING, WINDOW_BYTES, ByteCnn
from wardline.llm.staging import map_text, store

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double"
_WINDOW_BATCH_SIZE = 8_192
_SPARE_TURNS = 40


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier that uses the full text's bytes as its only input.

    Texts of any length are split into windows, whose probabilities are averaged, weighted by byte length.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if there was no
    training data. Ties are broken alphabetically by language. Rows are scored independently, so
    duplicate rows, null ids and empty tables pass through unchanged.
    """

    languages: tuple[str, ...]
    network: ByteCnn | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its mean probability ``score``."""
        predicted = docs.withColumn("lang_pred", self._prediction())
        return predicted.withColumns(
            {"lang_pred": col("lang_pred.lang_pred"), "score": col("lang_pred.score")}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the original rows whose language is identified with a score of at least ``min_score``."""
        rows = docs.select(struct("*").alias("row"), self._prediction().alias("found"))
        is_identified = (col("found.lang_pred") != UNDETERMINED) & (
            col("found.score") >= min_score
        )
        return rows.where(is_identified).select("row.*")

    def _prediction(self) -> Column:
        return map_text(self._predict, _PREDICTION_SCHEMA)

    def _predict(self, texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            has_letter = pc.match_substring_regex(
                texts.cast(pa.large_binary()).view(pa.large_string()), r"\pL"
            )
            probabilities[:, 1:] = (
                self._mean_probabilities(texts)
                * has_letter.to_numpy(zero_copy_only=False)[:, None]
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [labels, probabilities.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    def _mean_probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        text_lengths = np.diff(offsets)
        window_counts = -(-text_lengths // WINDOW_BYTES)
        row_indices = lengths_to_run_ids(window_counts)
        window_starts = (
            offsets[row_indices] + concat_ranges(0, window_counts) * WINDOW_BYTES
        )
        window_lengths = np.minimum(
            offsets[row_indices + 1] - window_starts, WINDOW_BYTES
        )

        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(row_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _pad_windows(
                data[window_starts[batch_start] :], window_lengths[batch]
            )
            np.add.at(
                weighted_sums,
                row_indices[batch],
                self.network.probabilities(windows) * window_lengths[batch, None],
            )
        return weighted_sums / np.maximum(text_lengths, 1)[:, None]


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 4_000,
    windows_per_document: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, ignoring rows with a null label.

    Training uses a seeded, stratified sample of at most ``max_documents``, balanced across languages where
    they have enough documents, and at most ``windows_per_document`` evenly spaced windows per document. That is
    8 MB by default, regardless of table size. Duplicates count once, texts without letters are skipped, and
    every language with a usable text is included. Raises ``ValueError`` if there are more languages than
    ``max_documents``.
    """
    labelled_docs = labelled_docs.select(
        col("lang").cast("string"),
        "text",
        uniform(seed, "language", "text").alias("draw"),
    )
    labelled_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    if not (
        thresholds := _compute_sampling_thresholds(
            store(labelled_docs.select("lang", "draw").distinct()), max_documents
        )
    ):
        return LanguageModel((), None)
    sampled_docs = labelled_docs.where(col("draw") <= _lookup_by_language(thresholds))
    sample = sorted(
        sampled_docs.select(
            "lang", _spaced_windows(windows_per_document).alias("windows")
        )
        .distinct()
        .collect()
    )

    languages, class_ids = np.unique(
        [row.lang for row in sample for _ in row.windows], return_inverse=True
    )
    data, offsets = flatten_bytes(
        pa.array([bytes(window) for row in sample for window in row.windows])
    )
    network = byte_cnn.train(
        _pad_windows(data, np.diff(offsets)), class_ids, len(languages), steps, seed
    )
    return LanguageModel(tuple(languages.tolist()), network)


def _compute_sampling_thresholds(
    draws: DataFrame, max_documents: int
) -> dict[str, float]:
    """Return each language's largest sampled ``draw``, sampling round-robin by language in ascending draw order."""
    doc_counts = dict(draws.groupBy("lang").count().limit(max_documents + 1).collect())
    if len(doc_counts) > max_documents:
        raise ValueError(
            f"a sample of {max_documents} documents can't cover all languages"
        )
    if not doc_counts:
        return {}

    def count_sampled(n_rounds: int) -> int:
        return sum(min(count, n_rounds) for count in doc_counts.values())

    # A draw times its language's document count approximates its rank, so only likely candidates need ranking.
    n_rounds = bisect(range(max_documents), max_documents, key=count_sampled)
    candidates = draws.where(
        col("draw") * _lookup_by_language(doc_counts) < 2 * n_rounds + _SPARE_TURNS
    )
    ranked = candidates.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return dict(
        ranked.orderBy("turn", "lang")
        .limit(max_documents)
        .groupBy("lang")
        .max("draw")
        .collect()
    )


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry))[
        col("lang")
    ]


def _spaced_windows(max_windows: int) -> Column:
    n_bytes = octet_length("text").cast("long")
    n_windows = least(ceil(n_bytes / WINDOW_BYTES), lit(max_windows))
    text = col("text").cast("binary")
    return transform(
        sequence(lit(0), n_windows - 1),
        lambda index: substring(
            text, (index * n_bytes / n_windows + 1).cast("int"), WINDOW_BYTES
        ),
    )


def _pad_windows(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pad consecutive byte runs to one window each, lowercased because case carries little language signal."""
    windows = np.full((len(lengths), WINDOW_BYTES), PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < lengths[:, None]] = LOWER_CASE[
        data[: lengths.sum()]
    ]
    return windows
