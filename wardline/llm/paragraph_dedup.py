"""Remove duplicate and near-duplicate paragraphs using MinHash LSH.

A paragraph is one line of text or several adjacent short lines. Paragraphs whose signatures match in
a full band are candidates. Links are verified by exact Jaccard similarity, and the first member of
each connected component is kept.

Paragraph similarity misses passages that are embedded in a longer paragraph or split across several.
``find_duplicate_passages`` detects those by exact word match, and they are removed too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
    substring,
)

from wardline.llm.batches import (
    flatten_bytes,
    mix,
    split_batches,
    run_start_mask,
    list_array_from_offsets,
)
from wardline.llm.linking import Similarity, find_similarity_components
from wardline.llm.passages import find_duplicate_passages
from wardline.llm.shingles import Words
from wardline.llm.spans import remove_spans
from wardline.llm.staging import store, text_bytes

_PARAGRAPHS_SCHEMA = (
    "doc_id long, start int, stop int, sum_a long, sum_b long, bands array<long>"
)


@dataclass(frozen=True)
class LshParams:
    """LSH banding parameters: ``bands`` bands of ``rows`` MinHash tokens each."""

    bands: int
    rows: int

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, max_tokens: int = 64
    ) -> LshParams:
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        if not 0 < recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        for rows in range(max_tokens, 0, -1):
            bands = (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )
            if bands * rows <= max_tokens:
                return cls(bands, rows)
        raise ValueError(
            f"{max_tokens} tokens are too few for this recall at so low a similarity"
        )

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return one hash per band for each signature in ``tokens``."""
        band_hashes = mix(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            band_hashes = mix(band_hashes + tokens[:, row :: self.rows])
        return band_hashes.view(np.int64)


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = 25,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Remove duplicate paragraphs and passages, returning one row per document.

    The output has ``doc_id, n_bytes, n_removed, spans`` as in ``remove_spans``, plus ``clean_text``.

    A line with at least ``min_words`` words is a paragraph. Adjacent shorter lines are merged, stopping at
    a blank line if they reach ``min_words`` and continuing across it otherwise. Anything still shorter is
    a paragraph only if it is the entire document, so isolated headings and footers are preserved.

    Paragraphs at the threshold are linked with probability at least ``recall``. Every exact repeat of
    ``min_words`` consecutive words is found, so copied passages are removed in full. The first occurrence,
    ordered by id and then position, is kept. Later occurrences are removed with their trailing whitespace,
    unless they overlap the first.

    Null text is treated as empty, and long texts are not truncated. Null and duplicate ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns an empty result.
    """
    if min_words < similarity.shingle_words:
        raise ValueError("min_words must be at least the length of a shingle")
    lsh_params = LshParams.reaching(recall, similarity.percent / 100)
    texts = text_bytes(docs)
    passage_spans = find_duplicate_passages(texts, min_words)

    def extract_paragraphs(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _compute_paragraph_bands(
            batch, similarity.shingle_words, min_words, lsh_params, seed
        )

    extracted = texts.mapInArrow(
        lambda batches: map(extract_paragraphs, split_batches(batches)),
        _PARAGRAPHS_SCHEMA,
    )
    paragraphs = store(extracted.withColumn("item", monotonically_increasing_id()))
    paragraph_spans = paragraphs.select("item", "doc_id", "start", "stop")
    components = find_similarity_components(
        paragraphs,
        _find_band_collisions,
        lambda items: _load_paragraph_texts(items, paragraph_spans, texts),
        similarity,
    )
    cleaned = remove_spans(
        texts,
        _find_duplicate_spans(paragraph_spans, components).unionByName(passage_spans),
    )
    return cleaned.withColumn("clean_text", col("kept").cast("string")).drop("kept")


def _compute_paragraph_bands(
    batch: pa.RecordBatch,
    shingle_words: int,
    min_words: int,
    lsh_params: LshParams,
    seed: int,
) -> pa.RecordBatch:
    """Return the span, fingerprints and LSH band hashes of each paragraph in a batch."""
    data, offsets = flatten_bytes(batch["text"])
    words = Words.of(data, offsets)
    first_words, word_counts = _find_paragraphs(words, data, min_words)
    sets = words.sets(first_words, word_counts, shingle_words)
    band_hashes = lsh_params.keys(
        sets.minwise_tokens(lsh_params.bands * lsh_params.rows, seed)
    )
    fingerprints = sets.fingerprints()
    row_indices, starts, stops = words.spans(
        first_words, first_words + word_counts, offsets
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].to_numpy()[row_indices],
            "start": starts,
            "stop": stops,
            "sum_a": fingerprints[0],
            "sum_b": fingerprints[1],
            "bands": list_array_from_offsets(
                band_hashes.ravel(), np.arange(len(row_indices) + 1) * lsh_params.bands
            ),
        }
    )


def _find_paragraphs(
    words: Words, data: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each paragraph."""
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    boundaries = np.union1d(words.bounds, line_breaks)
    blank_lines = line_breaks[~run_start_mask(line_breaks)]
    for fixed_boundaries in (np.append(words.bounds, blank_lines), words.bounds):
        is_long_enough = np.diff(boundaries) >= min_words
        boundaries = np.union1d(
            fixed_boundaries,
            np.append(boundaries[:-1][is_long_enough], boundaries[1:][is_long_enough]),
        )
    is_doc_boundary = np.isin(boundaries, words.bounds)
    is_paragraph = (np.diff(boundaries) >= min_words) | (
        is_doc_boundary[:-1] & is_doc_boundary[1:]
    )
    return boundaries[:-1][is_paragraph], np.diff(boundaries)[is_paragraph]


def _find_band_collisions(members: DataFrame) -> DataFrame:
    """Return ``group, item`` rows for paragraphs that share an LSH bucket."""
    paragraphs = store(members.select("item", "bands"))
    item_bands = paragraphs.select("item", explode("bands").alias("band"))
    buckets = item_bands.groupBy("band").agg(
        F.min("item").alias("group"), count("*").alias("size")
    )
    # Materialize the counts so AQE can split the join on a skewed bucket.
    return item_bands.join(store(buckets.where("size > 1")), "band").select(
        "group", "item"
    )


def _load_paragraph_texts(
    items: DataFrame, paragraph_spans: DataFrame, texts: DataFrame
) -> DataFrame:
    text = substring("text", col("start") + 1, col("stop") - col("start"))
    return texts.join(store(paragraph_spans.join(items, "item")), "doc_id").select(
        "item", text.cast("string").alias("text")
    )


def _find_duplicate_spans(
    paragraph_spans: DataFrame, components: DataFrame
) -> DataFrame:
    representatives = components.select(
        col("component").alias("item"), "component"
    ).distinct()
    members = store(
        paragraph_spans.join(components.unionByName(representatives), "item").drop(
            "item"
        )
    )
    first_occurrences = store(
        members.groupBy("component").agg(
            F.min(struct("doc_id", "start", "stop")).alias("first")
        )
    )
    duplicates = members.join(first_occurrences, "component").where(
        "doc_id > first.doc_id OR start >= first.stop"
    )
    return duplicates.select("doc_id", "start", "stop")
