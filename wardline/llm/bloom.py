"""A Bloom filter of the digests that occur more than once in a table.

Each task builds two filters: the bits set at least once and the bits set at least twice. When two such
pairs are merged, bits set in both also count as set twice. A duplicate digest therefore has all its bits
in the second filter, while a unique digest matches only as a false positive. Each digest sets one bit
per byte of a single word.

The filters grow with the table, so no task holds them in full: tasks emit only the words they updated, and
each slice is merged independently. The second filter is folded to a bounded size and broadcast. Its fill
ratio depends on the number of distinct duplicate digests, regardless of how many unique ones the table has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from wardline.llm.batches import (
    flatten_bytes,
    flatten_values,
    coalesce_batches,
    run_start_mask,
    list_array_from_offsets,
)
from wardline.settings import IntSetting, get_shuffle_partitions

# Maximum 64-bit words to broadcast (64 MB). A fuller filter has more false positives but no false negatives.
FILTER_WORDS = IntSetting("spark.wardline.llm.filterWords", 1 << 23)

_SLICE_WORDS = 1 << 22
_DIGEST_BATCH_SIZE = 1 << 19
_PARTIAL_FILTER_SCHEMA = (
    "slice long, offsets array<int>, once array<long>, twice array<long>"
)


def build_duplicate_filter(digests: DataFrame) -> Callable[[pa.Array], pa.Array]:
    """Build the filter from a 32-byte ``digest`` column and return a membership test for use in tasks.

    Only the folded filter, of at most ``FILTER_WORDS`` words, is collected and broadcast. At four distinct
    duplicate digests per word, the false positive rate is about 1%.
    """
    spark = digests.sparkSession
    n_words = 1 + digests.count()
    n_folded = min(n_words, FILTER_WORDS.of(spark))
    slice_words = min(1 + n_words // get_shuffle_partitions(spark), _SLICE_WORDS)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _fill(batch["digest"], n_words, slice_words)
            for batch in coalesce_batches(batches, _DIGEST_BATCH_SIZE)
        )

    def merge_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge(batches, slice_words)

    partial_filters = digests.select("digest").mapInArrow(
        build_partial_filters, _PARTIAL_FILTER_SCHEMA
    )
    duplicate_words = partial_filters.groupBy("slice").applyInArrow(
        merge_slice, "place long, twice long"
    )
    word_idx, bits = (
        duplicate_words.groupBy(col("place") % n_folded)
        .agg(bit_or("twice"))
        .toArrow()
        .columns
    )

    words = np.zeros(n_folded, np.int64)
    words[word_idx.to_numpy()] = bits.to_numpy()
    broadcast_filter = spark.sparkContext.broadcast(words)

    def might_be_duplicate(values: pa.Array) -> pa.Array:
        indices, masks = _locate_bits(values, n_words)
        return pa.array(broadcast_filter.value[indices % n_folded] & masks == masks)

    return might_be_duplicate


def _locate_bits(digests: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each digest."""
    digest_bytes = flatten_bytes(digests)[0].reshape(-1, 32)
    word_idx = digest_bytes.view("<u8")[:, 0] % n_words
    return (
        word_idx.astype(np.int64),
        (np.uint8(1) << (digest_bytes[:, 8:16] & 7)).view(np.int64).ravel(),
    )


def _merge_filter_words(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries with the same word index, sorted by index. Each pass doubles the number of entries combined."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    stride = 1
    while len(matches := np.flatnonzero(word_idx[stride:] == word_idx[:-stride])):
        twice[matches] |= twice[matches + stride] | (
            once[matches] & once[matches + stride]
        )
        once[matches] |= once[matches + stride]
        stride *= 2
    is_first = run_start_mask(word_idx)
    return word_idx[is_first], once[is_first], twice[is_first]


def _fill(digests: pa.Array, n_words: int, slice_words: int) -> pa.RecordBatch:
    """Build both partial filters for these digests, as one row per slice holding only the updated words."""
    word_idx, masks = _locate_bits(digests, n_words)
    word_idx, once, twice = _merge_filter_words(word_idx, masks, np.zeros_like(masks))
    slices, offsets = np.divmod(word_idx, slice_words)
    starts = np.flatnonzero(run_start_mask(slices))
    list_columns = [
        list_array_from_offsets(values, np.append(starts, len(word_idx)))
        for values in (offsets.astype(np.int32), once, twice)
    ]
    return pa.record_batch(
        [slices[starts], *list_columns], ["slice", "offsets", "once", "twice"]
    )


def _merge(batches: Iterator[pa.RecordBatch], slice_words: int) -> pa.RecordBatch:
    """Merge partial filters into one slice of the ``twice`` filter.

    Words with a zero byte are dropped: they match no digest and would only add false positives after folding.
    """
    once, twice = np.zeros((2, slice_words), np.int64)
    for batch in batches:
        offsets, new_once, new_twice = _merge_filter_words(
            *(flatten_values(batch[name])[0] for name in ("offsets", "once", "twice"))
        )
        twice[offsets] |= new_twice | (once[offsets] & new_once)
        once[offsets] |= new_once
    valid_offsets = np.flatnonzero(twice.view(np.uint8).reshape(-1, 8).all(axis=1))
    return pa.record_batch(
        {
            "place": batch["slice"][0].as_py() * slice_words + valid_offsets,
            "twice": twice[valid_offsets],
        }
    )
