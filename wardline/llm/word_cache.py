"""Word-level encoding cache, so each task tokenizes a distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wardline.llm.batches import flatten_bytes, to_binary_array

# Together these limits cap the cache at roughly 150 MB on typical text.
_MAX_CACHED_WORDS = 800_000
_MAX_WORD_LENGTH = 32


class WordCache:
    """Memoize ``encode_words``, which returns the token ids and offsets for an array of words.

    Once the cache is full, no entries are added or evicted. Frequent words tend to be seen early.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        id_type: np.dtype,
    ) -> None:
        self._encode_words = encode_words
        self._id_type = np.dtype(id_type)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for a batch of texts. ``is_word_start`` marks boundaries that no token spans."""
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_starts).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self._id_type),
            id_offsets[np.searchsorted(word_starts, offsets)] // self._id_type.itemsize,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, words))
        if miss_indices := [i for i, ids in enumerate(encodings) if ids is None]:
            ids, offsets = self._encode_words(distinct_words.take(miss_indices))
            packed = to_binary_array(
                ids.astype(self._id_type), offsets * self._id_type.itemsize
            )
            for i, encoded in zip(
                miss_indices, packed.to_numpy(zero_copy_only=False).tolist()
            ):
                encodings[i] = encoded
                if (
                    len(words[i]) <= _MAX_WORD_LENGTH
                    and len(self._known) < _MAX_CACHED_WORDS
                ):
                    self._known[words[i]] = encoded
        return pa.array(encodings, pa.large_binary())
