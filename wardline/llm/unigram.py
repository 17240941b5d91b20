"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Encoding selects the segmentation with the highest total log score. The whitespace marker in a piece
represents a space, and one is prepended to every text. Out-of-vocabulary characters use byte
fallback. Text is not normalised, and literal marker characters also use byte fallback, so
decoding is lossless.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from wardline.llm.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    flatten_bytes,
    flatten_values,
    concat_ranges,
    to_binary_array,
    list_array_from_offsets,
)
from wardline.llm.double_array import DoubleArrayTrie
from wardline.llm.staging import map_text
from wardline.llm.word_cache import WordCache

_SPACE_MARKER = "▁"
_SPACE = ord(" ")
# Subtracted from the lowest piece score to score a character that needs byte fallback.
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 16
_ENCODED_TYPES = {
    "ids": "array<int>",
    "n_tokens": "long",
    "n_byte_pieces": "long",
    "round_trip": "boolean",
}


@dataclass(frozen=True)
class UnigramModel:
    """Unigram tokenizer holding each token's bytes and log score, the byte fallback ids, and a trie of normal pieces."""

    pieces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    adds_prefix: bool
    splits_words: bool

    @classmethod
    def load(cls, model_file: str) -> UnigramModel:
        """Load the vocabulary of a SentencePiece model with byte fallback enabled.

        Unigram scores are log probabilities. BPE models store negated ranks instead, which are
        converted to log probabilities using Zipf's law. The encoded ids are then valid for the BPE
        vocabulary, but may differ from those its merge rules would produce.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(int(token_id)) for token_id in byte_ids):
            raise ValueError(f"{model_file} has no byte fallback")

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            token_id
            for token_id in ids
            if not any(is_special(token_id) for is_special in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " ").encode(): token_id
            for token_id in normal_ids
        }
        id_to_piece = {token_id: piece for piece, token_id in piece_to_id.items()}
        id_to_piece |= {
            int(token_id): bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }

        scores = np.zeros(len(ids))
        scores[normal_ids] = _log_scores(
            np.array([model.get_score(token_id) for token_id in normal_ids])
        )
        # Apply the full penalty to a character's leading byte; UTF-8 continuation bytes score zero.
        scores[byte_ids[np.arange(256) >> 6 != 2]] = scores.min() - _FALLBACK_PENALTY
        return cls(
            pieces=pa.array(
                [id_to_piece.get(token_id, b"") for token_id in ids], pa.large_binary()
            ),
            scores=scores,
            byte_ids=byte_ids,
            trie=DoubleArrayTrie.of(piece_to_id),
            adds_prefix=model.normalize("a").startswith(_SPACE_MARKER),
            splits_words=not any(b" " in piece.lstrip(b" ") for piece in piece_to_id),
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each text, adding or replacing ``ids``, ``n_tokens``, ``n_byte_pieces`` and ``round_trip``.

        ``round_trip`` is true if the ids decode to the original text. Null text is treated as empty and has no ids.
        Ties between paths to a position are broken by the longest final piece. Rows are encoded independently
        and without truncation, so duplicate rows, null document ids and empty tables are preserved.
        """
        cache = WordCache(self._best_paths, np.min_scalar_type(len(self.scores) - 1))
        is_byte = np.isin(np.arange(len(self.scores)), self.byte_ids)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = cache.encode(*self._marked(texts))
            round_trip = pc.equal(self._decode(ids, offsets), texts.cast(pa.binary()))
            n_byte_pieces = np.diff(
                np.searchsorted(np.flatnonzero(is_byte[ids]), offsets)
            )
            fields = [
                list_array_from_offsets(ids.astype(np.int32), offsets),
                np.diff(offsets),
                n_byte_pieces,
                round_trip,
            ]
            return pa.StructArray.from_arrays(fields, list(_ENCODED_TYPES))

        return_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _ENCODED_TYPES.items()
        )
        encoded_df = docs_df.withColumn("ids", map_text(encode_batch, return_schema))
        return encoded_df.withColumns(
            {name: col("ids")[name] for name in _ENCODED_TYPES}
        )

    def decode(self, ids: Column) -> Column:
        """Decode a column of token id arrays. Null arrays and null, control or unknown ids produce no text."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._decode(*flatten_values(id_lists))

        valid_ids = F.filter(
            ids, lambda token_id: token_id.between(0, len(self.scores) - 1)
        )
        return make_valid_utf8(
            arrow_udf(decode_batch, "binary")(valid_ids).cast("string")
        )

    def _marked(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text bytes with any prefix space added, the text offsets, and a mask of word starts."""
        data, offsets = flatten_bytes(texts)
        if self.adds_prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_word_start = np.zeros(len(data), bool)
        if self.splits_words:
            is_word_start[1:] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        return data, offsets, is_word_start

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, piece_offsets = flatten_bytes(self.pieces.take(ids))
        offsets = piece_offsets[offsets]
        if self.adds_prefix:
            has_prefix = np.diff(offsets) > 0
            has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == _SPACE
            data = np.delete(data, offsets[:-1][has_prefix])
            offsets = offsets - lengths_to_offsets(has_prefix)
        return to_binary_array(data, offsets)

    def _best_paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        piece_lengths = np.diff(flatten_bytes(self.pieces)[1])
        lattices = (
            flatten_bytes(words[rows]) for rows in slice_by_bytes(words, _LATTICE_BYTES)
        )
        ids = np.concatenate(
            [self._viterbi(data, offsets, piece_lengths) for data, offsets in lattices]
        )
        return ids, np.searchsorted(
            lengths_to_offsets(piece_lengths[ids]), flatten_bytes(words)[1]
        )

    def _viterbi(
        self, data: np.ndarray, offsets: np.ndarray, piece_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the token ids of the highest-scoring segmentation of each byte sequence.

        The lattice is split into independent segments at positions that no piece spans. The forward pass
        advances one byte per step; both it and the backtracking are vectorized across segments.
        """
        edges = [
            (np.arange(len(data)), self.byte_ids[data]),
            *self.trie.matches(data, offsets),
        ]
        max_stops = np.empty(len(data), np.int64)
        for starts, ids in edges:
            max_stops[starts] = starts + piece_lengths[ids]
        is_boundary = np.append(
            True, np.maximum.accumulate(max_stops) == np.arange(1, len(data) + 1)
        )
        boundaries = np.flatnonzero(is_boundary)
        depths = concat_ranges(0, np.diff(boundaries))

        starts, ids = map(np.concatenate, zip(*edges))
        steps = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(steps, kind="stable")
        starts, ids = starts[order], ids[order]
        stops = starts + piece_lengths[ids]
        scores = self.scores[ids]

        best_scores = np.full(len(data) + 1, -np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        for low, high in pairwise(lengths_to_offsets(np.bincount(steps))):
            path_scores = (
                scores[low:high] + best_scores[starts[low:high]]
                if low
                else scores[:high]
            )
            improved = np.flatnonzero(path_scores > best_scores[stops[low:high]])
            improved_stops = stops[low + improved]
            best_scores[improved_stops], last_piece[improved_stops] = (
                path_scores[improved],
                ids[low + improved],
            )

        on_path = np.zeros(len(data) + 1, bool)
        positions = boundaries[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - piece_lengths[last_piece[positions]]
            positions = positions[~is_boundary[positions]]
        return last_piece[on_path]


def _log_scores(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())
