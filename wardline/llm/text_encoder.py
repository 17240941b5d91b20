"""Apply a Hugging Face ``tokenizers`` tokenizer to batches of texts within a task."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardline.llm.batches import lengths_to_offsets, flatten_bytes
from wardline.llm.word_cache import WordCache

_WORDS_PER_CALL = 256
# Bytes that can start a whitespace character: ASCII control characters, space and four UTF-8 lead bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class TextEncoder:
    """Produces the same token ids as encoding each full text with the library, without adding special tokens.

    Regardless of context, a byte-level BPE starts a token at the last whitespace before a word and at a
    comma or period after a letter. Texts are split at those points so each distinct word is encoded once.
    With other tokenizers, or when a text contains an added token, the text is encoded without splitting.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = _is_plain_byte_bpe(json.loads(tokenizer_json))

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in self._added else token
            )
        self._cache = WordCache(
            self._encode_words, np.min_scalar_type(len(self._token_bytes) - 1)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the flattened token ids and per-text offsets."""
        if not self._by_word:
            encoded = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    _decode_strings(texts), add_special_tokens=False
                )
            ]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets(list(map(len, encoded)))

        data, offsets = flatten_bytes(texts)
        split_mask = np.zeros(len(data), bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punct = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        split_mask[spaces], split_mask[punct] = (
            ~_MAY_START_SPACE[data[spaces + 1]],
            _IS_LETTER[data[punct - 1]],
        )
        # Unlike a space, a newline is not attached to the following word.
        split_mask[1:] |= split_mask[:-1] & (data[:-1] == ord("\n"))
        for token in self._added:
            has_token = pc.match_substring_regex(
                texts.cast(pa.string()), rf"\Q{token}\E"
            )
            for row in np.flatnonzero(has_token.to_numpy(zero_copy_only=False)):
                split_mask[offsets[row] : offsets[row + 1]] = False
        # Don't split at a text's last byte, since the lookahead byte belongs to the next text.
        split_mask[offsets[offsets > 0] - 1] = False
        return self._cache.encode(data, offsets, split_mask)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per tokenizer call, recovering word boundaries from the tokens' byte lengths."""
        strings = _decode_strings(words)
        chunks = [
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        ]
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([chunk], is_pretokenized=True, add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
        )


def _decode_strings(texts: pa.Array) -> list[str]:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )
