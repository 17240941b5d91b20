from __future__ import annotations

import random
import struct
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.made_up import (
    ODD_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    random_text,
)
from wardline.llm.double_array import DoubleArrayTrie
from wardline.llm.queries import (
    SENTENCEPIECE_FILE,
    read_documents,
    sentence_pieces,
    tokenizer_file,
)
from wardline.llm.unigram import UnigramModel

# Piece type enum values in a SentencePiece model file.
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(tokenizer_file(SENTENCEPIECE_FILE))


def _unigram_file(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model as a protobuf, with byte fallback enabled and whitespace preserved."""

    def encode_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, _UNKNOWN),
        *(encode_piece(f"<0x{byte:02X}>", 0, _BYTE) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, _NORMAL) for text, score in scores.items()]
    return (
        b"".join(pieces)
        + encode_field(0x12, b"\x18\x01\x98\x02\x01")
        + encode_field(0x1A, b"\x18\x01\x20\x00")
    )


@pytest.mark.parametrize("across_words", [False, True])
def test_token_ids_match_sentencepiece_for_unigram_model(spark, tmp_path, across_words):
    rng = random.Random(0)
    pieces = [
        "".join(chars) for size in range(1, 5) for chars in product("▁abé", repeat=size)
    ]
    pieces = [
        piece
        for piece in pieces
        if piece != "é" and (across_words or "▁" not in piece.lstrip("▁"))
    ]
    # Multiples of 1/64 sum without rounding error, so both implementations see the same ties.
    scores = {
        piece: -rng.randint(65, 640) / 64
        for piece in pieces
        if len(piece) == 1 or rng.random() < 0.5
    }
    model_path = tmp_path / "made-up.model"
    model_path.write_bytes(_unigram_file(scores))
    texts = assign_doc_ids(
        "".join(rng.choices("aabbé x語\n", k=size)) for size in range(150)
    )

    actual = collect_by_doc_id(
        UnigramModel.load(str(model_path)).encode(documents(spark, texts))
    )

    processor = SentencePieceProcessor(model_file=str(model_path))
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }


def test_segmentation_maximizes_score(spark, model):
    non_byte_ids = np.setdiff1d(np.arange(len(model.scores)), model.byte_ids)
    scores = dict(
        zip(model.pieces.take(non_byte_ids).to_pylist(), model.scores[non_byte_ids])
    )

    @cache
    def compute_best_score(data: bytes) -> float:
        prefix_lengths = [
            size for size in range(1, len(data) + 1) if data[:size] in scores
        ]
        return max(
            (
                scores[data[:size]] + compute_best_score(data[size:])
                for size in prefix_lengths
            ),
            default=0,
        )

    texts = assign_doc_ids(
        [
            "The internationalization of   hospitals.",
            *(random_text(seed, 8) for seed in range(20)),
        ]
    )
    for row in model.encode(documents(spark, texts)).collect():
        assert model.scores[row.ids].sum() == pytest.approx(
            compute_best_score(f" {row.text}".encode())
        )


def test_encode_decode_round_trip(spark, model):
    texts = assign_doc_ids(
        [
            *ODD_TEXTS,
            " lead",
            "trail ",
            "▁",
            "\U0010ffff",
            random_text("long", 200_000),
            "a" * 20_000,
        ]
    )

    actual = collect_by_doc_id(
        model.encode(documents(spark, texts)).withColumn(
            "decoded", model.decode(col("ids"))
        )
    )

    assert {doc_id: row.decoded for doc_id, row in actual.items()} == {
        doc_id: text or "" for doc_id, text in texts.items()
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in actual.values()
    )
    counts = {row.text: (row.n_tokens, row.n_byte_pieces) for row in actual.values()}
    assert [counts[text] for text in (None, "", "▁", "\U0010ffff")] == [
        (0, 0),
        (0, 0),
        (4, 3),
        (5, 4),
    ]


def test_decode_skips_null_special_and_out_of_range_ids(spark, model):
    token_ids = SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_FILE)
    ).encode("Hello 語")
    ids_df = spark.createDataFrame(
        [([1, None, *token_ids, 0, -5, 10**6, 2],), ([],), (None,)], "ids array<int>"
    )

    assert [text for (text,) in ids_df.select(model.decode(col("ids"))).collect()] == [
        "Hello 語",
        "",
        "",
    ]


def test_sentencepiece_decodes_query_ids_to_original_text(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    processor = SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_FILE))

    decoded = {
        row.doc_id: processor.decode(row.ids)
        for row in sentence_pieces(spark, data_dir).collect()
    }

    assert decoded == dict(
        read_documents(spark, data_dir).select("doc_id", "text").collect()
    )


@settings(deadline=None)
@given(
    st.sets(st.text("ab\0ÿ", min_size=1, max_size=4).map(str.encode)),
    st.text("ab\0ÿ").map(str.encode),
)
def test_trie_finds_every_occurrence(keys, data):
    entries = {key: value for value, key in enumerate(keys)}

    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )

    actual = sorted(pair for starts, values in matches for pair in zip(starts, values))
    assert actual == [
        (start, entries[key])
        for start in range(len(data))
        for key in entries
        if data.startswith(key, start)
    ]
