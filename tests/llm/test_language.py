from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sha2, stack, translate

from tests.llm.made_up import collect_by_doc_id, documents, random_text
from wardline.llm.byte_cnn import PADDING, WINDOW_BYTES, ByteCnn
from wardline.llm.language import fit_language_model
from wardline.llm.queries import document_languages, read_documents

# Synthetic languages, each with a distinct alphabet.
_LETTERS = {"latin": "aeioumnlrst", "greek": "αβγδεζηθ", "harsh": "kqxzwjyv"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text((lang, seed), 40, letters), lang)
        for lang, letters in _LETTERS.items()
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*rows, (None, "latin"), ("123", "digits"), ("abc", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_documents=30, steps=100)


def test_held_out_accuracy(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labels = collect_by_doc_id(read_documents(spark, sf_dir).select("doc_id", "lang"))

    result = collect_by_doc_id(document_languages(spark, sf_dir))

    assert result.keys() == labels.keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in result.values()
    )
    assert all(0 <= row.score <= 1 for row in result.values())
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id].lang
                for row in result.values()
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, {1: None, 2: "", 3: " 123 !? \n", 4: "👩 ½ €", 5: "αβγ δεζ", 6: "语"}
    )

    result = collect_by_doc_id(model.identify(docs))

    assert [result[doc_id][2:] for doc_id in (1, 2, 3, 4)] == [("und", 0.0)] * 4
    assert result[5].lang_pred == "greek"
    assert result[6].lang_pred in _LETTERS
    assert collect_by_doc_id(
        model.keep_identified(docs.where("doc_id < 6"))
    ).keys() == {5}


def test_predictions_ignore_ascii_case(spark, model):
    text = random_text(0, 30, _LETTERS["harsh"])

    result = collect_by_doc_id(
        model.identify(documents(spark, {1: text, 2: text.upper()}))
    )

    assert result[1][2:] == result[2][2:] and result[2].lang_pred == "harsh"


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = random_text(1, 20_000, _LETTERS["latin"])
    suffix = random_text(2, 180_000, _LETTERS["harsh"])
    docs = documents(spark, {1: f"{prefix} {suffix}"})

    (result,) = model.identify(docs).collect()

    assert (result.lang_pred, result.score) == ("harsh", pytest.approx(0.9, abs=0.02))
    assert model.keep_identified(docs, min_score=0.95).isEmpty()


def test_partitioning_does_not_affect_weights(labelled, model):
    retrained = fit_language_model(labelled.repartition(5), max_documents=30, steps=100)

    assert retrained.languages == model.languages == tuple(sorted(_LETTERS))
    assert all(map(np.array_equal, retrained.network.weights, model.network.weights))


@pytest.mark.parametrize("seed", range(5))
def test_learns_language_from_ten_heavily_duplicated_texts(spark, seed):
    duplicated = lit([random_text(i, 40, _LETTERS["harsh"]) for i in range(10)])[
        col("id") % 10
    ]
    unique = translate(
        sha2(col("id").cast("string"), 512),
        "0123456789abcdef",
        f"{_LETTERS['latin']}aei  ",
    )
    train_df = spark.range(200_000).select(
        stack(lit(2), duplicated, lit("harsh"), unique, lit("latin"))
    )

    model = fit_language_model(train_df.toDF("text", "lang"), steps=200, seed=seed)

    test_df = documents(
        spark,
        dict(
            enumerate(
                random_text("unseen", 30, _LETTERS[lang]) for lang in ("harsh", "latin")
            )
        ),
    )
    assert [row.lang_pred for row in sorted(model.identify(test_df).collect())] == [
        "harsh",
        "latin",
    ]


def _reference_probabilities(network: ByteCnn, text: str) -> np.ndarray:
    """Compute class probabilities with a naive forward pass over each window, filter width and position."""
    data, total = text.encode().lower(), 0
    for start in range(0, len(data), WINDOW_BYTES):
        chunk = data[start : start + WINDOW_BYTES]
        window, pooled = chunk.ljust(WINDOW_BYTES, bytes([PADDING])), []
        for kernel in network.filters:
            positions = range(WINDOW_BYTES - len(kernel) + 1)
            pooled += [
                *np.max(
                    [
                        sum(tap[byte] for tap, byte in zip(kernel, window[i:]))
                        for i in positions
                    ],
                    axis=0,
                )
            ]
        exp_logits = np.exp(
            np.maximum(np.float64(pooled) + network.filter_bias, 0) @ network.output
            + network.output_bias
        )
        total += len(chunk) * exp_logits / exp_logits.sum()
    return total / len(data)


def test_scores_match_reference_forward_pass(spark, model):
    texts = dict(
        enumerate(
            [
                "A",
                "k" * 128,
                "e" * 128 + "x",
                *(random_text(seed, 60, "aeikqxαβ") for seed in range(5)),
            ]
        )
    )

    result = collect_by_doc_id(model.identify(documents(spark, texts)))

    for doc_id, text in texts.items():
        probs = _reference_probabilities(model.network, text)
        assert result[doc_id][2:] == (
            model.languages[probs.argmax()],
            pytest.approx(probs.max(), rel=1e-4),
        )


def test_ties_resolve_to_first_language(spark, model):
    uniform_network = replace(
        model.network,
        output=0 * model.network.output,
        output_bias=0 * model.network.output_bias,
    )

    (result,) = (
        replace(model, network=uniform_network)
        .identify(documents(spark, {1: "word"}))
        .collect()
    )

    assert result[2:] == ("greek", pytest.approx(1 / 3))


def test_all_predictions_are_undetermined_without_labels(labelled):
    model = fit_language_model(labelled.where("lang IS NULL"))

    assert model.identify(labelled).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn.random(3, rng)
    network = ByteCnn(
        tuple(kernel.astype(float) for kernel in network.filters), *network.weights[-3:]
    )
    network = replace(network, output=network.output.astype(float))
    windows = rng.integers(256, size=(4, WINDOW_BYTES), dtype=np.uint8)
    classes = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), classes]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, classes)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        base_weight = weight[index]
        weight[index] += 1e-5
        assert (compute_loss() - base_loss) / (
            weight[index] - base_weight
        ) == pytest.approx(gradient[index], rel=1e-2)
