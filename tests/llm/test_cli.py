from __future__ import annotations

from tests.llm.made_up import documents
from wardline.llm.cli import main
from wardline.llm.queries import SENTENCEPIECE_FILE, tokenizer_file


def test_commands_can_be_chained(spark, tmp_path):
    documents(spark, {1: "Hello", 2: "hello", 3: "world"}).write.parquet(
        f"{tmp_path}/raw"
    )

    main(["exact-dedup", f"{tmp_path}/raw", f"{tmp_path}/distinct"])
    main(
        [
            "sentencepiece",
            f"{tmp_path}/distinct",
            f"{tmp_path}/ids",
            "--model",
            tokenizer_file(SENTENCEPIECE_FILE),
        ]
    )

    encoded = spark.read.parquet(f"{tmp_path}/ids").select("doc_id", "round_trip")
    assert sorted(encoded.collect()) == [(2, True), (3, True)]


def test_deduplicated_embeddings_are_clustered(spark, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/raw"
    )

    main(["embedding-dedup", f"{tmp_path}/raw", f"{tmp_path}/distinct"])
    main(
        [
            "cluster",
            f"{tmp_path}/distinct",
            f"{tmp_path}/out",
            "--n-clusters=1",
            "--dimensions=2",
        ]
    )

    assert spark.read.parquet(f"{tmp_path}/out/clusters").first()[:3] == (
        0,
        [128, 128],
        2,
    )

    main(
        [
            "assign-clusters",
            f"{tmp_path}/raw",
            f"{tmp_path}/all",
            f"--clustered={tmp_path}/out",
            "--dimensions=2",
        ]
    )

    expected = [(1, 0, 2 * 128**2), (2, 0, 384**2 + 103**2), (3, 0, 2 * 128**2)]
    assert sorted(spark.read.parquet(f"{tmp_path}/all").collect()) == expected


def test_repair_costs_are_configurable(spark, tmp_path):
    # Synthetic conversation with no assistant response.
    spark.createDataFrame(
        [(1, 0, "user", "Hi.")], ["conv_id", "turn", "role", "text"]
    ).write.parquet(f"{tmp_path}/raw")

    for cost, audit in {3: "KI", 5: "D"}.items():
        main(
            [
                "repair-chats",
                f"{tmp_path}/raw",
                f"{tmp_path}/{cost}",
                f"--insert={cost}",
            ]
        )
        assert spark.read.parquet(f"{tmp_path}/{cost}").first().audit == audit


def test_repaired_conversations_can_be_formatted(spark, tmp_path):
    # Synthetic conversation with a duplicate user turn and a response that has the wrong role.
    malformed_rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 5, "user", "Hello!"),
    ]
    valid_rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!")]
    for name, rows in {"damaged": malformed_rows, "sound": valid_rows}.items():
        spark.createDataFrame(rows, ["conv_id", "turn", "role", "text"]).write.parquet(
            f"{tmp_path}/{name}"
        )

    main(["repair-chats", f"{tmp_path}/damaged", f"{tmp_path}/repaired", "--as-turns"])
    for name in ("repaired", "sound"):
        main(["format-chats", f"{tmp_path}/{name}", f"{tmp_path}/{name}-text"])

    result, expected = (
        spark.read.parquet(f"{tmp_path}/{name}-text").collect()
        for name in ("repaired", "sound")
    )
    assert result == expected != []
