"""Store token ids in raw binary shards, with a minimal perfect hash index for lookups by document.

A store is a directory containing:

- ``shards/*.ids``: raw little-endian token ids, sorted by ascending ``doc_id`` within and across
  files. Ids are 16-bit if the vocabulary fits, and 32-bit otherwise.
- ``index/*.mph``: one file per hash partition of the keys. Each contains an eight-byte length prefix,
  the serialized ``PerfectHash``, and one ``_SLOT_DTYPE`` record per key.
- ``contents``: a Parquet table of each document's shard and offset, for sequential readers.
- ``manifest``: a Parquet table listing the index files. It is written last and commits the store.

Each task attempt writes to a unique file name, and only files referenced by the two tables are read,
so task retries are safe. Executors access the files through ``pyarrow.fs``.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from wardline.llm.batches import (
    lengths_to_offsets,
    mix,
    split_batches,
    run_start_mask,
    to_binary_array,
)
from wardline.llm.perfect_hash import PerfectHash
from wardline.llm.staging import store, text_bytes
from wardline.llm.text_encoder import TextEncoder
from wardline.settings import compute_task_count
from wardline.sources import filesystem

# ``offset`` is a document's token offset within its shard; ``start`` is its token offset in the whole store.
_LOCATION_FIELDS = ("shard", "offset", "start", "n_tokens")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_FIELDS)]
)
_CONTENTS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_FETCHED_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_BATCH_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 21
_DOCUMENTS_PER_TASK = (500, 25_000)


@dataclass(frozen=True)
class TokenStore:
    """A committed token store at a fully qualified path."""

    spark: SparkSession
    path: str

    def keys(self) -> DataFrame:
        """Return every stored ``doc_id``, including duplicates."""
        return self.spark.read.parquet(f"{self.path}/contents").select("doc_id")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each row of ``keys_df`` whose ``doc_id`` is in the store.

        ``ids`` are little-endian 32-bit integers. A lookup reads one partition's hash, one slot and one byte
        range of a shard, regardless of store size; reads of neighbouring slots and ranges are coalesced.
        The fingerprint is a bijective hash of the key, so there are no false positives.
        """
        path = self.path
        manifest_df = self.spark.read.parquet(f"{self.path}/manifest")
        layout = manifest_df.first()
        if layout is None:
            return self.spark.createDataFrame([], _FETCHED_SCHEMA)
        id_type = np.dtype(layout.id_type)

        def lookup_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_lookup_keys(path, batch) for batch in batches)

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return chain.from_iterable(
                _read_ids(path, batch, id_type) for batch in batches
            )

        keys_df = (
            keys_df.select(col("doc_id").cast("long"))
            .dropna()
            .withColumn("part", _part(layout.parts))
        )
        schema = ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS))
        locations_df = (
            keys_df.join(manifest_df.select("part", "file"), "part")
            .groupBy("part")
            .applyInArrow(lookup_locations, schema)
        )
        n_tasks = compute_task_count(self.spark, keys_df.count(), *_DOCUMENTS_PER_TASK)
        sorted_df = locations_df.repartition(
            n_tasks, expr(f"start DIV {_IDS_PER_BATCH}")
        ).sortWithinPartitions("start")
        return sorted_df.mapInArrow(read_documents, _FETCHED_SCHEMA)


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_documents: int = 25_000,
    part_keys: int = 65_536,
    keep_repeats: bool = True,
    shard_bytes: int = 32 << 20,
) -> TokenStore:
    """Tokenize each text without truncation, append ``end_id``, and write a store to a new directory.

    Each shard holds up to roughly ``shard_documents`` documents, or fewer if that many average-length texts
    would exceed ``shard_bytes``. Each index file holds roughly ``part_keys`` keys.

    Null text is treated as empty and encodes to just the end id. Long texts are never split across shards.
    Invalid UTF-8 becomes replacement characters. Rows with a null id are dropped. Rows with duplicate ids,
    which a data mix produces intentionally, are written contiguously and the index points to the first.
    If ``keep_repeats`` is false, they are deduplicated as in ``deduplicate_by_id``. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    path = filesystem.qualify_path(spark, path)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer_broadcast.value).get_vocab().values()
    )
    id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, _BATCH_BYTES)
        if (first_batch := next(batches, None)) is not None:
            shard_id = first_batch["task"][0].as_py() << 32 | secrets.randbits(32)
            encoder = TextEncoder(tokenizer_broadcast.value)
            yield from _write_shard(
                path, shard_id, chain([first_batch], batches), encoder, end_id, id_type
            )

    texts_df = text_bytes(docs_df, keep_repeats)
    doc_stats_df = texts_df.groupBy("doc_id").agg(
        count("*").alias("count"), F.sum(length("text")).alias("size")
    )
    agg_exprs = map(zeroifnull, (F.sum("count"), F.max("count"), F.sum("size")))
    n_documents, max_rows_per_id, n_bytes = doc_stats_df.select(*agg_exprs).first()
    n_shards = max(
        compute_task_count(spark, n_documents, _DOCUMENTS_PER_TASK[0], shard_documents),
        -(-n_bytes // shard_bytes),
    )
    n_partitions = 1 + n_documents // part_keys
    sort_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    if max_rows_per_id > shard_documents:
        # Add a row id so skewed keys can span shards. Materialize first to keep it stable across task retries.
        texts_df, sort_keys["row"] = store(texts_df), monotonically_increasing_id()
    sorted_df = (
        texts_df.withColumns(sort_keys)
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    valid_text = make_valid_utf8(col("text").cast("string"))
    shard_input_df = sorted_df.withColumns(
        {"text": valid_text, "task": spark_partition_id()}
    )
    contents_df = store(
        shard_input_df.mapInArrow(write_shard, _CONTENTS_SCHEMA), f"{path}/contents"
    )

    # Shard ids follow ``doc_id`` order. This unpartitioned window only processes one row per shard.
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    offsets_df = (
        contents_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .select("shard", shard_offset.alias("before"))
    )
    slots_df = contents_df.join(offsets_df, "shard").withColumns(
        {"start": expr("before + offset"), "part": _part(n_partitions)}
    )
    index_files_df = slots_df.groupBy("part").applyInArrow(
        lambda rows: _write_index(path, rows), "part long, file string"
    )
    layout = {"parts": lit(n_partitions), "id_type": lit(id_type.str)}
    store(index_files_df.withColumns(layout), f"{path}/manifest")
    return TokenStore(spark, path)


def _part(n_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix(~keys)


def _shard_file(shard_id: int) -> str:
    return f"shards/{shard_id >> 32:08d}-{shard_id & 0xFFFFFFFF:08x}.ids"


def _create_file(path: str, name: str) -> pa.NativeFile:
    fs, file_path = filesystem.resolve_arrow_path(f"{path}/{name}")
    fs.create_dir(file_path.rpartition("/")[0])
    return fs.open_output_stream(file_path)


def _open_file(path: str, name: str) -> pa.NativeFile:
    fs, file_path = filesystem.resolve_arrow_path(f"{path}/{name}")
    return fs.open_input_file(file_path)


def _write_shard(
    path: str,
    shard_id: int,
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    with _create_file(path, _shard_file(shard_id)) as file:
        for batch in batches:
            ids, id_offsets = encoder.encode(batch["text"])
            file.write(np.insert(ids.astype(id_type), id_offsets[1:], end_id))
            offsets = tokens_written + id_offsets + np.arange(len(id_offsets))
            tokens_written = offsets[-1]
            columns = [
                batch["doc_id"],
                np.full(len(batch), shard_id),
                offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "shard", "offset", "n_tokens"])


def _write_index(path: str, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("start")
    rows = rows.filter(run_start_mask(rows["doc_id"].to_numpy()))
    keys = rows["doc_id"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slots[perfect_hash.slots(keys)] = np.rec.fromarrays(
        [_fingerprints(keys), *(rows[name] for name in _LOCATION_FIELDS)], _SLOT_DTYPE
    )

    name = f"index/{rows['part'][0].as_py():08d}-{secrets.token_hex(4)}.mph"
    header = perfect_hash.to_bytes()
    with _create_file(path, name) as file:
        file.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
    return pa.table({"part": rows["part"][:1], "file": [name]})


def _lookup_keys(path: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Look up a batch of keys from a single hash partition."""
    keys = batch["doc_id"].to_numpy().view(np.uint64)
    with _open_file(path, batch["file"][0].as_py()) as file:
        slot_indices = (
            PerfectHash.from_bytes(file.read(int.from_bytes(file.read(8), "little")))
            .slots(keys)
            .clip(0)
        )
        min_slot = int(slot_indices.min())
        max_slot = int(slot_indices.max())
        content = file.read_at(
            (max_slot + 1 - min_slot) * _SLOT_DTYPE.itemsize,
            file.tell() + min_slot * _SLOT_DTYPE.itemsize,
        )
    slots = np.frombuffer(content, _SLOT_DTYPE)[slot_indices - min_slot]
    found = slots["fingerprint"] == _fingerprints(keys)
    return pa.record_batch(
        {
            "doc_id": keys[found].view(np.int64),
            **{name: slots[name][found] for name in _LOCATION_FIELDS},
        }
    )


def _read_ids(
    path: str, locations: pa.RecordBatch, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Read documents in storage order, coalescing adjacent documents into a single range request."""
    shards, offsets, starts, counts = (
        locations[name].to_numpy() for name in _LOCATION_FIELDS
    )
    is_run_start = (
        run_start_mask(shards)
        | run_start_mask(starts // _IDS_PER_BATCH)
        | run_start_mask(starts - lengths_to_offsets(counts)[:-1])
    )
    for first, stop in pairwise(
        [*np.flatnonzero(is_run_start).tolist(), len(locations)]
    ):
        id_offsets = lengths_to_offsets(counts[first:stop])
        with _open_file(path, _shard_file(int(shards[first]))) as file:
            content = file.read_at(
                int(id_offsets[-1]) * id_type.itemsize,
                int(offsets[first]) * id_type.itemsize,
            )
        ids = to_binary_array(
            np.frombuffer(content, id_type, int(id_offsets[-1])).astype("<u4"),
            4 * id_offsets,
        )
        yield locations[first:stop].select(
            ["doc_id", "start", "n_tokens"]
        ).append_column("ids", ids)
