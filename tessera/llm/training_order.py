"""Token sequences in training order, as shards of fixed stride.

Texts are encoded, each followed by an end-of-text id, and chained into
sequences of equal length.  A keyed Feistel permutation over the sequence
numbers gives each its slot in the training order, so no shuffle buffer and no
table of random numbers is needed.  A shard holds consecutive slots: sequence
``slot`` begins at byte ``(slot - first_slot) * stride`` of its shard, and a
reader can go on from any slot.

A null text counts as empty and adds only its end-of-text id.  The last
sequence of each input partition is filled up with end-of-text ids.  An empty
table gives no shards.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import ByteBpe
from tessera.session import scratch_path

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
ROUNDS = 6


def permute(number: np.ndarray, size: int, key: int) -> np.ndarray:
    """Place of each number below ``size`` in a keyed permutation of them all.

    A balanced Feistel network permutes the next even power of two; results
    beyond ``size`` walk on through the network until they fall below it.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [int.from_bytes(hashlib.sha256(f"{key}/{r}".encode()).digest()[:8], "little") | 1 for r in range(ROUNDS)]
    out = number.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(k)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, bpe: ByteBpe, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Chained sequences (part, number, tokens as little-endian unsigned 16-bit ids)."""
    end = len(bpe.tokens)
    if end >= 2**16:
        raise ValueError(f"{end + 1} ids don't fit into 16 bits")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rest = TaskContext.get().partitionId(), 0, np.empty(0, np.uint16)

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            count = len(ids) // length
            at = np.arange(count + 1, dtype=np.int32) * (2 * length)
            tokens = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(at), pa.py_buffer(ids.astype("<u2"))])
            number += count
            return pa.record_batch({"part": pa.array(np.full(count, part), pa.int32()),
                                    "number": pa.array(np.arange(number - count, number)), "tokens": tokens})

        for batch in batches:
            for counts, ids in bpe.chunks(batch["text"]):
                stream = np.insert(ids.astype(np.uint16), np.cumsum(counts), end)
                stream = np.concatenate([rest, stream])
                whole = len(stream) // length * length
                rest = stream[whole:]
                yield rows(stream[:whole])
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), end, np.uint16)]))

    return docs.select("text").mapInArrow(chain, "part int, number bigint, tokens binary")


def training_shards(docs: DataFrame, bpe: ByteBpe, key: int = 0, length: int = SEQUENCE_TOKENS,
                    per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """All sequences in training order: (shard, first_slot, n_sequences, stride, sha256, data).

    The encoded sequences are written once to the shared checkpoint folder; their
    counts by input partition then number them throughout the corpus.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sequences")
    token_sequences(docs, bpe, length).write.option("compression", "zstd").parquet(path)
    sequences = spark.read.parquet(path)
    counts = dict(sequences.groupBy("part").count().collect())
    size = sum(counts.values())
    first, at = {}, 0
    for part in sorted(counts):
        first[part], at = at, at + counts[part]
    offsets = np.zeros(max(first, default=0) + 1, np.int64)
    offsets[list(first)] = list(first.values())

    @F.arrow_udf("bigint")
    def slot(part: pa.Array, number: pa.Array) -> pa.Array:
        return pa.array(permute(offsets[part.to_numpy()] + number.to_numpy(), size, key))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, slots, held = None, [], []

        def close() -> pa.RecordBatch:
            data = b"".join(held)
            return pa.record_batch({
                "shard": [shard], "first_slot": [slots[0]], "n_sequences": [len(slots)], "stride": [2 * length],
                "sha256": [hashlib.sha256(data).hexdigest()], "data": pa.array([data], pa.binary())})

        for batch in batches:
            for at, tokens in zip(batch["slot"].to_pylist(), batch["tokens"].to_pylist()):
                if at // per_shard != shard:
                    if held:
                        yield close()
                    shard, slots, held = at // per_shard, [], []
                slots.append(at)
                held.append(tokens)
        if held:
            yield close()

    shards = max(1, -(-size // per_shard))
    placed = sequences.select(slot("part", "number").alias("slot"), "tokens")
    return (placed.repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
            .mapInArrow(join, "shard bigint, first_slot bigint, n_sequences bigint, stride bigint, sha256 string, data binary"))


def write_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Write each shard as ``shard-NNNNNN.bin`` below a new folder; returns the manifest.

    ``folder`` is a path or URI of a store that all executors reach.  A file appears
    under its name only when it is complete, so a repeated task does no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), os.path.abspath(folder))
        store.create_dir(root, recursive=True)
        for batch in batches:
            for shard, data in zip(batch["shard"].to_pylist(), batch["data"].to_pylist()):
                name = f"{root}/shard-{shard:06d}.bin"
                part = f"{name}.{TaskContext.get().taskAttemptId()}"
                with store.open_output_stream(part) as out:
                    out.write(data)
                store.move(part, name)
            yield batch.select(["shard", "first_slot", "n_sequences", "stride", "sha256"])

    return shards.mapInArrow(write, "shard bigint, first_slot bigint, n_sequences bigint, stride bigint, sha256 string")
