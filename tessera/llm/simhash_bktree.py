"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A null text counts as empty.  A text without words has fingerprint zero and is
linked like any other.  Every row gets a result; rows that repeat a text share
its fingerprint and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, saved

SEED = 42
#: ASCII white space separates words; A-Z are lower-cased; other bytes stay.
NORMAL = bytes(ord(" ") if chr(c) in "\t\n\v\f\r" else c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256))
#: Query-node comparisons held in memory at once.
FRONTIER = 2_000_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set when more than half of the shingle hashes have it."""
    words = text.encode().translate(NORMAL).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    pairs = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], SEED) for i, j in pairs]), np.uint8)
    bits = np.unpackbits(hashes.reshape(-1, 8), axis=1)
    counts = sum(bits[at:at + 255].sum(0, dtype=np.uint8).astype(np.int64) for at in range(0, n, 255))
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every row."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "", shingle) for t in texts.to_pylist()], pa.int64())

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


class BkForest:
    """BK-trees of many shards, built and searched level by level.

    A child hangs below its parent by their integer Hamming distance.
    """

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        """Rows of a shard stand together; the first of them is its root."""
        self.value = value
        n = len(value)
        first = np.concatenate([[True], shard[1:] != shard[:-1]])
        self.root = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        edges = [np.empty(0, np.int64)]
        children = [np.empty(0, np.int64)]
        rest = np.flatnonzero(~first)
        parent = self.root[rest]
        while len(rest):
            edge = parent * 65 + np.bitwise_count(value[rest] ^ value[parent])
            order = np.argsort(edge, kind="stable")
            rest, edge = rest[order], edge[order]
            head = np.concatenate([[True], edge[1:] != edge[:-1]])
            edges.append(edge[head])
            children.append(rest[head])
            parent = np.repeat(rest[head], np.diff(np.append(np.flatnonzero(head), len(rest))))[~head]
            rest = rest[~head]
        edge, child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of rows of one shard at most ``radius`` bits apart, in blocks."""
        stack = [(queries, self.root[queries])]
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                stack += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            distance = np.bitwise_count(self.value[query] ^ self.value[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), "right")
            count = high - low
            if total := int(count.sum()):
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(total)
                stack.append((np.repeat(query, count), self.child[at]))


def link_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest row that each of ``n`` rows reaches over the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low != high
            if not open_.any():
                break
            np.minimum.at(root, high[open_], low[open_])
            while (root[root] != root).any():
                root = root[root]
    return root


def shard_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits.

    Cut into radius + 1 blocks, two such fingerprints agree in one block at least, and
    again in one of radius + 1 parts of the other bits.  Each agreement is a shard with a
    BK-tree of its own, so no tree holds more than a sliver of the fingerprints.  A shard
    returns a link from each fingerprint to the smallest it reaches, never all pairs.
    """
    blocks = radius + 1
    width = 64 // blocks
    bits = lambda at, size: F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << size) - 1))
    keys = []
    for i in range(blocks):
        rest = [b for b in range(64) if not i * width <= b < (i + 1) * width]
        part = -(-len(rest) // blocks)
        for j in range(blocks):
            own = rest[j * part:(j + 1) * part]
            runs = [(own[0], len(own))] if own[-1] - own[0] == len(own) - 1 else [
                (own[0], i * width - own[0]), ((i + 1) * width, own[-1] + 1 - (i + 1) * width)]
            keys.append(F.xxhash64(F.lit(i * blocks + j), bits(i * width, width), *[bits(*run) for run in runs]))
    shards = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(batch["shard"].to_numpy(), batch["fingerprint"].to_numpy()) for batch in batches]
        if not columns:
            return
        shard, value = map(np.concatenate, zip(*columns))
        same = shard[1:] == shard[:-1]
        full = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        shard, value = shard[full], value[full]
        if not len(shard):
            return
        forest = BkForest(shard, value.view(np.uint64))
        root = link_roots(len(value), forest.within(np.arange(len(value)), radius))
        tied = root != np.arange(len(root))
        yield pa.record_batch({"a": value[tied], "b": value[root[tied]]})

    return (shards.repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Fingerprints at most ``radius`` bits apart are linked; ``component_id`` is
    the smallest doc_id in reach.  Equal fingerprints are searched once.
    """
    spark = docs.sparkSession
    prints = saved(spark, fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(shard_links(distinct.select("fingerprint"), radius))
    classes = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(least, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep of each component the document with the smallest doc_id.

    Rows without a doc_id stay: they can't be told apart.
    """
    found = near_duplicates(docs, shingle, radius)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
