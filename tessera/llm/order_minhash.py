"""Document fingerprints by Order MinHash, sensitive to edit distance.

Each of ``SKETCHES`` hash functions picks the ``TUPLE`` smallest k-mers of a
text, where repeats of a k-mer are numbered and so count apart, and hashes them
together in their text order.  Two texts agree in a sketch more often the fewer
edits lie between them; moved passages lower the likeness, unlike with sets.

A null text counts as empty.  Texts shorter than the k-mer length are padded.
Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KMER, TUPLE, SKETCHES = 8, 2, 32
MIX = np.uint64(0x9E3779B97F4A7C15)
#: One odd factor for each hash function.
FACTORS = np.random.default_rng(7).integers(0, 2**31, SKETCHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Documents in one range of the neighbour search, and the most ranges; more documents make them larger.
RANGE_ROWS, MAX_RANGES = 4096, 4096


def numbered_kmers(text: str) -> np.ndarray:
    """One 64-bit key for each k-mer and occurrence number, in text order."""
    points = np.frombuffer(text.ljust(KMER, "\0").encode("utf-32-le"), np.uint32).astype(np.uint64)
    n = len(points) - KMER + 1
    keys = np.zeros(n, np.uint64)
    for i in range(KMER):
        keys = (keys + points[i:i + n]) * MIX
        keys ^= keys >> np.uint64(29)
    shift = np.uint64(max(1, (n - 1).bit_length()))
    packed = keys >> shift << shift | np.arange(n, dtype=np.uint64)
    packed.sort()
    kmer, at = packed >> shift, (packed & (np.uint64(1) << shift) - np.uint64(1)).astype(np.int64)
    first = np.concatenate([[True], kmer[1:] != kmer[:-1]])
    repeat = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
    keys[at] += repeat.astype(np.uint64) * MIX
    return keys ^ keys >> np.uint64(31)


def sketch(text: str) -> np.ndarray:
    """The fingerprint as 32-bit integers, one for each hash function."""
    keys = numbered_kmers(text)
    high = (keys >> np.uint64(32)).astype(np.uint32)
    rows = np.arange(SKETCHES)
    out = np.zeros(SKETCHES, np.uint64)
    order = high * FACTORS[:, None]
    picked = []
    for _ in range(min(TUPLE, len(keys))):
        picked.append(order.argmin(axis=1))
        order[rows, picked[-1]] = 2**32 - 1
    for at in np.sort(picked, axis=0):
        out = (out ^ keys[at]) * MIX
    return (out >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal sketches."""
    return float((a == b).mean())


def fingerprint_column(text: str = "text"):
    """Fingerprint (hex string) of a text column."""
    return F.arrow_udf(lambda texts: pa.array([sketch(t or "").tobytes().hex() for t in texts.to_pylist()]),
                       "string")(text)


def compare_neighbours(docs: DataFrame, share: int = 4) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare both and its neighbour.

    The last 1/``share`` of the code points, rounded down, gives way to the first as many
    of the next document by ascending doc_id; after the last comes the first.
    Rows are ordered by doc_id and then text; a null doc_id comes first.

    Documents are dealt out in ranges of doc_id of about equal size, so no task sorts
    more than one range; the first text of each range goes to the range before it.
    """
    ranges = min(MAX_RANGES, docs.count() // RANGE_ROWS + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)])).first()[0] or []
    part = F.coalesce(F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<bigint>"), lambda cut: cut <= F.col("doc_id"))), F.lit(0))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
    heads = docs.groupBy("part").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    order = Window.orderBy("part")
    heads = heads.select("part", F.coalesce(F.lead("head.text").over(order), F.first("head.text").over(order)).alias("after"))
    within = Window.partitionBy("part").orderBy("doc_id", "text")
    paired = docs.withColumn("next", F.lead("text").over(within)).join(heads, "part").select(
        "doc_id", "text", F.coalesce("next", "after").alias("next"))

    @F.arrow_udf("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
    def compare(texts: pa.Array, others: pa.Array) -> pa.Array:
        rows, last = [], (None, None)
        for text, other in zip(texts.to_pylist(), others.to_pylist()):
            own = last[1] if last[0] == text else sketch(text)
            following = own if other == text else sketch(other)
            last = other, following
            cut = len(text) // share
            edited = text[:len(text) - cut] + other[:cut]
            changed = own if edited == text else sketch(edited)
            rows.append({
                "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
                "near_edited": likeness(own, changed), "near_next": likeness(own, following)})
        return pa.array(rows, pa.struct({
            "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}))

    return paired.select("doc_id", compare("text", "next").alias("found")).select("doc_id", "found.*")
