"""Near-duplicate documents by minima of universal hash functions.

A text's set holds its distinct shingles of five words (all words as one shingle if there
are fewer).  Each of ``BANDS`` bands joins ``ROWS`` minima into a key, and documents that
share a key are candidates: sets alike enough to link miss each other with a chance below
one in a million.  Candidates whose signatures agree are confirmed on their full sets.

Equal sets are searched once.  In a large group, documents first meet one random member per
key; what that joins needs no more checks.  Documents of a key that are still apart are
searched exactly, by their rarest shingles: two sets can only be alike if they share a shingle
before either has used up the share in which they may differ.

A null or empty text has an empty set and is linked with nothing.  Rows that share a doc_id
count as one document with several texts.  A row without a doc_id is kept and not linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType

from tessera.llm.components import connected_components, saved
from tessera.llm.simhash_bktree import NORMAL
from tessera.operators.ranking import seeded_hash

SHINGLE, PERCENT = 5, 85
BANDS, ROWS = 32, 6
#: Share of equal minima that candidates need; five deviations below that of sets at the limit.
MIN_AGREEMENT = 0.72
#: Passes in which documents meet one member per key, and the partners a document tries in each.
PASSES, PARTNERS = 3, 2
#: Shingles hashed at once.
BLOCK = 2048

RANDOM = np.random.default_rng(11)
#: h(x) = (a * x + b) >> 32 of a 32-bit x, one row for each minimum.
FACTOR = RANDOM.integers(0, 2**64, (BANDS * ROWS, 1), np.uint64)
OFFSET = RANDOM.integers(0, 2**64, (BANDS * ROWS, 1), np.uint64)
#: Odd factors that join words to shingles and minima to keys.
MIX = RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles."""
    words = text.encode().translate(NORMAL).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    n, size = max(1, len(codes) - size + 1), min(size, len(codes))
    joined = np.full(n, size, np.uint64)
    for i in range(size):
        joined = (joined ^ codes[i:i + n]) * MIX[i]
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint64)
    folded = shingles >> np.uint64(32)
    for at in range(0, len(folded), BLOCK):
        np.minimum(low, (FACTOR * folded[at:at + BLOCK] + OFFSET >> np.uint64(32)).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * MIX[-1]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def alike(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether the intersection is at least ``percent`` hundredths of the union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, one byte of each minimum, band keys) of every row."""
    @F.arrow_udf("n_shingles bigint, digest string, minima binary, keys array<bigint>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            shingles = shingle_set(text or "")
            row = {"n_shingles": len(shingles)}
            if len(shingles):
                low = minima(shingles)
                row |= {"digest": xxhash.xxh3_128_hexdigest(shingles.tobytes()), "minima": low.astype(np.uint8).tobytes(),
                        "keys": band_keys(low)}
            rows.append(row)
        return pa.array(rows, pa.struct({"n_shingles": pa.int64(), "digest": pa.string(), "minima": pa.binary(),
                                         "keys": pa.list_(pa.int64())}))

    return docs.select("doc_id", sign("text").alias("signed")).select("doc_id", "signed.*")


@F.arrow_udf(DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal minima."""
    values = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for side in (a, b)]
    return pa.array((values[0] == values[1]).mean(axis=1) if len(a) else [], pa.float64())


@F.arrow_udf(BooleanType())
def linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts' full sets are alike."""
    out, last = [], (None, None)
    for one, other in zip(a.to_pylist(), b.to_pylist()):
        if last[0] != other:
            last = other, shingle_set(other)
        out.append(alike(shingle_set(one), last[1]))
    return pa.array(out, pa.bool_())


def agreeing(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree, with their ``agreement``."""
    side = lambda name: signed.select(F.col("doc_id").alias(name), F.col("minima").alias(f"minima_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", agreement("minima_a", "minima_b").alias("agreement")).where(F.col("agreement") >= MIN_AGREEMENT)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    side = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}")).where(
        F.col(f"text_{name}").isNotNull())
    return pairs.join(side("a"), "a").join(side("b"), "b").where(linked("text_a", "text_b")).select("a", "b")


def apart(members: DataFrame) -> DataFrame:
    """Members (key, a, root) of keys that hold several components."""
    split = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return saved(members.sparkSession, members.join(split, "key", "left_semi"))


@F.arrow_udf(ArrayType(LongType()))
def shingles_of(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_set(text).view(np.int64) for text in texts.to_pylist()], pa.list_(pa.int64()))


def rare_shingle_pairs(rest: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that may be alike; ``rest`` has columns a and root.

    Shingles are put in one order, the rarest first.  At the first shingle that two sets share, at
    most the rest of the shorter tail can be common, which rules out all sets with edits of their own.
    """
    texts = docs.where("text is not null").withColumnRenamed("doc_id", "a")
    # The condition ties the hashing to both sides of the join, so that no other text is hashed again.
    joined = rest.join(texts, "a").withColumn("text", F.when(F.col("root").isNotNull(), F.col("text")))
    found = joined.select("a", "root", F.xxhash64("text").alias("text"), shingles_of("text").alias("shingles"))
    found = found.select("a", "root", "text", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    found = saved(rest.sparkSession, found)
    counted = found.join(found.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    place = F.row_number().over(Window.partitionBy("a", "text").orderBy("n", "shingle")) - 1
    # A tail of ``left`` shingles must hold at least PERCENT hundredths of the set.
    heads = counted.withColumn("left", F.col("size") - place).where((F.col("n") > 1) & (100 * F.col("left") >= PERCENT * F.col("size")))
    heads = saved(rest.sparkSession, heads.select("shingle", "a", "root", "size", "left"))
    # The largest component of a shingle needs no pairs within itself; all others meet every member.
    sizes = heads.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("root", "n").alias("largest"))
    others = heads.join(largest, "shingle").where("root <> largest").select(
        "shingle", "largest", *[F.col(c).alias(f"other_{c}") for c in ("a", "root", "size", "left")])
    common = F.least("left", "other_left")
    may_link = (100 + PERCENT) * common >= PERCENT * (F.col("size") + F.col("other_size"))
    return heads.join(others, "shingle").where("root = largest or (root <> other_root and a < other_a)").where(may_link).select(
        "a", F.col("other_a").alias("b")).distinct()


def set_links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links that join all documents in reach of each other; ``signed`` has one row for each set."""
    spark = docs.sparkSession
    links = spark.createDataFrame([], "a bigint, b bigint")
    members = apart(signed.select(F.explode("keys").alias("key"), F.col("doc_id").alias("a"), F.col("doc_id").alias("root")))
    for turn in range(PASSES):
        if members.isEmpty():
            return links
        # The key takes part in the order, so that a document meets another partner in each band.
        order = seeded_hash(turn, "key", "a")
        hosts = members.groupBy("key").agg(F.min_by("a", order).alias("b"), F.min_by("root", order).alias("host_root"))
        pairs = members.join(hosts, "key").where("root <> host_root").select("a", "b").distinct()
        best = Window.partitionBy("a").orderBy(F.desc("agreement"), "b")
        tried = agreeing(pairs, signed).withColumn("place", F.row_number().over(best)).where(F.col("place") <= PARTNERS)
        new = saved(spark, confirmed(tried.select("a", "b"), docs))
        if new.isEmpty():
            break
        links = links.union(new)
        roots = connected_components(links).withColumnRenamed("node", "a")
        members = apart(members.drop("root").join(roots, "a", "left").select("key", "a", F.coalesce("root", "a").alias("root")))
    pairs = rare_shingle_pairs(members.select("a", "root").distinct(), docs)
    return links.union(saved(spark, confirmed(agreeing(pairs, signed), docs)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    ``component_id`` is the smallest doc_id in reach over links; the document that has it is kept.
    """
    spark = docs.sparkSession
    signed = saved(spark, signatures(docs))
    full = signed.where("doc_id is not null and n_shingles > 0")
    first = full.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    named = full.join(first, "digest")
    copies = saved(spark, named.where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    one_each = saved(spark, named.where("doc_id = first_id").select("doc_id", "minima", "keys"))
    roots = connected_components(copies.union(set_links(docs.select("doc_id", "text"), one_each)))
    found = signed.select("doc_id", "n_shingles").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
