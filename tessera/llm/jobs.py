"""Corpus jobs: each reads the tables below a folder and returns a result for every document."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import latent_leaks, line_edit_join, minhash_bands, simhash_bktree, training_order
from tessera.llm.byte_bpe import ByteBpe, decode_column, default_ranks_path, encode_column
from tessera.llm.cotraining import cotrain, quality_column
from tessera.llm.importance_sampling import importance_sample
from tessera.llm.license_templates import scan_licenses
from tessera.llm.order_minhash import compare_neighbours
from tessera.llm.token_lengths import length_histogram
from tessera.llm.toxicity import fit_toxicity, toxicity_column
from tessera.sources.tables import read_table

#: Documents that score lower are rejected.
MIN_QUALITY = 0.3


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, the log odds of both views, and whether it is kept."""
    docs = read_table(spark, root, "documents")
    model = cotrain(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", quality_column(model).alias("quality")).select(
        "doc_id", "quality.score", F.col("quality.text").alias("text_odds"),
        F.col("quality.metadata").alias("metadata_odds"), (F.col("quality.score") >= MIN_QUALITY).alias("keep"))


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, root, "documents")).drop("spans")


def token_digests(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids as little-endian unsigned 32-bit integers."""
    data = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<u4")
    ends = np.cumsum([len(i) for i in ids]).tolist() if len(ids) else []
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip([0, *ends], ends)], pa.string())


def encoded_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every text: token count and digests of the ids and of the decoded bytes."""
    bpe = ByteBpe.load(ranks_path or default_ranks_path())
    encoded = docs.select("doc_id", encode_column(F.col("text"), bpe).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.arrow_udf(token_digests, "string")("ids").alias("ids_sha256"),
                          F.sha2(decode_column("ids", bpe), 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to, as digests."""
    return encoded_documents(read_table(spark, root, "documents"))


def line_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every line of every document."""
    return line_edit_join.duplicate_lines(read_table(spark, root, "documents"))


def training_order_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences in a keyed random order, in shards of fixed stride."""
    return training_order.training_shards(read_table(spark, root, "documents"), ByteBpe.load(default_ranks_path()))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_bktree.near_duplicates(read_table(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash fingerprint of every document, against an edited form and the next document."""
    return compare_neighbours(read_table(spark, root, "documents"))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Exact histogram of encoded document lengths with totals for every context limit."""
    return length_histogram(read_table(spark, root, "documents"), ByteBpe.load(default_ranks_path()))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return latent_leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that a fifth of the documents had no part in."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document by the likeness of shingle sets, and whether it stands for its component."""
    return minhash_bands.near_duplicates(read_table(spark, root, "documents"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draw the documents whose words are closest to those of the benchmark texts."""
    return importance_sample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
