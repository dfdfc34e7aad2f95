"""Connected components of a link table, for near-duplicate operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, root).

    ``links`` has two columns of one comparable type.  Each pass hangs the
    neighbours of every node below the smallest of them, first the larger
    neighbours and then the smaller ones, until no link changes; the number of
    passes grows with the logarithm of the longest chain.  Every pass is written
    to the shared checkpoint folder, so a lost executor costs no earlier pass.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links = saved(spark, links.where("node <> root").distinct())
    before = None
    while (now := digest(links)) != before and now[0]:
        before = now
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        joined = large.join(least, "node")
        small = joined.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = saved(spark, small.union(least.select("node", F.col("low").alias("root"))).distinct())
    return links


def saved(spark, table: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back."""
    path = scratch_path(spark, "links")
    table.write.parquet(path)
    return spark.read.parquet(path)


def digest(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see whether a pass changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
