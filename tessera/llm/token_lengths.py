"""Token counts of a corpus as an exact histogram of encoded lengths.

The histogram has one row per distinct length, so totals, quantiles and the
tokens that any context limit keeps follow from sums over a small table.
A null text counts as empty and has length 0; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import ByteBpe, count_column


def length_histogram(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """For every encoded length that occurs, with sums over this and all greater lengths.

    ``n_docs`` texts have just this length; ``docs_from`` and ``tokens_from`` count
    the texts at least as long and their tokens.  With this length as context
    limit, ``tokens_kept`` remain of all texts and ``docs_cut`` texts are cut.
    ``quantile`` is the share of texts that are at most as long.
    """
    lengths = docs.select(count_column("text", bpe).alias("n_tokens"))
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    longest_first = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    total = F.sum("n_docs").over(everything)
    all_tokens = F.sum(F.col("n_docs") * F.col("n_tokens")).over(everything)
    sums = counts.select(
        "n_tokens", "n_docs",
        F.sum("n_docs").over(longest_first).alias("docs_from"),
        F.sum(F.col("n_docs") * F.col("n_tokens")).over(longest_first).alias("tokens_from"),
        total.alias("total"), all_tokens.alias("all_tokens"))
    longer = F.col("docs_from") - F.col("n_docs")
    return sums.select(
        "n_tokens", "n_docs", "docs_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens")).alias("tokens_kept"),
        longer.alias("docs_cut"), ((F.col("total") - longer) / F.col("total")).alias("quantile"))

