"""Mail corpora stored as one row per file, labelled by folder.

Paths look like ``{corpus}_{split}/{corpus}/{split}/{ham|spam}/{file}`` (some
corpora lack the middle folder), so the split is the third-last segment and
the class the second-last.  Files in other folders are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import decode_utf8_lenient

CLASSES = {"ham": 0, "spam": 1}


def path_parts(path: F.Column | str) -> dict[str, F.Column]:
    """corpus, split and label (null outside ham/spam folders) from a file path."""
    p = F.col(path) if isinstance(path, str) else path
    seg = F.split(p, "/")
    n = F.size(seg)
    first = seg[0]
    cls = F.element_at(seg, n - 1)
    label = F.when(cls == "ham", F.lit(0)).when(cls == "spam", F.lit(1))
    return {"corpus": F.regexp_extract(first, r"^(.*)_[^_]*$", 1),
            "split": F.element_at(seg, n - 2),
            "label": label.cast("int")}


def email_scan(emails: DataFrame) -> DataFrame:
    """email_id, corpus, split, label, text for every file in a ham or spam folder.

    Text is the content decoded as UTF-8 with invalid byte sequences dropped;
    empty files give ''.  Exact copies under other paths stay separate rows.
    """
    parts = path_parts("path")
    out = emails.select("email_id", parts["corpus"].alias("corpus"), parts["split"].alias("split"),
                        parts["label"].alias("label"), decode_utf8_lenient("content").alias("text"))
    return out.where(F.col("label").isNotNull())


def complete_corpora(docs: DataFrame, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Corpora having at least one file in each of ``splits``."""
    return (docs.where(F.col("split").isin(*splits)).groupBy("corpus")
            .agg(F.countDistinct("split").alias("_k")).where(F.col("_k") == len(splits)).select("corpus"))


def mail_corpus_scan(docs: DataFrame) -> DataFrame:
    """Per complete corpus and split: files (empty ones included) and spam files."""
    ok = docs.join(complete_corpora(docs), "corpus", "left_semi").where(F.col("split").isin("train", "test"))
    return ok.groupBy("corpus", "split").agg(F.count(F.lit(1)).alias("docs"),
                                             F.sum(F.col("label")).cast("bigint").alias("spam"))
