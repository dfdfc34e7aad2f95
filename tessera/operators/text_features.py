"""Terms, vocabularies and sparse term matrices of labelled corpora.

Documents carry (email_id, corpus, split, label).  A term matrix is kept in
long, sparse form (corpus, email_id, term_id, n): it grows with the number of
distinct (document, term) pairs, never with the vocabulary width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import utrim
from tessera.functions.text import DEFAULT_LEXICON, DEFAULT_STOPWORDS, clean_tokens, token_filter, tokenize

VOCABULARY_SIZE = 3000
TOP_K_FANOUT = 64


def with_terms(docs: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
               lexicon: Mapping[str, str] = DEFAULT_LEXICON) -> DataFrame:
    """Add ``terms``: the cleaned lemmas of ``text``, in order."""
    return docs.withColumn("terms", clean_tokens(F.col("text"), tuple(stopwords), dict(lexicon))).drop("text")


def dictionary_terms(docs: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``terms`` cleaned with dictionary tables of any size (form, lemma; word).

    Their words count trimmed and lower-cased, blank ones not at all.  A form with
    several lemmas takes the shortest, ties to the first in code-point order.  The
    dictionaries are joined to the tokens, so neither has to fit the plan.
    """
    word = lambda c: F.lower(utrim(F.col(c)))
    lemmas = lexicon.select(word("form").alias("token"), word("lemma").alias("lemma")).where("token <> '' and lemma <> ''")
    lemmas = lemmas.groupBy("token").agg(F.min(F.struct(F.length("lemma"), "lemma")).getField("lemma").alias("lemma"))
    stops = stop_words.select(word("word").alias("token")).distinct()
    tokens = docs.select("email_id", F.posexplode(token_filter(tokenize(F.col("text")), ())).alias("pos", "token"))
    found = tokens.join(stops, "token", "left_anti").join(lemmas, "token", "left").select(
        "email_id", F.struct("pos", F.coalesce("lemma", "token").alias("term")).alias("t"))
    terms = found.groupBy("email_id").agg(F.array_sort(F.collect_list("t")).getField("term").alias("terms"))
    return docs.drop("text").join(terms, "email_id", "left").withColumn("terms", F.coalesce("terms", F.array().cast("array<string>")))


def term_frequency(docs: DataFrame) -> DataFrame:
    """Per corpus and term over train documents: occurrences n and documents containing it.

    Counting per (document, term) first lets partial aggregation shrink the
    exploded tokens before any shuffle.
    """
    train = docs.where(F.col("split") == "train").select("corpus", "email_id", F.explode("terms").alias("term"))
    per_doc = train.groupBy("corpus", "term", "email_id").agg(F.count(F.lit(1)).alias("k"))
    return per_doc.groupBy("corpus", "term").agg(F.sum("k").cast("bigint").alias("n"),
                                                 F.count(F.lit(1)).cast("bigint").alias("docs"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[str], k: int, spread: str,
                    fanout: int = TOP_K_FANOUT) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, with the rank as ``rank``.

    Two phases keep every window small: the top k of each of ``fanout``
    hash slices of a group (sliced by ``spread``), then the top k among those
    at most ``fanout * k`` survivors.
    """
    slice_ = F.pmod(F.xxhash64(spread), F.lit(fanout))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    first = (df.withColumn("_slice", slice_).withColumn("_r", F.row_number().over(w1))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def vocabulary(docs: DataFrame, size: int = VOCABULARY_SIZE, order: str = "first_seen") -> DataFrame:
    """Per corpus the first ``size`` distinct train terms: corpus, term_id (1..), term.

    ``first_seen`` orders terms by their first occurrence in (label, email_id,
    position) order, so ham documents are read first; ``frequency`` orders by
    descending train occurrences, ties by term.
    """
    train = docs.where(F.col("split") == "train")
    if order == "first_seen":
        # array_distinct keeps first occurrences in order, so the index among
        # distinct terms orders like the token position.
        pos = train.select("corpus", "label", "email_id",
                           F.posexplode(F.array_distinct("terms")).alias("pos", "term"))
        firsts = pos.groupBy("corpus", "term").agg(F.min(F.struct("label", "email_id", "pos")).alias("f"))
        ranked = top_k_per_group(firsts, ["corpus"], ["f"], size, "term")
    elif order == "frequency":
        freq = term_frequency(docs)
        ranked = top_k_per_group(freq, ["corpus"], [F.desc("n"), "term"], size, "term")
    else:
        raise ValueError(f"unknown vocabulary order: {order}")
    return ranked.select("corpus", F.col("rank").cast("int").alias("term_id"), "term")


def term_counts(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Sparse counts over the vocabulary: corpus, email_id, term_id, n (n > 0 only).

    Terms outside the vocabulary are dropped by the join before the shuffle;
    the vocabulary is small (size x corpora) and is broadcast by Spark's
    size-checked join selection.
    """
    tokens = docs.select("corpus", "email_id", F.explode("terms").alias("term"))
    hits = tokens.join(vocab, ["corpus", "term"])
    return hits.groupBy("corpus", "email_id", "term_id").agg(F.count(F.lit(1)).cast("int").alias("n"))


def term_presence(counts: DataFrame) -> DataFrame:
    """0/1 presence from sparse counts: corpus, email_id, term_id, present."""
    return counts.select("corpus", "email_id", "term_id", F.lit(1).alias("present"))


def term_entries(counts: DataFrame) -> DataFrame:
    """One row per document with a vocabulary term: corpus, email_id, entries (term_id, n), by term_id."""
    return counts.groupBy("corpus", "email_id").agg(F.array_sort(F.collect_list(F.struct("term_id", "n"))).alias("entries"))


def _spread(entries: Column, width: Column, zeros: Callable[[Column], Column],
            value: Callable[[Column, Column], Column]) -> tuple[Column, Column]:
    """The parts of a dense row: an array of ``value(zeros before, entry)``, and the zeros after the last entry.

    Zeros are added in stretches, so no term is looked up.
    """
    entries = F.coalesce(entries, F.array().cast("array<struct<term_id: int, n: int>>"))
    before = lambda i: F.coalesce(F.get(entries, i - 1)["term_id"], F.lit(0))
    parts = F.transform(entries, lambda e, i: value(zeros(e["term_id"] - before(i) - 1), e))
    return parts, zeros(width - before(F.size(entries)))


def dense_vector(entries: Column, width: Column, presence: bool = False) -> Column:
    """``entries`` as an array of ``width`` numbers, the counts or 1 for ``presence``; null entries give zeros.

    Only for export: the width is the vocabulary size of the corpus.
    """
    parts, rest = _spread(entries, width, lambda n: F.array_repeat(F.lit(0), n),
                          lambda zeros, e: F.concat(zeros, F.array(F.lit(1) if presence else e["n"])))
    return F.concat(F.flatten(parts), rest)


def dense_line(entries: Column, width: Column, presence: bool = False) -> Column:
    """The numbers of ``dense_vector`` as text, each followed by a comma."""
    parts, rest = _spread(entries, width, lambda n: F.repeat(F.lit("0,"), n),
                          lambda zeros, e: F.concat(zeros, F.lit("1") if presence else e["n"].cast("string"), F.lit(",")))
    return F.concat(F.array_join(parts, ""), rest)
