"""Spam classification jobs over the ``emails`` table of a data folder.

Pipeline: scan and decode the mail files, clean their text, pick a
first-seen vocabulary per corpus from its train files, build sparse count and
presence matrices, then fit and score Naive Bayes and logistic models.  Each
public job takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.evaluation.metrics import metrics_report
from tessera.functions import text as tx
from tessera.operators import bayes, linear
from tessera.operators import text_features as tf
from tessera.operators.ranking import rank_rows, seeded_hash
from tessera.operators.trees import parallel
from tessera.session import checkpoint_root, scratch_path
from tessera.sources import mail
from tessera.sources.stored import kept
from tessera.sources.tables import read_table

L2_GRID = (0.001, 0.01, 0.1, 1.0)
HOLDOUT_FRACTION = 0.3
HOLDOUT_SEED = 42
REPRS = ("counts", "presence")
#: Matrices of term counts and of presence.
MATRICES = ("bow", "ber")


class Corpus:
    """Documents, vocabulary and sparse counts of the mail corpora, built lazily once."""

    def __init__(self, spark: SparkSession, root: str, complete_only: bool = True):
        checkpoint_root(spark)
        docs = mail.email_scan(read_table(spark, root, "emails"))
        if complete_only:
            # A shuffle by corpus would put all files of a corpus into one task.
            docs = docs.join(F.broadcast(mail.complete_corpora(docs)), "corpus", "left_semi")
        # Decoding, cleaning and the vocabulary feed many later actions: keep them
        # (memory, spilling to disk) instead of recomputing per action.
        self.docs = tf.with_terms(docs).persist(StorageLevel.MEMORY_AND_DISK)
        self.meta = self.docs.select("email_id", "corpus", "split", "label")
        self.vocab = tf.vocabulary(self.docs).persist(StorageLevel.MEMORY_AND_DISK)
        self.counts = tf.term_counts(self.docs, self.vocab).persist(StorageLevel.MEMORY_AND_DISK)
        docs = self.meta.where(F.col("split").isin("train", "test"))
        #: Sparse rows of the term matrices: corpus, email_id, split, label, entries.
        self.matrix_rows = docs.join(tf.term_entries(self.counts), ["corpus", "email_id"], "left")

    def design(self, reprs=REPRS) -> DataFrame:
        """Sparse features keyed (corpus, repr, email_id, term_id, x), bias included."""
        parts = []
        for r in reprs:
            v = F.col("n").cast("double") if r == "counts" else F.lit(1.0)
            parts.append(self.counts.select("corpus", F.lit(r).alias("repr"), "email_id", "term_id", v.alias("x")))
        x = parts[0]
        for p in parts[1:]:
            x = x.unionByName(p)
        return linear.with_bias(x, self._docs_by_repr(reprs), ["corpus", "repr"])

    def _docs_by_repr(self, reprs) -> DataFrame:
        return self.meta.select("corpus", "email_id", F.explode(F.array(*[F.lit(r) for r in reprs])).alias("repr"))

    def labels(self, reprs=REPRS) -> DataFrame:
        return self.meta.select("corpus", "email_id", F.col("label").cast("double").alias("y"),
                                F.explode(F.array(*[F.lit(r) for r in reprs])).alias("repr"))

    def terms(self, reprs=REPRS) -> DataFrame:
        ids = self.vocab.select("corpus", "term_id").unionByName(
            self.vocab.select("corpus").distinct().select("corpus", F.lit(0).alias("term_id")))
        return ids.select("corpus", "term_id", F.explode(F.array(*[F.lit(r) for r in reprs])).alias("repr"))


def _scan(spark, root):
    return mail.email_scan(read_table(spark, root, "emails"))


def _decoded(spark, root):
    emails = read_table(spark, root, "emails")
    from tessera.functions.columns import decode_utf8_lenient
    return emails.select("email_id", decode_utf8_lenient("content").alias("text"))


# --- scans and cleaning --------------------------------------------------------------

def email_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per mail file in a ham or spam folder with corpus, split, label and text."""
    return _scan(spark, root)


def mail_corpus_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Per complete corpus and split: files and spam files."""
    return mail.mail_corpus_scan(_scan(spark, root))


def tokenize_report(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of every mail, lower-cased."""
    return _decoded(spark, root).select("email_id", tx.tokenize(F.col("text")).alias("tokens"))


def token_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Letters-only tokens longer than one character, stop words removed."""
    return _decoded(spark, root).select("email_id", tx.token_filter(tx.tokenize(F.col("text"))).alias("tokens"))


def lemmatize_report(spark: SparkSession, root: str) -> DataFrame:
    """Filtered tokens replaced by their lemmas."""
    return _decoded(spark, root).select("email_id", tx.clean_tokens(F.col("text")).alias("lemmas"))


def clean_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every mail: lemmas joined by single spaces."""
    return _decoded(spark, root).select("email_id", tx.clean_text(F.col("text")).alias("text"))


# --- features --------------------------------------------------------------------------

def term_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and document counts of each cleaned term over each corpus's train files."""
    return tf.term_frequency(tf.with_terms(_scan(spark, root)))


def vocabulary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus the first 3,000 distinct train terms in first-seen order."""
    return tf.vocabulary(tf.with_terms(_scan(spark, root)))


def count_vectorize_report(spark: SparkSession, root: str) -> DataFrame:
    """Sparse vocabulary term counts of every mail file."""
    c = Corpus(spark, root, complete_only=False)
    return c.counts.select("email_id", "term_id", "n")


def binary_vectorize_report(spark: SparkSession, root: str) -> DataFrame:
    """Sparse vocabulary term presence of every mail file."""
    c = Corpus(spark, root, complete_only=False)
    return tf.term_presence(c.counts).select("email_id", "term_id", "present")


def write_term_matrices(c: Corpus, out_dir: str, label_name: str = "label") -> list[str]:
    """Write ``{corpus}_{bow|ber}_{train|test}`` CSV folders: one column per vocabulary term, then the label.

    The label column is renamed ``_label`` when a vocabulary term is itself
    called ``label``.  ``out_dir`` must not hold these folders yet (existing
    output is refused, never replaced).  Returns the written folder paths.
    """
    # Each matrix reads these rows again, so they are written once, in few files.
    c.matrix_rows = kept(c.meta.sparkSession, c.matrix_rows, "matrix-rows")
    terms: dict[str, list[str]] = {}
    for r in c.vocab.orderBy("corpus", "term_id").collect():
        terms.setdefault(r.corpus, []).append(r.term)

    def write(corpus: str, kind: str, split: str) -> str:
        names = terms[corpus]
        lab = "_" + label_name if label_name in names else label_name
        # Terms are letters only, so a row is its joined numbers, below the joined names.
        # Thousands of columns would take Spark far longer to plan than to write.
        line = F.concat(tf.dense_line(F.col("entries"), F.lit(len(names)), kind == "ber"), F.col("label").cast("string"))
        path = os.path.join(out_dir, f"{corpus}_{kind}_{split}")
        # Rows are sorted while they are sparse.
        out = c.matrix_rows.where((F.col("corpus") == corpus) & (F.col("split") == split)).orderBy("email_id")
        out.select(line.alias(",".join([*names, lab]))).write.options(header=True, sep="\u0001").csv(path)
        return path

    return parallel([lambda key=(corpus, kind, split): write(*key)
                     for corpus in terms for kind in MATRICES for split in ("train", "test")])


def term_matrix_export_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the count and presence matrices of each corpus to a new folder below the checkpoint folder.

    Returns the rows written, as (corpus, kind, split, email_id, label, values).
    """
    c = Corpus(spark, root, complete_only=True)
    write_term_matrices(c, scratch_path(spark, "term-matrices"))
    width = c.vocab.groupBy("corpus").agg(F.max("term_id").alias("_v"))
    rows = c.matrix_rows.join(F.broadcast(width), "corpus")
    parts = [rows.select("corpus", F.lit(kind).alias("kind"), "split", "email_id", "label",
                         tf.dense_vector(F.col("entries"), F.col("_v"), kind == "ber").alias("values")) for kind in MATRICES]
    return parts[0].unionByName(parts[1])


# --- models ----------------------------------------------------------------------------

def class_priors_report(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed class shares of each corpus's train files."""
    return bayes.class_priors(_scan(spark, root)).select("corpus", "label", "prior")


def multinomial_nb_fit_report(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial Naive Bayes log likelihoods per corpus, class and term."""
    c = Corpus(spark, root)
    return bayes.multinomial_fit(c.meta, c.vocab, c.counts)


def _test_docs(c: Corpus) -> DataFrame:
    return c.meta.where(F.col("split") == "test").select("email_id", "corpus")


def multinomial_nb_predict_report(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial Naive Bayes scores and predictions of the test files."""
    c = Corpus(spark, root)
    model = bayes.multinomial_fit(c.meta, c.vocab, c.counts)
    return bayes.multinomial_predict(_test_docs(c), c.counts, model, bayes.class_priors(c.meta))


def bernoulli_nb_fit_report(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli Naive Bayes presence probabilities per corpus, class and term."""
    c = Corpus(spark, root)
    return bayes.bernoulli_fit(c.meta, c.vocab, c.counts)


def bernoulli_nb_predict_report(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli Naive Bayes scores and predictions of the test files."""
    c = Corpus(spark, root)
    model = bayes.bernoulli_fit(c.meta, c.vocab, c.counts)
    return bayes.bernoulli_predict(_test_docs(c), c.counts, model, bayes.class_priors(c.meta))


def _fit(c: Corpus, x: DataFrame, train_ids: DataFrame, grid: DataFrame) -> DataFrame:
    """Weights (corpus, repr, l2, term_id, weight) of every grid model after the fixed steps."""
    keys = ["corpus", "repr"]
    spark = c.meta.sparkSession
    xt = x.join(train_ids, ["corpus", "email_id"], "left_semi")
    yt = c.labels().join(train_ids, ["corpus", "email_id"], "left_semi")
    docs = linear.document_rows(xt, yt, keys)
    models = [tuple(r) for r in grid.select("corpus", "repr", "l2").collect()]
    sizes = {r.corpus: r.v for r in c.vocab.groupBy("corpus").agg(F.max("term_id").alias("v")).collect()}
    width = {(m[0], m[1]): sizes.get(m[0], 0) for m in models}
    fitted = linear.logistic_fit_batched(docs, models, width, keys)
    rows = [(k[0], k[1], float(k[2]), int(t), float(w)) for k, ws in fitted.items() for t, w in enumerate(ws)]
    return spark.createDataFrame(rows, "corpus string, repr string, l2 double, term_id int, weight double")


def _grid(spark, c: Corpus, l2s) -> DataFrame:
    corpora = c.meta.select("corpus").distinct()
    return corpora.select("corpus", F.explode(F.array(*[F.lit(r) for r in REPRS])).alias("repr"),
                          F.explode(F.array(*[F.lit(float(v)) for v in l2s])).alias("l2"))


def logistic_weights(c: Corpus, l2: float = 0.1) -> DataFrame:
    train = c.meta.where(F.col("split") == "train").select("corpus", "email_id")
    return _fit(c, c.design().persist(), train, _grid(c.meta.sparkSession, c, [l2]))


def logistic_fit_report(spark: SparkSession, root: str) -> DataFrame:
    """Logistic weights after five full-batch steps (l2 = 0.1) on counts and on presence."""
    c = Corpus(spark, root)
    return logistic_weights(c).select("corpus", "repr", "term_id", "weight")


def logistic_predict_report(spark: SparkSession, root: str) -> DataFrame:
    """Logistic probabilities and predictions of the test files for both representations."""
    c = Corpus(spark, root)
    x = c.design().persist()
    train = c.meta.where(F.col("split") == "train").select("corpus", "email_id")
    w = _fit(c, x, train, _grid(spark, c, [0.1]))
    test = c.meta.where(F.col("split") == "test").select("corpus", "email_id")
    docs = test.select("corpus", "email_id", F.explode(F.array(*[F.lit(r) for r in REPRS])).alias("repr"))
    return linear.logistic_predict(x, docs, w, ["corpus", "repr"]).select(
        "email_id", "repr", "probability", "prediction")


def holdout_membership(c: Corpus) -> DataFrame:
    """corpus, email_id, holdout: ceil(0.3 n) random train files per corpus held out."""
    train = c.meta.where(F.col("split") == "train").select("corpus", "email_id")
    train = train.withColumn("_h", seeded_hash(HOLDOUT_SEED, "email_id"))
    ranked = rank_rows(train, ["_h", "email_id"], ["corpus"], hashed=True, name="_r")
    n = train.groupBy("corpus").agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.join(n, "corpus")
            .select("corpus", "email_id", (F.col("_r") <= F.ceil(F.col("_n") * HOLDOUT_FRACTION)).alias("holdout")))


def l2_search_table(c: Corpus, x: DataFrame) -> DataFrame:
    """corpus, repr, l2, f1 (spam F1 on the holdout), chosen."""
    spark = c.meta.sparkSession
    member = holdout_membership(c)
    fit_ids = member.where(~F.col("holdout")).select("corpus", "email_id")
    hold = member.where(F.col("holdout")).select("corpus", "email_id")
    w = _fit(c, x, fit_ids, _grid(spark, c, L2_GRID))
    docs = hold.select("corpus", "email_id", F.explode(F.array(*[F.lit(r) for r in REPRS])).alias("repr"))
    pred = linear.logistic_predict(x, docs, w, ["corpus", "repr"])
    scored = pred.join(c.meta.select("corpus", "email_id", "label"), ["corpus", "email_id"])
    f1 = metrics_report(scored, ["corpus", "repr", "l2"]).select("corpus", "repr", "l2", "f1")
    f1 = _grid(spark, c, L2_GRID).join(f1, ["corpus", "repr", "l2"], "left").fillna(0.0, ["f1"])
    best = f1.groupBy("corpus", "repr").agg(F.max(F.struct("f1", -F.col("l2"))).alias("_b"))
    return (f1.join(best, ["corpus", "repr"])
            .select("corpus", "repr", "l2", "f1",
                    ((F.col("f1") == F.col("_b.f1")) & (-F.col("l2") == F.col("_b.col2"))).alias("chosen")))


def l2_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Holdout spam F1 of each penalty per corpus and representation, and the chosen one."""
    c = Corpus(spark, root)
    return l2_search_table(c, c.design().persist())


def spam_experiment_table(c: Corpus) -> DataFrame:
    """corpus, model, accuracy, precision, recall, f1 on the test files."""
    spark = c.meta.sparkSession
    test = _test_docs(c)
    truth = c.meta.select("email_id", "label")
    priors = bayes.class_priors(c.meta)
    mnb = bayes.multinomial_predict(test, c.counts, bayes.multinomial_fit(c.meta, c.vocab, c.counts), priors)
    bnb = bayes.bernoulli_predict(test, c.counts, bayes.bernoulli_fit(c.meta, c.vocab, c.counts), priors)
    x = c.design().persist()
    chosen = l2_search_table(c, x).where("chosen").select("corpus", "repr", "l2").checkpoint(eager=True)
    train = c.meta.where(F.col("split") == "train").select("corpus", "email_id")
    w = _fit(c, x, train, chosen)
    docs = test.select("corpus", "email_id", F.explode(F.array(*[F.lit(r) for r in REPRS])).alias("repr"))
    lr = linear.logistic_predict(x, docs, w, ["corpus", "repr"])
    scored = (mnb.select("email_id", F.lit("multinomial_nb").alias("model"), "prediction")
              .unionByName(bnb.select("email_id", F.lit("bernoulli_nb").alias("model"), "prediction"))
              .unionByName(lr.select("email_id", F.concat(F.lit("logistic_"), "repr").alias("model"), "prediction")))
    scored = scored.join(truth, "email_id").join(test, "email_id")
    rep = metrics_report(scored, ["corpus", "model"])
    return rep.select("corpus", "model", "accuracy", "precision", "recall", "f1")


def spam_experiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics of both Naive Bayes models and tuned logistic regression per corpus.

    The matrices go to a new folder below the checkpoint folder.
    """
    return spam_experiment_to(spark, root, scratch_path(spark, "term-matrices"))


def spam_experiment_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the experiment and also write the count and presence matrices under ``out_dir``."""
    c = Corpus(spark, root)
    write_term_matrices(c, out_dir)
    return spam_experiment_table(c)


def filter_mailboxes(docs: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Score the files of incomplete corpora with one multinomial model of all complete ones.

    All files of the complete corpora are training files; labels of the others play no part.
    Returns email_id, corpus, score0, score1 and prediction.
    """
    pool = mail.complete_corpora(docs).withColumn("known", F.lit(True))
    docs = docs.join(F.broadcast(pool), "corpus", "left")
    corpus = docs.select("email_id", F.col("corpus").alias("mailbox"), "known")
    one = docs.select("email_id", "text", F.lit("all").alias("corpus"), "label",
                      F.when(F.col("known"), "train").otherwise("new").alias("split"))
    terms = kept(docs.sparkSession, tf.dictionary_terms(one, lexicon, stop_words), "mail-terms")
    vocab = kept(docs.sparkSession, tf.vocabulary(terms), "mail-vocabulary")
    counts = tf.term_counts(terms, vocab)
    meta = terms.select("email_id", "corpus", "split", "label")
    found = bayes.multinomial_predict(meta.where("split = 'new'"), counts, bayes.multinomial_fit(meta, vocab, counts),
                                      bayes.class_priors(meta))
    return found.join(corpus, "email_id").select("email_id", F.col("mailbox").alias("corpus"), "score0", "score1", "prediction")


def mailbox_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Spam scores of new mailboxes, with text cleaned by the full dictionary and stop list."""
    return filter_mailboxes(_scan(spark, root), read_table(spark, root, "lexicon"), read_table(spark, root, "stop_words"))


_MAIL_PARTS = """
p AS (
  SELECT email_id, regexp_extract(s[1], '^(.*)_[^_]*$', 1) AS corpus, s[len(s) - 2] AS split,
         CASE s[len(s) - 1] WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS label
  FROM (SELECT email_id, string_split(path, '/') AS s FROM emails)
),
m AS (SELECT * FROM p WHERE label IS NOT NULL)
"""

CLASS_PRIORS_SQL = "WITH " + _MAIL_PARTS + """
SELECT corpus, CAST(label AS INTEGER) AS label,
       count(*) / (SELECT count(*) FROM m t WHERE t.corpus = m.corpus AND t.split = 'train') AS prior
FROM m WHERE split = 'train' GROUP BY corpus, label
"""

MAIL_CORPUS_SCAN_SQL = "WITH " + _MAIL_PARTS + """,
ok AS (SELECT corpus FROM m WHERE split IN ('train', 'test') GROUP BY corpus HAVING count(DISTINCT split) = 2)
SELECT corpus, split, count(*) AS docs, CAST(sum(label) AS BIGINT) AS spam
FROM m WHERE corpus IN (SELECT corpus FROM ok) AND split IN ('train', 'test') GROUP BY corpus, split
"""
