import os

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.plans import spam_jobs as sj
from tests import plain_text_pipeline as ref


@pytest.fixture(scope="module", params=["sf001", "odd"])
def mails(request, spark):
    root = request.getfixturevalue(request.param)
    rows = [(r.email_id, r.path, r.content) for r in
            spark.read.parquet(os.path.join(root, "emails.parquet")).collect()]
    return root, ref.load(rows), rows


def test_clean_text_golden(spark):
    df = spark.createDataFrame([("Subject: WIN 2 prizes, a mp3 e-mail from the café!",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.clean_text(F.col("t"))).collect()]
    assert got == ["subject win prize café", "", ""]


def test_clean_text_idempotent(spark, mails):
    root, _, _ = mails
    once = sj.clean_text_report(spark, root)
    twice = once.select("email_id", tx.clean_text(F.col("text")).alias("text"))
    assert once.exceptAll(twice).count() == 0


def test_tokens_and_lemmas_match_plain_python(spark, mails):
    root, _, rows = mails
    want_tok = {eid: ref.tokens(ref.decode(c)) for eid, _, c in rows}
    want_lem = {eid: ref.cleaned(ref.decode(c)) for eid, _, c in rows}
    got_tok = {r.email_id: list(r.tokens) for r in sj.tokenize_report(spark, root).collect()}
    got_lem = {r.email_id: list(r.lemmas) for r in sj.lemmatize_report(spark, root).collect()}
    assert got_tok == want_tok
    assert got_lem == want_lem


def test_scan_and_corpus_counts(spark, mails):
    root, docs, _ = mails
    got = {r.email_id: (r.corpus, r.split, r.label) for r in sj.email_scan_report(spark, root).collect()}
    assert got == {d["email_id"]: (d["corpus"], d["split"], d["label"]) for d in docs}
    want = {}
    for d in ref.complete(docs):
        k = (d["corpus"], d["split"])
        n, s = want.get(k, (0, 0))
        want[k] = (n + 1, s + d["label"])
    got = {(r.corpus, r.split): (r.docs, r.spam) for r in sj.mail_corpus_scan_report(spark, root).collect()}
    assert got == want


def test_vocabulary_first_seen(spark, mails):
    root, docs, _ = mails
    want = ref.vocabulary(docs)
    got = {}
    for r in sj.vocabulary_report(spark, root).orderBy("corpus", "term_id").collect():
        got.setdefault(r.corpus, []).append(r.term)
    assert got == {k: v for k, v in want.items() if v}


def test_counts_match_plain_python(spark, mails):
    root, docs, _ = mails
    vocab = ref.vocabulary(docs)
    want = {}
    for d in docs:
        idx = {t: i + 1 for i, t in enumerate(vocab.get(d["corpus"], []))}
        for t in d["terms"]:
            if t in idx:
                want[(d["email_id"], idx[t])] = want.get((d["email_id"], idx[t]), 0) + 1
    got = {(r.email_id, r.term_id): r.n for r in sj.count_vectorize_report(spark, root).collect()}
    assert got == want


def test_naive_bayes_scores_match_plain_python(spark, mails):
    root, docs, _ = mails
    docs = ref.complete(docs)
    want = ref.nb(docs, ref.vocabulary(docs))
    m = {r.email_id: r for r in sj.multinomial_nb_predict_report(spark, root).collect()}
    b = {r.email_id: r for r in sj.bernoulli_nb_predict_report(spark, root).collect()}
    assert set(m) == set(want) == set(b)
    for eid, (m0, m1, b0, b1) in want.items():
        for got, exp in ((m[eid].score0, m0), (m[eid].score1, m1), (b[eid].score0, b0), (b[eid].score1, b1)):
            assert (got is None and exp is None) or abs(got - exp) < 1e-6 * max(1.0, abs(exp))
        if m0 is not None and m1 is not None:
            assert m[eid].prediction == (1 if m1 > m0 else 0)
            assert b[eid].prediction == (1 if b1 >= b0 else 0)


def test_multinomial_likelihoods_sum_to_one(spark, mails):
    root, _, _ = mails
    sums = (sj.multinomial_nb_fit_report(spark, root).groupBy("corpus", "label")
            .agg(F.sum(F.exp("log_p")).alias("s")).collect())
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_logistic_weights_match_plain_python(spark, mails):
    root, docs, _ = mails
    docs = ref.complete(docs)
    vocab = ref.vocabulary(docs)
    got = {}
    for r in sj.logistic_fit_report(spark, root).collect():
        got[(r.corpus, r.repr, r.term_id)] = r.weight
    for repr_ in ("counts", "presence"):
        for corpus, w in ref.logistic(docs, vocab, repr_).items():
            for k, val in enumerate(w):
                assert abs(got[(corpus, repr_, k)] - val) < 1e-9 + 1e-7 * abs(val)


@pytest.mark.parametrize("job,sql", [(sj.class_priors_report, sj.CLASS_PRIORS_SQL),
                                     (sj.mail_corpus_scan_report, sj.MAIL_CORPUS_SCAN_SQL)])
def test_path_only_queries_match_sql(spark, mails, job, sql):
    from tests.oracle import assert_same
    root, _, _ = mails
    assert_same(job(spark, root), root, sql)
