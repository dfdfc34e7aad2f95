import random

import numpy as np

from tessera.llm.toxicity import ORDERS, densities, fit_toxicity, ngrams, toxicity_column


def corpus(n, seed):
    """Made-up prose in which toxic texts hold one or two invented insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(["an", "the", "or", "in", "sh", "ed"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 300))]
        toxic = rng.random() < 0.2
        for _ in range(rng.randrange(1, 3) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["grubzak", "vlemno"]) + rng.choice(["", "an", "ed"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_ngrams_and_densities():
    buckets, length = ngrams("aaaaaaaaaa")
    assert (len(buckets), length) == (sum(13 - n for n in ORDERS), 12)
    distinct, value = densities(buckets, length)
    assert len(distinct) == 3 * len(ORDERS) and (value > 0).all()
    assert len(ngrams("")[0]) == 0
    assert np.array_equal(ngrams("AB\ncd")[0], ngrams("ab cd")[0])


def test_held_out_accuracy(spark):
    rows = corpus(900, 4)
    docs = spark.createDataFrame([(i, t, i) for i, t, _ in rows] + [(5000, None, 1)], "doc_id long, text string, toxic long")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 600] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_column("text", model).alias("score")).collect()}
    assert len(got) == 901 and 0 <= got[5000] < 0.5
    right = [(got[i] >= 0.5) == bool(x) for i, _, x in rows if i >= 600]
    assert np.mean(right) > 0.97


def test_one_kind_of_label(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = fit_toxicity(docs, known)
        assert all(0 <= r[0] <= 0.5 for r in docs.select(toxicity_column("text", model)).collect())
