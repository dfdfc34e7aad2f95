import random

import numpy as np

from tessera.llm.cotraining import cotrain, quality_column


def corpus(n):
    """Made-up prose; bad texts shout, repeat words or carry symbols, and come mostly from one source."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(["an", "the", "or", "in", "sh", "ed"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.7
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [w for w in words for _ in range(9)], [w + "$$$" for w in words]])
        source = "good" if rng.random() < (0.9 if good else 0.2) else "bad"
        text = " ".join(words)
        rows.append((i, text, rng.choice(["en", None]), source, len(text), int(good)))
    return rows


def scores(docs, model):
    return {r.doc_id: r.q.score for r in docs.select("doc_id", quality_column(model).alias("q")).collect()}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label double"


def test_held_out_accuracy(spark):
    rows = corpus(600)
    odd = [(900, None, None, None, None, 0.0), (None, "", "", "", -5, 0.0), (901, "word " * 30000, "en", "good", 1, None)]
    docs = spark.createDataFrame([(*r[:5], 0.0) for r in rows] + odd, SCHEMA)
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows if r[0] < 150] + [(None, 1), (900, None)], "doc_id long, quality int")
    got = scores(docs, cotrain(docs, labels))
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[r[0]] >= 0.5) == bool(r[5]) for r in rows if r[0] >= 150]) > 0.97


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x", 3, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert scores(docs, cotrain(docs, labels))[1] >= 0.5
    assert scores(docs.limit(0), cotrain(docs.limit(0), labels.limit(0))) == {}
