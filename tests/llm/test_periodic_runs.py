import random
import re

from tessera.llm.periodic_runs import find_runs, run_report, runs_column, strongest


def plain_runs(words):
    """Try every period and every stretch that keeps it."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    rng = random.Random(4)
    texts = [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a", b"b"] * 4, [b"a"] * 70]
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words = [w if i < at else words[min(at + (i - at) % period, len(words) - 1)] for i, w in enumerate(words)]
        texts.append(words + [b"%d" % rng.randrange(3) for _ in range(rng.randrange(9))])
    assert find_runs(texts) == [plain_runs(words) for words in texts]


def test_long_repeats_end_soon():
    assert find_runs([[b"%d" % (i % 10) for i in range(200_000)]]) == [[(0, 200_000, 10)]]


def test_columns_of_odd_rows(spark):
    texts = [None, "", " \n", "one", "x a b\ta b a  b a b y", "Na na " * 4, "é" * 9, "la " * 7 + "end " + "da di " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "doc_id long, text string")
    got = {r.doc_id: r for r in docs.select("doc_id", runs_column("text").alias("r")).select("doc_id", "r.*").collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        dropped = {at for s, n, q in runs for at in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert (report[7].n_runs, report[7].start, report[7].exponent_milli) == (2, 0, 7000)
    assert (report[0].n_runs, report[0].start, report[0].period) == (0, None, None)
    assert run_report(docs).count() == len(texts) + 1
    assert run_report(docs.limit(0)).count() == 0


def test_strongest_run_compares_exactly():
    runs = [{"start": 9, "length": 13, "period": 3}, {"start": 0, "length": 26, "period": 6}, {"start": 1, "length": 26, "period": 6}]
    assert strongest(runs)["start"] == 0
    assert strongest(runs[:1] + [{"start": 20, "length": 14, "period": 3}])["start"] == 20
    assert strongest([]) is None
