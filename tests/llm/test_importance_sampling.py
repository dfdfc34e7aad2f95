import hashlib
import math
import re
import zlib
from collections import Counter

from tessera.llm.importance_sampling import importance_sample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, max_words):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def plain_sample(rows, target, max_words, buckets, min_words, percent):
    code = lambda run: zlib.crc32(run.encode()) % buckets
    source = {i: plain_features(text, max_words) for i, text in rows}
    s = Counter(code(run) for _, runs in source.values() for run in runs)
    t = Counter(code(run) for text in target for run in plain_features(text, max_words)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in s}
    out = {}
    for i, (_, runs) in source.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[code(run)] for run in runs)
        out[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    pool = sorted((i for i in out if source[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(pool[:len(pool) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def test_sample_matches_plain_python(spark):
    texts = ["The cat, the dog; a bird" * (i % 5) + f" word{i} É中 x_y" * (i % 7) for i in range(60)] + [None, "", "...", "One"]
    target = ["the dog sees a bird", None, "É中"]
    docs = spark.createDataFrame([(i * 3, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, rank string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for max_words in (1, 3):
        got = importance_sample(docs, wanted, max_words, 500, 5, 25).collect()
        want = plain_sample([(i * 3, t) for i, t in enumerate(texts)], target, max_words, 500, 5, 25)
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == want
        assert len(got) == len(texts)


def test_rows_without_id_and_empty_tables(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    got = importance_sample(docs, docs.limit(0), min_words=5, percent=50).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got) == [(0, 0), (5, 0), (5, 1)]
    assert importance_sample(docs.limit(0), docs).count() == 0
