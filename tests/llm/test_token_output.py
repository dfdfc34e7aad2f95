import hashlib

import numpy as np

from tessera.llm.token_lengths import length_histogram
from tessera.llm.training_order import permute, training_shards, write_shards

TEXTS = [None, "", "one two three", "one two three", "It's late. " * 40, "é" * 700, "x"]


def documents(spark, texts=TEXTS):
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")


def test_histogram_answers_every_limit(spark, bpe, library_encoding):
    lengths = [len(library_encoding.encode_ordinary(t or "")) for t in TEXTS]
    rows = length_histogram(documents(spark), bpe).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r.n_tokens
        assert r.n_docs == lengths.count(limit)
        assert r.docs_from == sum(n >= limit for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= limit)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.docs_cut == sum(n > limit for n in lengths)
        assert r["quantile"] == sum(n <= limit for n in lengths) / len(lengths)
    assert length_histogram(documents(spark).limit(0), bpe).count() == 0


def test_permutation_is_complete_and_keyed():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permute(np.arange(size), size, 5)) == list(range(size))
    assert list(permute(np.arange(1000), 1000, 5)) != list(permute(np.arange(1000), 1000, 6))


def test_shards_hold_every_sequence_once(spark, bpe, library_encoding, tmp_path):
    docs = documents(spark, TEXTS * 20).repartition(3)
    shards = training_shards(docs, bpe, key=3, length=16, per_shard=10)
    manifest = sorted(write_shards(shards, str(tmp_path / "out")).collect())
    assert [r.first_slot for r in manifest] == [10 * i for i in range(len(manifest))]
    ids = []
    for r in manifest:
        data = (tmp_path / "out" / f"shard-{r.shard:06d}.bin").read_bytes()
        assert len(data) == r.n_sequences * r.stride and hashlib.sha256(data).hexdigest() == r.sha256
        ids += np.frombuffer(data, "<u2").tolist()
    want = sum((library_encoding.encode_ordinary(t or "") for t in TEXTS * 20), [])
    end = len(bpe.tokens)
    assert sorted(i for i in ids if i != end) == sorted(want)
    assert 0 <= ids.count(end) - len(TEXTS) * 20 < 3 * 16
    assert training_shards(docs.limit(0), bpe).count() == 0
