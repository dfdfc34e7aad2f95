import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.byte_bpe import decode_column, encode_column


def test_random_texts_encode_as_in_the_library(bpe, library_encoding):
    rng = random.Random(2)
    letters = list("'''  \n\tsterdvml l aZé9٣½中!#—  \x85😀_\x00")
    texts = ["".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(20000)]
    texts += ["", "a" * 3000, "xyzqw" * 900, "<|endoftext|>", "\r\n\r\n x", "it's we'll I'D 'sabc ''s"]
    got = bpe.encode(pa.array(texts)).to_pylist()
    assert got == [library_encoding.encode_ordinary(t) for t in texts]
    assert bpe.count(pa.array(texts)).to_pylist() == [len(ids) for ids in got]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=6))
def test_round_trip(bpe, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert bpe.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_columns(spark, bpe):
    texts = [None, "", "Hello world's  end\n", "long " * 50000, "w" * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = docs.select("doc_id", encode_column(docs.text, bpe).alias("tokens")).select(
        "doc_id", "tokens", decode_column("tokens", bpe).alias("bytes")).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert docs.limit(0).select(encode_column(docs.text, bpe)).count() == 0
