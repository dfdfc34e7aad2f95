import hashlib
import random

from tessera.llm.order_minhash import compare_neighbours, likeness, sketch


def test_likeness_falls_with_edits_and_moves():
    rng = random.Random(1)
    words = [rng.choice("abcdefgh") * rng.randrange(1, 4) + str(rng.randrange(999)) for _ in range(600)]
    text = " ".join(words)
    near = " ".join(words[:300] + ["new"] + words[301:])
    moved = " ".join(words[300:] + words[:300])
    other = " ".join(rng.choice("klmnop") + str(rng.randrange(999)) for _ in range(600))
    assert likeness(sketch(text), sketch(text)) == 1
    assert likeness(sketch(text), sketch(near)) > 0.8 > likeness(sketch(text), sketch(moved))
    assert likeness(sketch(text), sketch(other)) < 0.1


def test_repeats_are_numbered():
    assert likeness(sketch("abcdefgh" * 4), sketch("abcdefgh" * 400)) < 0.5


def test_edited_text_takes_from_the_next_document(spark):
    rng = random.Random(2)
    rows = [(i * 911 % 20011, "".join(rng.choices("añ b\n😀z", k=rng.randrange(60))), "x") for i in range(50)]
    rows += [(30000, None, None), (30001, "", None), (30002, "long " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, next string")
    got = {r.doc_id: r for r in compare_neighbours(docs).collect()}
    assert len(got) == len(rows)
    ordered = sorted((i, t or "") for i, t, _ in rows)
    for k, (i, text) in enumerate(ordered):
        other = ordered[(k + 1) % len(ordered)][1]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + other[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == likeness(sketch(text), sketch(edited))
        assert got[i].near_next == likeness(sketch(text), sketch(other))
        assert got[i].fingerprint == sketch(text).tobytes().hex()


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(None, "abcdefghijkl")], "doc_id long, text string")
    assert compare_neighbours(one).first().near_next == 1
    assert compare_neighbours(one.limit(0)).count() == 0
