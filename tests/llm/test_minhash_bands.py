import random

import numpy as np

from tessera.llm import minhash_bands
from tessera.llm.minhash_bands import alike, band_keys, minima, near_duplicates, shingle_set


def plain_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = [(i, plain_set(text)) for i, text in rows if i is not None]
    root = {i: i for i, _ in sets}
    pairs = [(i, j) for i, a in sets for j, b in sets if i < j and a and 100 * len(a & b) >= 85 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(25):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 40, 150]))]
        for _ in range(rng.randrange(1, 12)):
            # Each copy is edited from the one before, so that ends of a chain are not alike.
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            rows.append((len(rows) * 7 % 1009, " ".join(words), None))
    rows += [(2000, None, "a"), (1999, "", "b"), (1998, " \t", None), (3000, rows[0][1].upper(), None), (None, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(docs).collect()
    want = plain_components([r[:2] for r in rows])
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == {**want, None: None}
    sizes = {i: len(plain_set(t)) for i, t, _ in rows}
    assert all(r.n_shingles == sizes[r.doc_id] and r.kept == (r.doc_id == r.component_id) for r in got)


def test_links_do_not_depend_on_the_first_passes(spark, monkeypatch):
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):
        words[i * 2] = "new"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(minhash_bands, "PASSES", 0)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == plain_components(rows)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "d e f"), (2, "a b c"), (3, "d e f"), (3, "d e f")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1), (3, 1)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_minima_estimate_the_likeness():
    words = [f"w{i}" for i in range(3000)]
    a = shingle_set(" ".join(words))
    b = shingle_set(" ".join(words[:2700] + [f"y{i}" for i in range(300)]))
    share = (minima(a) == minima(b)).mean()
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs(share - true) < 0.12
    assert len(set(band_keys(minima(a)).tolist())) == minhash_bands.BANDS


def test_limit_is_exact():
    a = np.arange(20, dtype=np.uint64)
    assert alike(a, a[:17]) and not alike(a, a[:16])
    assert not alike(a[:0], a[:0])
