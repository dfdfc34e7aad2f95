import random

import numpy as np
import xxhash

from tessera.llm.simhash_bktree import BkForest, drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_odd_texts():
    for text in ["", " \n", "One", "a B", "a b c", "É é   x\ty", "w " * 900, "Ab c d e\x0bf g"]:
        assert fingerprint(text) & (2**64 - 1) == plain_fingerprint(text)


def test_tree_finds_what_a_full_search_finds():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    value = np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(9)])
    shard = np.sort(rng.integers(0, 4, len(value)))
    found = set()
    for a, b in BkForest(shard, value).within(np.arange(len(value)), 3):
        found |= set(zip(a.tolist(), b.tolist()))
    want = {(i, j) for i in range(len(value)) for j in range(len(value))
            if shard[i] == shard[j] and int(value[i] ^ value[j]).bit_count() <= 3}
    assert found == want


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            rows.append((len(rows) * 7 % 1009, " ".join(copy), None))
    rows += [(2000, None, "a"), (1999, "", "b"), (3000, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
