import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.latent_leaks import common_subsequence, drop_leaks, find_leaks, terms_of, words_of


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12), st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12))
def test_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert common_subsequence(a, b) == table[-1][-1]


def test_terms_follow_words():
    texts = ["", "One two, one", "é two\n", "  ", "two"]
    terms, counts = terms_of(texts)
    assert counts.tolist() == [len(words_of(t)) for t in texts]
    assert terms[0] == terms[2] and terms[1] == terms[4] == terms[5] and terms[0] != terms[1]


def prose(rng, n):
    """Made-up words, a few of them frequent."""
    return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else
            "".join(rng.choices(["an", "or", "in", "sh", "ed", "ti", "ou", "bl"], k=rng.randrange(2, 5))) for _ in range(n)]


def test_copies_and_paraphrases_are_found(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.randrange(15, 70))) for i in range(30)]
    rows, want = [], set()
    for i in range(300):
        words = prose(rng, rng.randrange(0, 400))
        if i % 3 == 0:
            item_id, item = rng.choice(items)
            item = list(item)
            if i % 2:
                item[len(item) // 3] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = item
            want.add((i, item_id))
        rows.append((i, " ".join(words), "x"))
    rows += [(900, None, None), (901, "", None), (902, " ".join(prose(rng, 30000)), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (None, "x")], "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {i for i, _ in want}


def test_reworded_items_are_found(spark):
    rng = random.Random(8)
    items = [prose(rng, rng.randrange(20, 70)) for _ in range(40)]
    rows, want = [], {0.2: set(), 0.3: set(), 0.38: set()}
    for i in range(600):
        words, item_id = prose(rng, rng.randrange(50, 300)), rng.randrange(len(items))
        share = [*want][i % 3]
        item = list(items[item_id])
        body = len(item) - len(item) // 5
        for at in rng.sample(range(body), int(share * len(item))):
            item[at] = prose(rng, 1)[0]
        at = rng.randrange(len(words) + 1)
        words[at:at] = item
        want[share].add((i, item_id))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found <= set().union(*want.values())
    for planted in want.values():
        assert len(found & planted) >= 0.95 * len(planted)


def test_items_that_share_an_id_are_both_found(spark):
    rng = random.Random(2)
    a, b = prose(rng, 40), prose(rng, 40)
    rows = [(i, " ".join(prose(rng, 60) + item + prose(rng, 30))) for i, item in enumerate((a, b, a))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(a)), (7, " ".join(b)), (7, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(0, 7), (1, 7), (2, 7)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert drop_leaks(docs, benchmark.limit(0)).count() == 1
