import math
from collections import Counter

from tests import plain_text_pipeline as plain
from tessera.plans import spam_jobs
from tessera.sources.tables import read_table


def plain_filter(emails, lexicon, stop_words):
    """The same filter as loops over lists."""
    clean = lambda w: w.strip().lower()
    lemmas = {}
    for form, lemma in ((clean(f), clean(m)) for f, m in lexicon):
        if form and lemma:
            lemmas[form] = min(lemmas.get(form, lemma), lemma, key=lambda m: (len(m), m))
    stops = {clean(w) for w in stop_words}
    docs = []
    for email_id, path, content in emails:
        corpus, split, label = plain.parse(path)
        if label is not None:
            tokens = [t for t in plain.tokens(plain.decode(content)) if plain.LETTERS.match(t) and len(t) > 1 and t not in stops]
            docs.append((label, email_id, corpus, split, [lemmas.get(t, t) for t in tokens]))
    splits = {}
    for _, _, corpus, split, _ in docs:
        splits.setdefault(corpus, set()).add(split)
    pool = sorted(d for d in docs if {"train", "test"} <= splits[d[2]])
    vocabulary = set(list(dict.fromkeys(t for d in pool for t in d[4]))[:3000])
    counts = {c: Counter(t for d in pool if d[0] == c for t in d[4] if t in vocabulary) for c in (0, 1)}
    out = {}
    for label, email_id, corpus, _, terms in docs:
        if not {"train", "test"} <= splits[corpus]:
            score = [math.log(sum(d[0] == c for d in pool) / len(pool)) + sum(
                math.log((counts[c][t] + 1) / (counts[c].total() + len(vocabulary))) for t in terms if t in vocabulary) for c in (0, 1)]
            out[email_id] = (corpus, round(score[0], 6), round(score[1], 6), int(score[1] > score[0]))
    return out


def test_filter_matches_plain_python(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("emails", "lexicon", "stop_words")]
    want = plain_filter(*[[tuple(r) if len(r) > 1 else r[0] for r in t.select(*c).collect()] for t, c in zip(
        tables, (["email_id", "path", "content"], ["form", "lemma"], ["word"]))])
    rows = spam_jobs.mailbox_filter_report(spark, sf001).collect()
    assert len(rows) == len(want) > 0
    assert {r.email_id: (r.corpus, round(r.score0, 6), round(r.score1, 6), r.prediction) for r in rows} == want
