"""Plain-Python statement of the text pipeline, used to check the Spark jobs."""

from __future__ import annotations

import math

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+)*")
LETTERS = regex.compile(r"^\p{L}+$")
STOP = {"from", "the"}
LEX = {"prizes": "prize", "offers": "offer", "meetings": "meeting"}


def decode(b: bytes) -> str:
    return bytes(b).decode("utf-8", errors="ignore")


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def cleaned(text: str) -> list[str]:
    return [LEX.get(t, t) for t in tokens(text) if LETTERS.match(t) and len(t) > 1 and t not in STOP]


def parse(path: str):
    seg = path.split("/")
    corpus = seg[0].rsplit("_", 1)[0]
    cls = {"ham": 0, "spam": 1}.get(seg[-2])
    return corpus, seg[-3], cls


def load(rows):
    """rows of (email_id, path, content) -> list of dicts of mail files in ham/spam folders."""
    docs = []
    for eid, path, content in rows:
        corpus, split, label = parse(path)
        if label is None:
            continue
        docs.append(dict(email_id=eid, corpus=corpus, split=split, label=label, terms=cleaned(decode(content))))
    return docs


def vocabulary(docs, size=3000):
    out = {}
    for corpus in {d["corpus"] for d in docs}:
        seen, order = set(), []
        train = sorted((d for d in docs if d["corpus"] == corpus and d["split"] == "train"),
                       key=lambda d: (d["label"], d["email_id"]))
        for d in train:
            for t in d["terms"]:
                if t not in seen:
                    seen.add(t)
                    order.append(t)
        out[corpus] = order[:size]
    return out


def complete(docs):
    have = {}
    for d in docs:
        have.setdefault(d["corpus"], set()).add(d["split"])
    return [d for d in docs if {"train", "test"} <= have[d["corpus"]]]


def nb(docs, vocab):
    """Multinomial and Bernoulli scores of the test files: {email_id: (m0, m1, b0, b1)}."""
    out = {}
    for corpus, terms in vocab.items():
        idx = {t: i for i, t in enumerate(terms)}
        v = len(terms)
        train = [d for d in docs if d["corpus"] == corpus and d["split"] == "train"]
        test = [d for d in docs if d["corpus"] == corpus and d["split"] == "test"]
        n = len(train)
        res = {}
        for c in (0, 1):
            tc = [d for d in train if d["label"] == c]
            if not tc:
                res[c] = None
                continue
            tcount = [0] * v
            dcount = [0] * v
            for d in tc:
                for t in d["terms"]:
                    if t in idx:
                        tcount[idx[t]] += 1
                for t in set(d["terms"]):
                    if t in idx:
                        dcount[idx[t]] += 1
            tot = sum(tcount)
            logp = [math.log((x + 1) / (tot + v)) for x in tcount]
            p = [(x + 1) / (len(tc) + 2) for x in dcount]
            res[c] = (math.log(len(tc) / n), logp, p)
        for d in test:
            sc = []
            for c in (0, 1):
                if res[c] is None:
                    sc.append((None, None))
                    continue
                lp, logp, p = res[c]
                m = lp + sum(logp[idx[t]] for t in d["terms"] if t in idx)
                present = {idx[t] for t in d["terms"] if t in idx}
                b = lp + sum(math.log(p[i]) if i in present else math.log(1 - p[i]) for i in range(v))
                sc.append((m, b))
            out[d["email_id"]] = (sc[0][0], sc[1][0], sc[0][1], sc[1][1])
    return out


def logistic(docs, vocab, repr_="counts", l2=0.1, steps=5, rate=0.01):
    """{corpus: weights} after the fixed full-batch steps on train files."""
    out = {}
    for corpus, terms in vocab.items():
        idx = {t: i + 1 for i, t in enumerate(terms)}
        train = [d for d in docs if d["corpus"] == corpus and d["split"] == "train"]
        rows = []
        for d in train:
            x = {0: 1.0}
            for t in d["terms"]:
                if t in idx:
                    x[idx[t]] = x.get(idx[t], 0.0) + 1.0
            if repr_ == "presence":
                x = {k: 1.0 for k in x}
            rows.append((x, d["label"]))
        w = [0.0] * (len(terms) + 1)
        for _ in range(steps):
            g = [0.0] * len(w)
            for x, y in rows:
                z = sum(w[k] * val for k, val in x.items())
                z = max(-500.0, min(500.0, z))
                r = y - 1.0 / (1.0 + math.exp(-z))
                for k, val in x.items():
                    g[k] += val * r
            w = [w[k] + rate * (g[k] - (l2 * w[k] if k else 0.0)) for k in range(len(w))]
        out[corpus] = w
    return out
