"""Stretches of a text in which a phrase repeats back to back.

A run is a stretch of words with smallest period q, at least ``POWERS`` periods and
``SHORTEST`` words long, that no neighbouring word extends.  Runs are read off the maximal
pairs of equal stretches: two places whose stretches are equal for exactly L words and
preceded by different words.  At a distance q of at most L / (POWERS - 1), the two stretches
overlap and together form a run of L + q words, with nothing left to extend.

The pairs come from the intervals of the sorted suffixes, visited from the longest common
prefix to the shortest.  Each interval keeps its places in order, with the word to the left
of each place as its class.  Between the first two periods of a run its stretch can't occur
again, so a place is compared only with the nearest places of the interval it joins.

A null text counts as empty; a text without words has no run.  Every row gets a result, and
equal texts get equal ones.
"""

from __future__ import annotations

import hashlib
from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POWERS, SHORTEST = 4, 6
#: The shortest stretch that a run of the above size repeats.
REPEATED = min(max(SHORTEST - q, (POWERS - 1) * q) for q in range(1, SHORTEST))
#: Words whose suffixes are sorted at once; a longer text is sorted alone.
BLOCK_WORDS = 400_000


def suffix_intervals(codes: np.ndarray) -> Iterator[tuple[list[int], list[int]]]:
    """Groups of places whose stretches share ``REPEATED`` words or more, in suffix order.

    Each group comes with the words that every place shares with the one before it (0 for
    the first).  Places are sorted by twice as many words in each step; only those that are
    still equal go on.  ``codes`` must end in a number that occurs once.
    """
    n = len(codes)
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    levels = [rank]
    open_ = np.arange(n)
    width = 1
    while len(open_):
        after = np.minimum(open_ + width, n - 1)
        key = rank[open_] * (n + 1) + rank[after]
        order = np.argsort(key, kind="stable")
        open_, key, own = open_[order], key[order], rank[open_[order]]
        at = np.arange(len(open_))
        first = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.concatenate([[True], own[1:] != own[:-1]])
        # A place's rank grows by the places of its group that now sort before it.
        moved = np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        if width == 1:
            rank = np.empty(n, np.int64)
            rank[open_] = np.maximum.accumulate(np.where(first, at, 0))
        else:
            rank = rank.copy()
            rank[open_] = own + moved
        last = np.concatenate([first[1:], [True]])
        open_ = open_[~(first & last)]
        width *= 2
        levels.append(rank.astype(np.int32))
        if width <= REPEATED:
            tied = open_
    place = tied[np.argsort(rank[tied])]
    a, b = place[:-1], place[1:]
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(a + shared, n - 1)] == levels[k][np.minimum(b + shared, n - 1)]
        shared += same.astype(np.int64) << k
    shared = np.concatenate([[0], shared])[:len(place)]
    cuts = np.flatnonzero(shared < REPEATED)
    for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(place)]):
        if high - low > 1:
            yield place[low:high].tolist(), [0, *shared[low + 1:high].tolist()]


def maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, distance, words) of the near maximal pairs of one group of suffixes.

    The intervals are closed from the inside out; an interval's places are merged into
    the longer list, so a place moves at most as often as the lists can double.
    """
    stack: list[tuple[int, list[int]]] = []
    done = [places[0]]
    for i in range(1, len(places) + 1):
        depth = shared[i] if i < len(places) else 0
        while stack and stack[-1][0] >= max(depth, 1):
            words, into = stack.pop()
            if len(into) < len(done):
                into, done = done, into
            for place in done:
                at = bisect(into, place)
                for a, b in ((into[at - 1], place) if at else (place, place),
                             (place, into[at]) if at < len(into) else (place, place)):
                    if a < b and words >= (POWERS - 1) * (b - a) and words + b - a >= SHORTEST and left[a] != left[b]:
                        yield a, b - a, words
            for place in done:
                insort(into, place)
            done = into
        if i < len(places):
            stack.append((depth, done))
            done = [places[i]]


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs in each list of words, by start and period."""
    codes, starts = [-1], []
    for words in texts:
        starts.append(len(codes))
        known: dict[bytes, int] = {}
        base = len(codes)
        # Numbers of words differ between texts, and every text ends in one of its own.
        codes += [base + known.setdefault(word, len(known)) for word in words]
        codes.append(base + len(words))
    left = [-2, *codes[:-1]]
    periods: dict[tuple[int, int], int] = {}
    for places, shared in suffix_intervals(np.array(codes)):
        for start, distance, words in maximal_pairs(places, shared, left):
            key = start, words + distance
            periods[key] = min(distance, periods.get(key, distance))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.searchsorted(starts, [start for start, _ in periods], "right") - 1
    for text, ((start, length), period) in zip(owner.tolist(), periods.items()):
        out[text].append((start - starts[text], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period:start + length] = bytes(length - period)
    return [word for word, kept in zip(words, keep) if kept]


def blocks(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    block, size = [], 0
    for words in texts:
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def runs_column(text: str = "text"):
    """Struct of the runs of a text (array of start, length, period) and the text without their repeats.

    Words are separated by ASCII white space; those kept are joined by one space.
    """
    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def run(column: pa.Array) -> pa.Array:
        found, kept = [], []
        for block in blocks([(value or "").encode().split() for value in column.to_pylist()]):
            for words, runs in zip(block, find_runs(block)):
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                kept.append(b" ".join(collapse(words, runs) if runs else words).decode())
        one = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(one)), pa.array(kept, pa.string())], ["runs", "collapsed"])

    return run(text)


def strongest(runs: list[dict] | None) -> dict | None:
    """The run with the most periods; ties go to the smallest start, then period."""
    return min(runs, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_runs, the strongest run and digests of all runs and of the collapsed text."""
    @F.arrow_udf("start bigint, length bigint, period bigint, exponent_milli bigint, runs_sha256 string")
    def summary(column: pa.Array) -> pa.Array:
        rows = []
        for runs in column.to_pylist():
            best = strongest(runs) or {}
            lines = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in runs)
            rows.append({**best, "exponent_milli": 1000 * best["length"] // best["period"] if best else None,
                         "runs_sha256": hashlib.sha256(lines.encode()).hexdigest()})
        return pa.array(rows, pa.struct({**dict.fromkeys(["start", "length", "period", "exponent_milli"], pa.int64()),
                                         "runs_sha256": pa.string()}))

    found = docs.select("doc_id", runs_column("text").alias("found"))
    return found.select("doc_id", F.size("found.runs").cast("bigint").alias("n_runs"), summary("found.runs").alias("top"),
                        F.sha2("found.collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.*", "collapsed_sha256")
