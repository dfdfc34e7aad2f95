"""License scan: texts matched against license templates with markup.

A template is lower-case wording in which ``[...]`` marks an optional region
and ``{low-high}`` a replaceable one of so many words.  Templates are compiled
into token automata; a text is accepted where its mandatory wording stands
exactly.  Punctuation and letter case of A-Z don't count.

A null text counts as empty; it has no words and no label.  Texts of any length
are read whole, and every row gets a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short phrases that name a license by themselves.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Notices and permission texts, with the regions that licensors fill in or leave out.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("cc-by-nc-4.0", "licensed under [a] cc by nc 4 0 [license]"),
    ("cc-by-4.0", "licensed under [a] creative commons attribution 4 0 international license"),
    ("gpl-3.0", "licensed under the gnu general public license [as published by the free software foundation] "
                "[either] version 3 [of the license] [or any later version]"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of {1-12} "
            "to deal in {1-4} without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("all-rights-reserved", "copyright [c] {1-8} all rights reserved"),
)

#: A-Z become a-z; of the other ASCII characters only digits and letters belong to words.
WORD_BYTES = bytes(c + 32 if ord("A") <= c <= ord("Z") else c if c > 127 or chr(c).isalnum() else ord(" ")
                   for c in range(256))


@dataclass
class State:
    """One place in an automaton: word edges, free edges, and an edge that any word takes."""

    words: dict[bytes, int]
    free: list[int]
    any_word: int | None = None


class TokenAutomaton:
    """A compiled template."""

    def __init__(self, template: str):
        self.states = [State({}, [])]
        skips: list[int] = []
        for token in re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", template):
            here = len(self.states) - 1
            if token == "[":
                skips.append(here)
            elif token == "]":
                self.states[skips.pop()].free.append(here)
            elif token[0] == "{":
                low, high = map(int, token[1:-1].split("-"))
                self.states += [State({}, []) for _ in range(high)]
                for at in range(here, here + high):
                    self.states[at].any_word = at + 1
                    if at >= here + low:
                        self.states[at].free.append(here + high)
            else:
                self.states[here].words[token.encode()] = here + 1
                self.states.append(State({}, []))
        self.first_words = {w for s in self.reach({0}) for w in self.states[s].words}

    def reach(self, states: set[int]) -> set[int]:
        """The states and what their free edges lead to."""
        todo = list(states)
        while todo:
            for to in self.states[todo.pop()].free:
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def match(self, words: list[bytes], at: int) -> int:
        """End of the longest accepted run of words from ``at``, or -1."""
        now, end = self.reach({0}), -1
        while now:
            if len(self.states) - 1 in now:
                end = at
            if at == len(words):
                break
            after = {to for s in now if (to := self.states[s].words.get(words[at])) is not None}
            after |= {to for s in now if (to := self.states[s].any_word) is not None}
            now, at = self.reach(after), at + 1
        return end


class LicenseScanner:
    """All automata, entered only at words that can begin one."""

    def __init__(self, phrases: Iterable[tuple[str, str]] = PHRASES, templates: Iterable[tuple[str, str]] = TEMPLATES):
        self.entries: dict[bytes, list[tuple[str, bool, TokenAutomaton]]] = {}
        for base, rules in ((True, phrases), (False, templates)):
            for label, text in rules:
                automaton = TokenAutomaton(text)
                for word in automaton.first_words:
                    self.entries.setdefault(word, []).append((label, base, automaton))

    def scan(self, text: str) -> dict:
        """Places, labels, score and spans of one text."""
        words = text.encode().translate(WORD_BYTES).split()
        found = [(at, end, label, base) for at, word in enumerate(words) if word in self.entries
                 for label, base, automaton in self.entries[word] if (end := automaton.match(words, at)) >= 0]
        places = [at for at, _, _, base in found if base]
        covered = np.zeros(len(words), bool)
        for at, end, _, _ in found:
            covered[at:end] = True
        return {
            "n_words": len(words), "n_base": len(places),
            "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted({label for _, _, label, base in found if base})),
            "labels": ",".join(sorted({label for _, _, label, _ in found})),
            "score": min(1.0, float(covered.sum()) / 10),
            "spans": [{"label": label, "start": at, "end": end} for at, end, label, _ in found],
        }


FIELDS = pa.struct({
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    "spans": pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64()})),
})


def scan_licenses(docs: DataFrame, phrases: Iterable[tuple[str, str]] = PHRASES,
                  templates: Iterable[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License findings of every row of ``docs`` (doc_id, text).

    ``n_base``, ``first_word`` and ``last_word`` tell of the places of short
    phrases; ``labels`` adds those of whole notices; ``spans`` holds every match
    as word positions.  ``score`` grows with the words that matches cover and is 1 from
    ten words on, the length of a full notice.
    """
    phrases, templates = list(phrases), list(templates)
    scanner = LicenseScanner(phrases, templates)

    @F.arrow_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                 "labels string, score double, spans array<struct<label: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(t or "") for t in texts.to_pylist()], FIELDS)

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
