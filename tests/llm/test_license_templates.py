import re

from tessera.llm.license_templates import PHRASES, LicenseScanner, TokenAutomaton, scan_licenses


def test_optional_and_replaceable_regions():
    automaton = TokenAutomaton("copyright [c] {1-3} all rights reserved")
    accepts = lambda text: automaton.match(text.encode().split(), 0) == len(text.split())
    assert accepts("copyright c acme all rights reserved")
    assert accepts("copyright 2020 acme inc all rights reserved")
    assert not accepts("copyright all rights reserved")
    assert not accepts("copyright a b c d e all rights reserved")
    assert not accepts("copyright acme all right reserved")


def test_places_match_a_plain_search(spark):
    texts = [None, "", "MIT License", "mit license, MIT-LICENSE; apache license", "the GNU General Public License",
             "cc by cc by\ncc-by", "émit license mit licenseé", "Licensed under CC BY-NC 4.0.", "x " * 30000 + "cc by",
             "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for label, phrase in PHRASES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row, starts = got[i], [at for at, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert got[7].labels == "cc-by,cc-by-nc-4.0"
    assert got[11].labels == "gpl,gpl-3.0"


def test_spans_hold_the_words_of_a_notice():
    found = LicenseScanner().scan("We say: released under the MIT License. Bye")
    assert {"label": "mit", "start": 2, "end": 7} in found["spans"]
