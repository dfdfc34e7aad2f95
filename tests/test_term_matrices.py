import csv
import glob

from pyspark.sql import functions as F

from tessera.operators.text_features import dense_line, dense_vector
from tessera.plans import spam_jobs


def test_matrices_hold_the_counts_and_labels(spark, tiny, tmp_path):
    c = spam_jobs.Corpus(spark, tiny, complete_only=True)
    paths = spam_jobs.write_term_matrices(c, str(tmp_path))
    terms, labels, counts = {}, {}, {}
    for r in c.vocab.orderBy("corpus", "term_id").collect():
        terms.setdefault(r.corpus, []).append(r.term)
    for r in c.meta.collect():
        labels[r.corpus, r.email_id] = r.split, r.label
    for r in c.counts.collect():
        counts.setdefault((r.corpus, r.email_id), {})[r.term_id] = r.n
    assert len(paths) == 4 * len(terms) > 0
    for path in paths:
        corpus, kind, split = path.rsplit("/", 1)[1].rsplit("_", 2)
        rows = []
        for part in glob.glob(path + "/part-*"):
            with open(part, newline="") as lines:
                header, *body = csv.reader(lines)
            assert header[:-1] == terms[corpus] and header[-1] in ("label", "_label")
            rows += [tuple(map(int, row)) for row in body]
        expected = []
        for (name, email), (part, label) in labels.items():
            if (name, part) == (corpus, split):
                found = counts.get((name, email), {})
                values = [found.get(i + 1, 0) for i in range(len(terms[corpus]))]
                expected.append((*(values if kind == "bow" else [min(v, 1) for v in values]), label))
        assert sorted(rows) == sorted(expected)


def test_dense_rows_fill_the_places_between_entries(spark):
    rows = [(0, None), (1, []), (2, [(1, 5), (2, 1), (6, 12)]), (3, [(4, 2)])]
    df = spark.createDataFrame(rows, "id int, entries array<struct<term_id: int, n: int>>")
    for presence in (False, True):
        expected = {i: [(1 if presence else dict(found or []).get(t)) if t in dict(found or []) else 0 for t in range(1, 7)]
                    for i, found in rows}
        got = df.select("id", dense_vector(F.col("entries"), F.lit(6), presence).alias("values"),
                        dense_line(F.col("entries"), F.lit(6), presence).alias("line")).collect()
        assert {r.id: r["values"] for r in got} == expected
        assert {r.id: r.line for r in got} == {i: "".join(f"{v}," for v in values) for i, values in expected.items()}
