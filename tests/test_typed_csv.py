from decimal import Decimal

import pytest

from tessera.sources.tables import read_table
from tessera.sources.typed_csv import TABLE_FIELDS, typed_csv_load, typed_csv_write


@pytest.mark.parametrize("name", TABLE_FIELDS)
def test_tables_come_back_as_written(spark, tiny, tmp_path, name):
    table = read_table(spark, tiny, name)
    typed_csv_write(table, str(tmp_path / name))
    rows, refused = typed_csv_load(spark, str(tmp_path / name), TABLE_FIELDS[name])
    assert rows.dtypes == table.dtypes
    assert refused.count() == 0 and rows.count() == table.count() > 0
    assert rows.exceptAll(table).count() == 0


def test_unusual_text_comes_back(spark, tmp_path):
    rows = [(1, 'a "quoted", name', ""), (2, "", None), (3, " spaces ", "back\\slash"), (None, "é", '"')]
    typed_csv_write(spark.createDataFrame(rows, TABLE_FIELDS["users"]), str(tmp_path / "users"))
    found, refused = typed_csv_load(spark, str(tmp_path / "users"), TABLE_FIELDS["users"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
    assert refused.count() == 0


def test_lines_that_do_not_fit_are_refused(spark, tmp_path):
    good = ['"1","7","10.50"', "2,8,", '"3","9","-0.01"']
    # Deliberately broken lines, made up for this test.
    bad = ['"4","7"', '"5","7","1.00","more"', '"six","7","1.00"', '"7","7","12345678901234567.00"', '"99999999999999999999","1","1"']
    path = tmp_path / "portfolio.csv"
    path.write_text("\n".join([good[0], bad[0], "", *good[1:], *bad[1:]]) + "\n")
    rows, refused = typed_csv_load(spark, str(path), TABLE_FIELDS["portfolio"])
    assert sorted(map(tuple, rows.collect())) == [(1, 7, Decimal("10.50")), (2, 8, None), (3, 9, Decimal("-0.01"))]
    assert sorted(r.line for r in refused.collect()) == sorted(bad)
    assert rows.count() == 3


def test_empty_file(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    rows, refused = typed_csv_load(spark, str(tmp_path / "empty.csv"), TABLE_FIELDS["stock"])
    assert rows.count() == refused.count() == 0
