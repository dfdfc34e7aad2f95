import datetime as dt
import os

import pytest

from tests.oracle import assert_same
from tessera.plans import dataprep_jobs as dj
from tessera.plans import market_jobs as mj
from tessera.session import scratch_path
from tessera.sources.companies import read_company_csv
from tessera.sources.stored import StoredTable
from tessera.sources.tables import read_table


@pytest.fixture
def letters(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, x string").write.parquet(str(tmp_path / "landed"))
    return StoredTable.create(spark, str(tmp_path / "letters"), str(tmp_path / "landed"))


def rows(table):
    return sorted((r.id, r.x) for r in table.read().collect())


def test_append_replace_and_refused_rows(spark, letters):
    new = spark.createDataFrame([(3, "c")], "id bigint, x string")
    assert [tuple(r) for r in letters.append(new, new.withColumn("reason", new.x)).collect()] == [(3, "c")]
    assert rows(letters) == [(1, "a"), (2, "b"), (3, "c")]
    assert [tuple(r) for r in letters.refused().collect()] == [(3, "c", "c")]
    letters.replace(letters.read().where("id <> 2"))
    assert rows(letters) == rows(StoredTable(spark, letters.path)) == [(1, "a"), (3, "c")]
    letters.replace(letters.read().limit(0))
    assert rows(letters) == []


def test_write_that_breaks_off_changes_nothing(spark, letters, monkeypatch):
    before = rows(letters)
    failing = letters.read().selectExpr("id", "raise_error('stop') as x")
    with pytest.raises(Exception):
        letters.append(failing)
    assert rows(letters) == before
    # The same for a manifest of which only a part was written.
    with open(os.path.join(letters.path, "manifest-00000001.json"), "w") as half:
        half.write('{"rows": ["')
    assert rows(letters) == before
    letters.append(letters.read().where("id = 1"))
    assert rows(letters) == [(1, "a"), *before]


def test_second_of_two_writes_from_one_state_fails(spark, letters, monkeypatch):
    number, manifest = letters._latest()
    letters.append(letters.read())
    monkeypatch.setattr(letters, "_latest", lambda: (number, manifest))
    with pytest.raises(Exception):
        letters.append(spark.createDataFrame([(9, "z")], "id bigint, x string"))
    monkeypatch.undo()
    assert len(rows(letters)) == 4


def test_orders_are_appended_and_rejects_kept(spark, sf001):
    trades = mj.stored_table(spark, sf001, "trades")
    before = {r.transaction_id: r for r in trades.read().collect()}
    placed = mj.order_placement_report(spark, sf001, trades).collect()
    after = {r.transaction_id: r for r in trades.read().collect()}
    assert all(after[i] == row for i, row in before.items())
    accepted = sorted((r.transaction_time, r.order_id, r.user_id, r.stock_id, r.price, r.quantity, r.transaction_type)
                      for r in placed if r.status == "accepted")
    new = [after[i] for i in range(max(before) + 1, max(before) + 1 + len(accepted))]
    assert len(after) == len(before) + len(accepted)
    assert [(r.transaction_time, r.user_id, r.stock_id, r.price, r.quantity, r.transaction_type) for r in new] == \
        [(t, *rest) for t, _, *rest in accepted]
    assert sorted(r.order_id for r in trades.refused().collect()) == sorted(r.order_id for r in placed if r.status != "accepted")
    assert sorted(mj.order_trades_append_report(spark, sf001).collect()) == sorted(new)


def test_quote_refresh_appends_once(spark, sf001):
    bars = mj.stored_table(spark, sf001, "stock_bars")
    stored = bars.read().count()
    first = mj.quote_refresh_report(spark, sf001, bars)
    assert first.count() > 0 and bars.read().count() == stored + first.count()
    assert mj.quote_refresh_report(spark, sf001, bars).count() == 0


def test_bar_keys_and_refused_bars(spark, sf001):
    earlier, batch = mj._pk_split(spark, sf001)
    seen = {(r.stock_id, r.data_time) for r in earlier.collect()}
    new = [(r.stock_id, r.data_time) for r in batch.collect()]
    got = [tuple(r) for r in mj.primary_key_append_report(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == set(new) - seen


def test_stock_table_after_delete_and_populate(spark, sf001):
    stock = mj.stored_table(spark, sf001, "stock")
    before = {r.stock_id for r in stock.read().collect()}
    report = mj.stock_delete_report(spark, sf001, stock).collect()
    left = {r.stock_id for r in stock.read().collect()}
    assert left == before - {r.stock_id for r in report if r.deleted}
    added = mj.stock_table_populate_report(spark, sf001, stock)
    assert stock.read().count() == len(left) + added.count()
    assert added.count() + stock.refused().count() == read_table(spark, sf001, "company_list").count()


def test_quarantine_and_company_csv(spark, sf001):
    for job, name, key in ((dj.feature_csv_scan_report, "feature_lines", "line_id"), (dj.image_table_scan_report, "images", "image_id")):
        path = scratch_path(spark, "quarantine")
        valid = {r[0] for r in job(spark, sf001, path).select(key).collect()}
        bad = spark.read.parquet(path).collect()
        assert all(r.reason for r in bad)
        assert valid | {r[key] for r in bad} == {r[0] for r in read_table(spark, sf001, name).select(key).collect()}
        assert len(valid) + len(bad) == read_table(spark, sf001, name).count()
    path = scratch_path(spark, "csv")
    built = mj.company_list_build_report(spark, sf001, path)
    assert sorted(r.ticker for r in read_company_csv(spark, path).collect()) == sorted(r.ticker.strip() for r in built.collect())


def test_close_reconcile(spark, sf001):
    assert_same(mj.close_reconcile_report(spark, sf001), sf001, mj.CLOSE_RECONCILE_SQL)


def test_stock_merge_loses_nothing_and_ends(spark, sf001):
    assert_same(mj.stock_merge_report(spark, sf001), sf001, mj.STOCK_MERGE_SQL)
    tables = {name: mj.stored_table(spark, sf001, name) for name in ("stock", "trades", "stock_bars")}
    before = tables["trades"].read().drop("stock_id")
    report = mj.stock_merge_report(spark, sf001, tables).collect()
    after = tables["trades"].read().drop("stock_id")
    assert report and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    merged = spark.createDataFrame([(r.stock_id,) for r in report], "stock_id bigint")
    assert all(t.read().join(merged, "stock_id", "left_semi").isEmpty() for t in tables.values())
    assert mj.stock_merge_report(spark, sf001, tables).isEmpty()
