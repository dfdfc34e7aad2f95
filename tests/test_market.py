import datetime as dt
import html.parser
import os

import pytest
from tessera.plans import market_jobs as mj
from tests.oracle import assert_same

ORACLES = [
    (mj.ticker_clean_report, mj.TICKER_CLEAN_SQL),
    (mj.ticker_id_map_report, mj.TICKER_ID_MAP_SQL),
    (mj.ticker_resolve_report, mj.TICKER_RESOLVE_SQL),
    (mj.company_csv_scan_report, mj.COMPANY_CSV_SCAN_SQL),
    (mj.column_constraints_report, mj.COLUMN_CONSTRAINTS_SQL),
    (mj.primary_key_append_report, mj.PRIMARY_KEY_APPEND_SQL),
    (mj.surrogate_key_append_report, mj.SURROGATE_KEY_APPEND_SQL),
    (mj.bar_normalize_report, mj.BAR_NORMALIZE_SQL),
    (mj.quote_refresh_report, mj.QUOTE_REFRESH_SQL),
    (mj.quote_ingest_report, mj.QUOTE_INGEST_REPORT_SQL),
    (mj.order_placement_report, mj.ORDER_PLACEMENT_SQL),
    (mj.stock_delete_report, mj.STOCK_DELETE_SQL),
    (mj.stock_table_populate_report, mj.STOCK_TABLE_POPULATE_SQL),
    (mj.company_profile_report, mj.COMPANY_PROFILE_SQL),
    (mj.chart_close_series_report, mj.CHART_CLOSE_SERIES_SQL),
    (mj.daily_close_history_report, mj.DAILY_CLOSE_HISTORY_SQL),
    (mj.foreign_key_report, mj.FOREIGN_KEY_REPORT_SQL),
    (mj.cascade_delete_report, mj.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


class _FirstTable(html.parser.HTMLParser):
    """Plain-Python reading of the first table: rows of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.depth, self.done, self.cell = [], 0, False, None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self.cell = []
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.done = True
            self.depth = 0
        elif tag in ("td", "th"):
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)


def _symbols(body):
    p = _FirstTable()
    p.feed(body)
    rows = [["".join(c).strip() for c in r] for r in p.rows]
    for i, r in enumerate(rows):
        if "Symbol" in r:
            j = r.index("Symbol")
            vals = [x[j] for x in rows[i + 1:] if len(x) > j and x[j]]
            return vals
    return []


def test_quote_refresh_twice_appends_nothing(spark, sf001, tmp_path):
    bars_path = str(tmp_path / "bars")
    spark.read.parquet(os.path.join(sf001, "stock_bars.parquet")).write.parquet(bars_path)
    first = mj.quote_refresh_to(spark, sf001, bars_path).count()
    assert first > 0
    assert mj.quote_refresh_to(spark, sf001, bars_path).count() == 0
    original = spark.read.parquet(os.path.join(sf001, "stock_bars.parquet")).select("stock_id", "data_time")
    total = spark.read.parquet(bars_path).select("stock_id", "data_time")
    assert total.count() == original.count() + first
    appended = total.exceptAll(original)
    assert appended.count() == appended.distinct().count() == first


def test_quote_stream_job_matches_refresh_sql(spark, sf001):
    assert_same(mj.quote_stream_report(spark, sf001), sf001, mj.QUOTE_REFRESH_SQL)


def test_accepted_orders_become_trades_with_next_ids(spark, sf001):
    placed = mj.order_placement_report(spark, sf001)
    trades = spark.read.parquet(os.path.join(sf001, "trades.parquet"))
    top = trades.agg({"transaction_id": "max"}).first()[0]
    new = mj.accepted_orders_as_trades(placed, trades)
    assert new.columns == trades.columns
    rows = new.collect()
    acc = sorted((r.transaction_time, r.order_id) for r in placed.where("status = 'accepted'").collect())
    assert sorted(r.transaction_id for r in rows) == list(range(top + 1, top + 1 + len(acc)))
    by_id = sorted(rows, key=lambda r: r.transaction_id)
    assert [(r.transaction_time,) for r in by_id] == [(t,) for t, _ in acc]


def test_stock_delete_writes_remaining_table(spark, sf001, tmp_path):
    out = str(tmp_path / "stock")
    report = {r.stock_id: r for r in mj.stock_delete_to(spark, sf001, out).collect()}
    stock = spark.read.parquet(os.path.join(sf001, "stock.parquet"))
    left = {r.stock_id for r in spark.read.parquet(out).collect()}
    deleted = {k for k, r in report.items() if r.deleted}
    assert left == {r.stock_id for r in stock.collect()} - deleted
    with pytest.raises(Exception):
        mj.stock_delete_to(spark, sf001, out)  # an existing table is never replaced


def test_cascade_delete_leaves_no_orphans(spark, sf001):
    from tessera.operators import integrity
    users, portfolio, trades = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet"))
                                for n in ("users", "portfolio", "trades"))
    gone = users.limit(20).select("user_id")
    u, p, t = integrity.cascade_delete(users, portfolio, trades, gone)
    for table in (u, p, t):
        assert table.join(gone, "user_id", "left_semi").count() == 0
    assert u.count() == users.count() - 20
