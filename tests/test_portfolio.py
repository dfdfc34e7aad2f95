import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators import portfolio as pf
from tessera.plans import portfolio_jobs as jobs
from tests.oracle import assert_same

D = Decimal


def _trades(spark, rows):
    return spark.createDataFrame(
        rows, "transaction_id bigint, user_id bigint, stock_id bigint, price decimal(15,4), "
              "quantity bigint, transaction_type string, transaction_time timestamp_ntz")


def test_partial_close_gives_position_and_pnl(spark):
    t0 = dt.datetime(2024, 1, 2, 10, 0)
    trades = _trades(spark, [
        (1, 1, 7, D("100"), 10, "BUY", t0), (2, 1, 7, D("120"), 10, " buy ", t0),
        (3, 1, 7, D("130"), 5, "Sell", t0),
        (4, 1, 7, D("999"), 5, "HOLD", t0), (5, 1, 7, None, 5, "BUY", t0),
        (6, 1, 7, D("1"), 0, "BUY", t0), (7, 2, 7, D("1"), 1, "BUY", t0),  # user 2 unknown
    ])
    users = spark.createDataFrame([(1,)], "user_id bigint")
    stock = spark.createDataFrame([(7, "ABC")], "stock_id bigint, ticker string")
    bars = spark.createDataFrame([(7, dt.datetime(2024, 1, 3), D("125"))],
                                 "stock_id bigint, data_time timestamp_ntz, current_price decimal(15,4)")
    page = pf.positions_page(trades, users, stock, bars).collect()
    assert len(page) == 1
    r = page[0]
    assert (r.shares, r.avg_price, r.current_price, r.unrealized, r.gain) == (15, D("110.0000"), D("125.0000"), D("225.00"), True)
    real = pf.realized_pnl(pf.trade_totals(pf.valid_trades(trades, users, stock))).collect()
    assert real[0].realized == D("100.00") and real[0].bought == 20 and real[0].sold == 5


def test_half_up_average_and_short_position(spark):
    t0 = dt.datetime(2024, 1, 2)
    trades = _trades(spark, [
        (1, 1, 1, D("1.0001"), 1, "SELL", t0), (2, 1, 1, D("1.0000"), 1, "SELL", t0),
        (3, 1, 2, D("0.0001"), 2, "BUY", t0), (4, 1, 2, D("0.0002"), 2, "BUY", t0),
    ])
    users = spark.createDataFrame([(1,)], "user_id bigint")
    stock = spark.createDataFrame([(1, "A"), (2, "B")], "stock_id bigint, ticker string")
    got = {r.stock_id: r for r in pf.positions(pf.trade_totals(pf.valid_trades(trades, users, stock))).collect()}
    assert got[1].shares == -2 and got[1].avg_price == D("1.0001")  # 1.00005 rounds up
    assert got[2].shares == 4 and got[2].avg_price == D("0.0002")   # 0.00015 rounds up


def test_position_without_bar_keeps_row(spark):
    t0 = dt.datetime(2024, 1, 2)
    trades = _trades(spark, [(1, 3, 9, D("800"), 3, "SELL", t0)])
    users = spark.createDataFrame([(3,)], "user_id bigint")
    stock = spark.createDataFrame([(9, "TSLA")], "stock_id bigint, ticker string")
    bars = spark.createDataFrame([], "stock_id bigint, data_time timestamp_ntz, current_price decimal(15,4)")
    r = pf.positions_page(trades, users, stock, bars).collect()[0]
    assert r.shares == -3 and r.current_price is None and r.unrealized is None and r.gain is None


def test_latest_bar_tie_break(spark):
    t = dt.datetime(2024, 5, 1, 10, 0)
    cols = "stock_id bigint, current_price decimal(15,4), open_price decimal(15,4), close_price decimal(15,4), " \
           "low_price decimal(15,4), high_price decimal(15,4), volume bigint, data_time timestamp_ntz"
    bars = spark.createDataFrame([
        (1, D("5"), D("1"), D("5"), None, None, 10, t),
        (1, D("5"), D("1"), D("5"), D("4"), D("6"), 10, t),
        (1, D("9"), D("1"), D("9"), D("1"), D("9"), 1, t - dt.timedelta(minutes=1)),
    ], cols)
    r = pf.latest_bar(bars).collect()[0]
    assert r.low_price == D("4") and r.high_price == D("6")


@pytest.mark.parametrize("job,sql", [
    (jobs.positions_report, jobs.POSITIONS_SQL),
    (jobs.realized_pnl_report, jobs.REALIZED_PNL_SQL),
    (jobs.latest_bar_report, jobs.LATEST_BAR_SQL),
    (jobs.positions_page_report, jobs.POSITIONS_PAGE_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_pnl_identity(spark, sf001):
    """realized + unrealized = net trade cash + shares x price, up to rounding."""
    from pyspark.sql import functions as F
    from tessera.sources.tables import read_table
    valid = pf.valid_trades(read_table(spark, sf001, "trades"), read_table(spark, sf001, "users"),
                            read_table(spark, sf001, "stock"))
    totals = pf.trade_totals(valid)
    cash = pf.trade_cash(valid).groupBy("user_id", "stock_id").agg(F.sum("cash").alias("cash"))
    price = F.lit(D("50")).cast("decimal(15,4)")
    held = pf.positions(totals).withColumn("p", price)
    joined = (totals.join(pf.realized_pnl(totals), ["user_id", "stock_id", "bought", "sold"])
              .join(held, ["user_id", "stock_id"], "left").join(cash, ["user_id", "stock_id"]))
    rows = joined.select(
        (F.col("realized") + F.coalesce((F.col("p") - F.col("avg_price")) * F.col("shares"), F.lit(0))).alias("lhs"),
        (F.col("cash") + F.coalesce(F.col("shares") * F.col("p"), F.lit(0))).alias("rhs"),
        (F.abs(F.col("bought") - F.col("sold")) + F.least("bought", "sold")).alias("q")).collect()
    for r in rows:
        assert abs(float(r.lhs) - float(r.rhs)) <= 0.00005 * float(r.q) + 0.01


def test_account_summary_and_balance_history(spark):
    d = dt.datetime
    trades = _trades(spark, [
        (1, 1, 7, D("10"), 10, "BUY", d(2024, 1, 5)),    # -100 in January
        (2, 1, 7, D("12"), 5, "SELL", d(2024, 3, 9)),    # +60 in March; February is quiet
        (3, 2, 7, D("11"), 2, "SELL", d(2024, 2, 1)),    # user 2 sells short, owns no portfolio
    ])
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    stock = spark.createDataFrame([(7, "ABC")], "stock_id bigint, ticker string")
    # User 1 owns two portfolios, one with an omitted (null) balance.
    portfolio = spark.createDataFrame([(1, 1, D("1000.00")), (2, 1, None)],
                                      "portfolio_id bigint, user_id bigint, balance decimal(15,2)")
    bars = spark.createDataFrame([(7, d(2024, 3, 10), D("11"))],
                                 "stock_id bigint, data_time timestamp_ntz, current_price decimal(15,4)")
    valid = pf.valid_trades(trades, users, stock)
    summary = {r.user_id: r for r in pf.account_summary(portfolio, valid, bars).collect()}
    assert summary[1].opening == D("1000.00") and summary[1].balance == D("960.00")
    assert summary[1].realized == D("10.00") and summary[1].unrealized == D("5.00")
    assert summary[2].opening == D("0.00") and summary[2].balance == D("22.00")
    assert summary[2].unrealized == D("0.00")
    hist = sorted((r.user_id, r.month.month, r.balance) for r in pf.balance_over_time(portfolio, valid).collect())
    assert hist == [(1, 1, D("900.00")), (1, 2, D("900.00")), (1, 3, D("960.00")), (2, 2, D("22.00"))]
