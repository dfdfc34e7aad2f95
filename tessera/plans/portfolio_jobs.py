"""Portfolio jobs over a data folder holding trades, users, stock, portfolio and stock_bars.

Each job takes ``(spark, root)`` and returns a DataFrame; the ``*_SQL``
constants state the same results in plain SQL over tables registered under
their names, used by the test-suite as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import portfolio as pf
from tessera.sources.tables import read_table


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return pf.valid_trades(read_table(spark, root, "trades"), read_table(spark, root, "users"),
                           read_table(spark, root, "stock"))


def positions_report(spark: SparkSession, root: str) -> DataFrame:
    """Net shares and average price per user and stock (short positions included)."""
    return pf.positions(pf.trade_totals(_valid(spark, root)))


def realized_pnl_report(spark: SparkSession, root: str) -> DataFrame:
    """Realized profit on the closed quantity per user and stock."""
    return pf.realized_pnl(pf.trade_totals(_valid(spark, root)))


def latest_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Most recent stored bar per stock id."""
    return pf.latest_bar(read_table(spark, root, "stock_bars"))


def positions_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Holdings with ticker, latest price and unrealized PnL (the positions page)."""
    return pf.positions_page(read_table(spark, root, "trades"), read_table(spark, root, "users"),
                             read_table(spark, root, "stock"), read_table(spark, root, "stock_bars"))


def account_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Opening cash, cash balance, realized and unrealized PnL per user."""
    summary = pf.account_summary(read_table(spark, root, "portfolio"), _valid(spark, root),
                                 read_table(spark, root, "stock_bars"))
    return summary.join(read_table(spark, root, "users").select("user_id"), "user_id", "left_semi")


def balance_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Month-end cash balance per user from first to last trading month."""
    return pf.balance_over_time(read_table(spark, root, "portfolio"), _valid(spark, root))


# Shared SQL fragments: valid trades and per-(user, stock) totals with exact
# half-up averages in ten-thousandths.
_TRIM = r"regexp_replace({x}, '^[\s\pZ\x{{85}}\x{{0B}}]+|[\s\pZ\x{{85}}\x{{0B}}]+$', '', 'g')"

_TOTALS_CTE = """
v AS (
  SELECT t.user_id, t.stock_id, upper(""" + _TRIM.format(x="t.transaction_type") + """) AS side,
         t.price, t.quantity
  FROM trades t
  WHERE upper(""" + _TRIM.format(x="t.transaction_type") + """) IN ('BUY', 'SELL')
    AND t.quantity > 0 AND t.price IS NOT NULL
    AND t.user_id IN (SELECT user_id FROM users)
    AND t.stock_id IN (SELECT stock_id FROM stock)
),
a AS (
  SELECT user_id, stock_id,
         CAST(sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) AS BIGINT) AS b,
         CAST(sum(CASE WHEN side = 'SELL' THEN quantity ELSE 0 END) AS BIGINT) AS s,
         sum(CASE WHEN side = 'BUY' THEN CAST(price * 10000 AS HUGEINT) * quantity END) AS bu,
         sum(CASE WHEN side = 'SELL' THEN CAST(price * 10000 AS HUGEINT) * quantity END) AS su
  FROM v GROUP BY user_id, stock_id
),
tot AS (
  SELECT user_id, stock_id, b, s,
         CASE WHEN b > 0 THEN CAST(sign(bu) * ((2 * abs(bu) + b) // (2 * b)) AS DECIMAL(38,0)) / 10000 END AS avg_buy,
         CASE WHEN s > 0 THEN CAST(sign(su) * ((2 * abs(su) + s) // (2 * s)) AS DECIMAL(38,0)) / 10000 END AS avg_sell
  FROM a
)"""

POSITIONS_SQL = "WITH " + _TOTALS_CTE + """
SELECT user_id, stock_id, CAST(b - s AS BIGINT) AS shares,
       CAST(CASE WHEN b - s > 0 THEN avg_buy ELSE avg_sell END AS DECIMAL(15,4)) AS avg_price
FROM tot WHERE b - s <> 0
"""

REALIZED_PNL_SQL = "WITH " + _TOTALS_CTE + """
SELECT user_id, stock_id, b AS bought, s AS sold,
       CAST(CASE WHEN b = 0 OR s = 0 THEN 0
                 ELSE round(CAST(least(b, s) AS DECIMAL(20,0)) * (CAST(avg_sell AS DECIMAL(15,4)) - CAST(avg_buy AS DECIMAL(15,4))), 2)
            END AS DECIMAL(25,2)) AS realized
FROM tot
"""

LATEST_BAR_SQL = """
SELECT stock_id, data_time, current_price, open_price, close_price, low_price, high_price, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY data_time DESC,
      current_price DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST,
      high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM stock_bars)
WHERE rn = 1
"""

POSITIONS_PAGE_SQL = "WITH " + _TOTALS_CTE + """,
p AS (
  SELECT user_id, stock_id, CAST(b - s AS BIGINT) AS shares,
         CAST(CASE WHEN b - s > 0 THEN avg_buy ELSE avg_sell END AS DECIMAL(15,4)) AS avg_price
  FROM tot WHERE b - s <> 0
),
lp AS (
  SELECT stock_id, current_price FROM (
    SELECT stock_id, current_price,
           row_number() OVER (PARTITION BY stock_id ORDER BY data_time DESC, current_price DESC NULLS LAST) AS rn
    FROM stock_bars) WHERE rn = 1
)
SELECT p.user_id, p.stock_id, st.ticker, p.shares, p.avg_price,
       CAST(lp.current_price AS DECIMAL(15,4)) AS current_price,
       CAST(round((lp.current_price - p.avg_price) * CAST(p.shares AS DECIMAL(20,0)), 2) AS DECIMAL(25,2)) AS unrealized,
       round((lp.current_price - p.avg_price) * CAST(p.shares AS DECIMAL(20,0)), 2) >= 0 AS gain
FROM p JOIN stock st ON st.stock_id = p.stock_id
LEFT JOIN lp ON lp.stock_id = p.stock_id
"""
