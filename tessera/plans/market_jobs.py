"""Market-data jobs over a data folder: watch list, quotes, stored bars, orders and web responses.

Each job takes ``(spark, root)`` and returns a DataFrame.  Jobs that change a table
take a stored table as well; without one, they start from the landed rows in a new
table below the checkpoint folder.
The ``*_SQL`` constants state the same results in SQL over tables registered
under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integrity, market
from tessera.session import checkpoint_root, scratch_path
from tessera.sources import companies, web
from tessera.sources.stored import StoredTable, kept
from tessera.sources.tables import read_table, table_path

AS_OF = "2024-07-31"
PK_CUT = "2024-05-01 00:00:00"
PK_OVERLAP_DAYS = 30


def _t(spark, root, name):
    return read_table(spark, root, name)


def stored_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """A new stored table that starts with the landed rows of ``name``."""
    return StoredTable.create(spark, scratch_path(spark, name), table_path(root, name))


def ticker_clean_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean watch-list tickers per line (trimmed, upper-cased, blanks dropped)."""
    return market.ticker_clean(_t(spark, root, "company_list"))


def ticker_id_map_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean ticker to the highest stock id carrying it."""
    return market.ticker_id_map(_t(spark, root, "stock"))


def ticker_resolve_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetches of watched tickers with their stock id, unmapped ones flagged."""
    return market.ticker_resolve(_t(spark, root, "quotes"), _t(spark, root, "company_list"), _t(spark, root, "stock"))


def company_csv_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Company list fields stripped, nulls as empty strings."""
    return companies.company_csv_scan(_t(spark, root, "company_list"))


def column_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    """Column-constraint refusal reasons of every transaction row."""
    return integrity.transaction_constraints(_t(spark, root, "trades"))


def _pk_split(spark, root):
    bars = _t(spark, root, "stock_bars")
    cut = F.lit(PK_CUT).cast("timestamp_ntz")
    stored = bars.where(F.col("data_time") < cut)
    batch = bars.where(F.col("data_time") >= cut - F.expr(f"INTERVAL {PK_OVERLAP_DAYS} DAYS"))
    return stored, batch


def primary_key_append_report(spark: SparkSession, root: str) -> DataFrame:
    """Append a bar batch to the stored bars and return the keys that were new.

    Bars whose key is stored or repeated are kept as refused, with the reason.
    """
    earlier, batch = _pk_split(spark, root)
    table = stored_table(spark, root, "stock_bars")
    table.replace(earlier)
    accepted, refused = integrity.primary_key_append(table.read(), batch, ["stock_id", "data_time"])
    return table.append(accepted, refused).select("stock_id", "data_time")


def surrogate_key_append_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids the order requests would get when appended to trades."""
    out = integrity.surrogate_key_append(_t(spark, root, "trades"), _t(spark, root, "order_requests"),
                                         "transaction_id", ["requested_at", "order_id"])
    return out.select("order_id", "transaction_id")


def bar_normalize_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw quotes in stored-bar shape, with a validity flag."""
    return market.bar_normalize(_t(spark, root, "quotes"))


def quote_refresh_report(spark: SparkSession, root: str, bars: StoredTable | None = None) -> DataFrame:
    """Append the latest bar of each watched, mapped fetch to the stored bars, new keys only.

    Returns the appended bars; a second run on the same table appends nothing.
    """
    bars = bars or stored_table(spark, root, "stock_bars")
    return bars.append(market.quote_refresh(_t(spark, root, "quotes"), _t(spark, root, "company_list"),
                                            _t(spark, root, "stock"), bars.read()))


def quote_refresh_to(spark: SparkSession, root: str, bars_path: str) -> DataFrame:
    """Run a refresh against the bar table at ``bars_path`` and append its new bars there.

    The stored table is read first, so a second run finds every key and
    appends nothing.  Returns the appended rows.
    """
    stored = spark.read.parquet(bars_path)
    new = market.quote_refresh(_t(spark, root, "quotes"), _t(spark, root, "company_list"),
                               _t(spark, root, "stock"), stored)
    checkpoint_root(spark)
    # Cut the lineage to the table being appended to before writing into it.
    rows = new.select(*stored.columns).checkpoint(eager=True)
    rows.write.mode("append").parquet(bars_path)
    return rows


def quote_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every quote input of a refresh."""
    return market.ingest_report(_t(spark, root, "quotes"), _t(spark, root, "company_list"),
                                _t(spark, root, "stock"), _t(spark, root, "stock_bars"))


def order_placement_report(spark: SparkSession, root: str, trades: StoredTable | None = None) -> DataFrame:
    """Price each order at the last bar at or before it and append the accepted ones to the transactions.

    Returns every order with its status; the others stay with the table as refused.
    """
    trades = trades or stored_table(spark, root, "trades")
    placed = market.order_placement(_t(spark, root, "order_requests"), _t(spark, root, "stock"),
                                    _t(spark, root, "stock_bars"), _t(spark, root, "users"))
    placed = kept(spark, placed, "orders")
    trades.append(accepted_orders_as_trades(placed, trades.read()), placed.where("status <> 'accepted'"))
    return placed


def order_trades_append_report(spark: SparkSession, root: str) -> DataFrame:
    """The transactions that accepted orders become, under ids after the current maximum."""
    trades = stored_table(spark, root, "trades")
    before = trades.read().agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0]
    order_placement_report(spark, root, trades)
    return trades.read().where(F.col("transaction_id") > before)


def accepted_orders_as_trades(placed: DataFrame, trades: DataFrame) -> DataFrame:
    """Accepted orders as transaction rows with ids after the current maximum,
    numbered in (transaction_time, order_id) order."""
    acc = placed.where(F.col("status") == "accepted")
    out = integrity.surrogate_key_append(trades, acc, "transaction_id", ["transaction_time", "order_id"])
    return out.select(*trades.columns)


def stock_delete_report(spark: SparkSession, root: str, stored: StoredTable | None = None) -> DataFrame:
    """Delete stocks with a duplicated ticker that nothing refers to; per stock its references and the decision."""
    stored = stored or stored_table(spark, root, "stock")
    stock = stored.read()
    report, _ = integrity.restrict_delete(stock, _t(spark, root, "trades"), _t(spark, root, "stock_bars"),
                                          integrity.duplicated_ticker_ids(stock))
    report = kept(spark, report, "stock-report")
    stored.replace(stock.join(report.where("deleted"), "stock_id", "left_anti"))
    return report


def stock_delete_to(spark: SparkSession, root: str, stock_path: str, requested: DataFrame | None = None
                    ) -> DataFrame:
    """Delete the requested stocks that nothing refers to and write the remaining stock table to
    ``stock_path``, a new folder (an existing one is refused, never replaced)."""
    stock = _t(spark, root, "stock")
    req = requested if requested is not None else integrity.duplicated_ticker_ids(stock)
    report, remaining = integrity.restrict_delete(stock, _t(spark, root, "trades"), _t(spark, root, "stock_bars"), req)
    remaining.write.parquet(stock_path)
    return report


def stock_table_populate_report(spark: SparkSession, root: str, stored: StoredTable | None = None) -> DataFrame:
    """Append the company list to the stock table; lines with an overlong field are kept as refused."""
    stored = stored or stored_table(spark, root, "stock")
    return stored.append(*companies.stock_table_populate(_t(spark, root, "company_list"), stored.read()))


def company_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Name, sector and exchange per watched ticker from its latest usable profile."""
    return web.company_profile(_t(spark, root, "company_list"), _t(spark, root, "fetched_bodies"))


def listing_symbols_report(spark: SparkSession, root: str) -> DataFrame:
    """Symbols from the first table of every landed listing page."""
    return web.listing_symbols(_t(spark, root, "fetched_bodies"))


def company_list_build_report(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Build the company list from the latest listing page and profiles, and write it as CSV to a new folder."""
    built = kept(spark, web.company_list_build(_t(spark, root, "fetched_bodies")), "companies")
    web.write_company_csv(built, csv_path or scratch_path(spark, "company-csv"))
    return built.drop("position")


def chart_close_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Dated closes from landed chart responses (UTC dates)."""
    return web.chart_close_series(_t(spark, root, "fetched_bodies"), "UTC")


def daily_close_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of watched tickers over the month up to the as-of date."""
    return market.daily_close_history(_t(spark, root, "stock_bars"), _t(spark, root, "stock"),
                                      _t(spark, root, "company_list"), AS_OF)


def stock_merge_report(spark: SparkSession, root: str, tables: dict[str, StoredTable] | None = None) -> DataFrame:
    """Merge stocks that share a ticker and write stocks, transactions and bars again; one row per merged id."""
    names = ("stock", "trades", "stock_bars")
    tables = tables or {name: stored_table(spark, root, name) for name in names}
    report, *changed = integrity.merge_stocks(*[tables[name].read() for name in names])
    report = kept(spark, report, "merged-stocks")
    for name, rows in zip(names, changed):
        tables[name].replace(rows)
    return report


def close_reconcile_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of the chart responses next to those of the stored bars."""
    bodies = _t(spark, root, "fetched_bodies")
    return market.close_reconcile(web.chart_close_series(bodies, "UTC"), bodies, _t(spark, root, "stock"), _t(spark, root, "stock_bars"))


def hold_backtest_report(spark: SparkSession, root: str) -> DataFrame:
    """Total return and worst fall of each stock, bought at its first daily close and held."""
    return market.hold_backtest(_t(spark, root, "stock_bars"), _t(spark, root, "stock"))


# --- SQL statements of the same results -------------------------------------------------

_CLEAN = r"nullif(upper(regexp_replace({x}, '^[\s\pZ\x{{85}}\x{{0B}}]+|[\s\pZ\x{{85}}\x{{0B}}]+$', '', 'g')), '')"
_TRIM = r"regexp_replace({x}, '^[\s\pZ\x{{85}}\x{{0B}}]+|[\s\pZ\x{{85}}\x{{0B}}]+$', '', 'g')"

TICKER_CLEAN_SQL = f"""
SELECT line_no, {_CLEAN.format(x='ticker')} AS ticker FROM company_list
WHERE {_CLEAN.format(x='ticker')} IS NOT NULL
"""

TICKER_ID_MAP_SQL = f"""
SELECT {_CLEAN.format(x='ticker')} AS ticker, max(stock_id) AS stock_id FROM stock
WHERE {_CLEAN.format(x='ticker')} IS NOT NULL GROUP BY 1
"""

_WATCH_MAP = f"""
w AS (SELECT DISTINCT {_CLEAN.format(x='ticker')} AS ticker FROM company_list WHERE {_CLEAN.format(x='ticker')} IS NOT NULL),
m AS ({TICKER_ID_MAP_SQL})
"""

TICKER_RESOLVE_SQL = f"""
WITH {_WATCH_MAP},
f AS (SELECT fetch_id, min({_CLEAN.format(x='ticker')}) AS ticker FROM quotes GROUP BY fetch_id)
SELECT f.fetch_id, f.ticker, m.stock_id, m.stock_id IS NOT NULL AS mapped
FROM f JOIN w ON w.ticker = f.ticker LEFT JOIN m ON m.ticker = f.ticker
"""

COMPANY_CSV_SCAN_SQL = f"""
SELECT line_no, {_TRIM.format(x="coalesce(ticker, '')")} AS ticker,
       {_TRIM.format(x="coalesce(company_name, '')")} AS company_name,
       {_TRIM.format(x="coalesce(sector, '')")} AS sector,
       {_TRIM.format(x="coalesce(exchange, '')")} AS exchange
FROM company_list
"""

COLUMN_CONSTRAINTS_SQL = """
SELECT transaction_id, r AS reasons, len(r) = 0 AS accepted FROM (
  SELECT transaction_id, list_sort(list_filter([
    CASE WHEN transaction_id IS NULL THEN 'null:transaction_id' END,
    CASE WHEN user_id IS NULL THEN 'null:user_id' END,
    CASE WHEN stock_id IS NULL THEN 'null:stock_id' END,
    CASE WHEN price IS NULL THEN 'null:price' END,
    CASE WHEN quantity IS NULL THEN 'null:quantity' END,
    CASE WHEN transaction_type IS NULL THEN 'null:transaction_type' END,
    CASE WHEN transaction_time IS NULL THEN 'null:transaction_time' END,
    CASE WHEN length(transaction_type) > 4 THEN 'too_long:transaction_type' END,
    CASE WHEN quantity < -2147483648 OR quantity > 2147483647 THEN 'out_of_range:quantity' END
  ], lambda x: x IS NOT NULL)) AS r
  FROM trades)
"""

PRIMARY_KEY_APPEND_SQL = f"""
SELECT DISTINCT stock_id, data_time FROM stock_bars b
WHERE data_time >= TIMESTAMP '{PK_CUT}' - INTERVAL {PK_OVERLAP_DAYS} DAYS
  AND NOT EXISTS (SELECT 1 FROM stock_bars s WHERE s.data_time < TIMESTAMP '{PK_CUT}'
                  AND s.stock_id = b.stock_id AND s.data_time = b.data_time)
"""

SURROGATE_KEY_APPEND_SQL = """
SELECT order_id, (SELECT coalesce(max(transaction_id), 0) FROM trades)
       + row_number() OVER (ORDER BY requested_at, order_id) AS transaction_id
FROM order_requests
"""

# NaN test through text: this engine's isnan misses some NaN bit patterns.
_NOT_NAN = "CASE WHEN lower(CAST({x} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {x} END"
_ROUND4 = "CAST(round(CAST(" + _NOT_NAN + " AS DECIMAL(38,18)), 4) AS DECIMAL(15,4))"

BAR_NORMALIZE_SQL = f"""
SELECT fetch_id, ticker, data_time, open_price, high_price, low_price, close_price, close_price AS current_price,
       volume,
       open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
       AND volume IS NOT NULL AS valid
FROM (
  SELECT fetch_id, {_CLEAN.format(x='ticker')} AS ticker, date_trunc('second', bar_time) AS data_time,
    {_ROUND4.format(x='open')} AS open_price,
    {_ROUND4.format(x='high')} AS high_price,
    {_ROUND4.format(x='low')} AS low_price,
    {_ROUND4.format(x='close')} AS close_price,
    CAST(trunc({_NOT_NAN.format(x='volume')}) AS BIGINT) AS volume
  FROM quotes)
"""

_CANDIDATES = f"""
WITH {_WATCH_MAP},
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY bar_time DESC) AS rn FROM quotes) WHERE rn = 1
),
c AS (
  SELECT l.fetch_id, l.fetched_at, {_CLEAN.format(x='l.ticker')} AS ticker, l.bar_time AS data_time,
    {_ROUND4.format(x='l.open')} AS open_price,
    {_ROUND4.format(x='l.high')} AS high_price,
    {_ROUND4.format(x='l.low')} AS low_price,
    {_ROUND4.format(x='l.close')} AS close_price,
    CAST(trunc({_NOT_NAN.format(x='l.volume')}) AS BIGINT) AS volume
  FROM last l
),
s AS (
  SELECT c.*, m.stock_id,
    CASE WHEN w.ticker IS NULL THEN 'not_watched'
         WHEN m.stock_id IS NULL THEN 'no_mapping'
         WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
              OR volume IS NULL THEN 'error' END AS status
  FROM c LEFT JOIN w ON w.ticker = c.ticker LEFT JOIN m ON m.ticker = c.ticker
),
fresh AS (
  SELECT *, row_number() OVER (PARTITION BY stock_id, data_time ORDER BY fetched_at, fetch_id) AS k FROM s
  WHERE status IS NULL AND NOT EXISTS (
    SELECT 1 FROM stock_bars b WHERE b.stock_id = s.stock_id AND b.data_time = s.data_time)
)
"""

QUOTE_REFRESH_SQL = _CANDIDATES + """
SELECT stock_id, data_time, close_price AS current_price, open_price, close_price, low_price, high_price, volume
FROM fresh WHERE k = 1
"""

QUOTE_INGEST_REPORT_SQL = _CANDIDATES + f"""
SELECT status, count(*) AS inputs FROM (
  SELECT coalesce(s.status, CASE WHEN f.fetch_id IS NOT NULL THEN 'inserted' ELSE 'duplicate' END) AS status
  FROM s LEFT JOIN (SELECT fetch_id FROM fresh WHERE k = 1) f ON f.fetch_id = s.fetch_id
  UNION ALL
  SELECT 'no_data' FROM w WHERE ticker NOT IN (SELECT {_CLEAN.format(x='ticker')} FROM quotes
                                                WHERE {_CLEAN.format(x='ticker')} IS NOT NULL)
) GROUP BY status
"""

ORDER_PLACEMENT_SQL = f"""
WITH m AS ({TICKER_ID_MAP_SQL}),
o AS (
  SELECT o.*, upper({_TRIM.format(x='o.side')}) AS s, m.stock_id AS sid,
         o.user_id IN (SELECT user_id FROM users) AS known_user
  FROM order_requests o LEFT JOIN m ON m.ticker = {_CLEAN.format(x='o.ticker')}
),
p AS (
  SELECT o.order_id, max_by(b.current_price, (b.data_time, b.current_price)) AS price
  FROM o JOIN stock_bars b ON b.stock_id = o.sid AND b.data_time <= o.requested_at
  GROUP BY o.order_id
),
r AS (
  SELECT o.*, p.price,
    CASE WHEN s IS NULL OR s NOT IN ('BUY', 'SELL') THEN 'bad_side'
         WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
         WHEN NOT known_user THEN 'unknown_user'
         WHEN sid IS NULL THEN 'unknown_ticker'
         WHEN p.price IS NULL THEN 'no_price'
         ELSE 'accepted' END AS status
  FROM o LEFT JOIN p ON p.order_id = o.order_id
)
SELECT order_id, status, user_id, sid AS stock_id,
       CASE WHEN status = 'accepted' THEN s END AS transaction_type,
       CAST(CASE WHEN status = 'accepted' THEN price END AS DECIMAL(15,4)) AS price,
       quantity, requested_at AS transaction_time
FROM r
"""

STOCK_DELETE_SQL = f"""
WITH c AS (SELECT stock_id, {_CLEAN.format(x='ticker')} AS t FROM stock),
req AS (SELECT DISTINCT a.stock_id FROM c a JOIN c b ON a.t = b.t AND b.stock_id > a.stock_id)
SELECT r.stock_id,
       (SELECT count(*) FROM trades t WHERE t.stock_id = r.stock_id) AS trades,
       (SELECT count(*) FROM stock_bars b WHERE b.stock_id = r.stock_id) AS bars,
       (SELECT count(*) FROM trades t WHERE t.stock_id = r.stock_id) = 0
       AND (SELECT count(*) FROM stock_bars b WHERE b.stock_id = r.stock_id) = 0 AS deleted
FROM req r
"""

STOCK_TABLE_POPULATE_SQL = f"""
WITH c AS (
  SELECT line_no, {_TRIM.format(x="coalesce(ticker, '')")} AS ticker,
         {_TRIM.format(x="coalesce(company_name, '')")} AS company_name,
         {_TRIM.format(x="coalesce(sector, '')")} AS sector,
         {_TRIM.format(x="coalesce(exchange, '')")} AS exchange
  FROM company_list),
ok AS (SELECT * FROM c WHERE length(ticker) <= 10 AND length(company_name) <= 100
       AND length(sector) <= 50 AND length(exchange) <= 50)
SELECT (SELECT coalesce(max(stock_id), 0) FROM stock) + row_number() OVER (ORDER BY line_no) AS stock_id,
       company_name, ticker, sector, exchange
FROM ok
"""

DAILY_CLOSE_HISTORY_SQL = f"""
WITH {_WATCH_MAP},
wm AS (SELECT w.ticker, m.stock_id FROM w JOIN m ON m.ticker = w.ticker),
b AS (SELECT wm.ticker, CAST(s.data_time AS DATE) AS date, s.data_time, s.close_price
      FROM stock_bars s JOIN wm ON wm.stock_id = s.stock_id
      WHERE CAST(s.data_time AS DATE) > DATE '{AS_OF}' - INTERVAL 1 MONTH
        AND CAST(s.data_time AS DATE) <= DATE '{AS_OF}')
SELECT ticker, date, CAST(max_by(close_price, (data_time, close_price)) AS DECIMAL(15,4)) AS close
FROM b GROUP BY ticker, date
"""

COMPANY_PROFILE_SQL = f"""
WITH w AS (SELECT DISTINCT {_CLEAN.format(x='ticker')} AS ticker FROM company_list
           WHERE {_CLEAN.format(x='ticker')} IS NOT NULL),
p AS (
  SELECT split_part(url, '/v10/profile/', -1) AS key, fetched_at, response_id, CAST(body AS JSON) AS j
  FROM fetched_bodies
  WHERE status = 200 AND url LIKE '%/v10/profile/%' AND body IS NOT NULL AND json_valid(body)
),
ok AS (SELECT * FROM p WHERE json_type(j) = 'OBJECT' AND NOT json_exists(j, '$.error')),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, response_id DESC) AS rn
                        FROM ok) WHERE rn = 1)
SELECT w.ticker,
  coalesce(nullif(j->>'longName', ''), nullif(j->>'shortName', ''), '') AS company_name,
  coalesce(j->>'sector', '') AS sector,
  coalesce(nullif(j->>'exchange', ''), nullif(j->>'fullExchangeName', ''), '') AS exchange
FROM w JOIN best ON best.key = w.ticker
"""

CHART_CLOSE_SERIES_SQL = """
WITH c AS (
  SELECT response_id, regexp_extract(url, '/v8/chart/([^?]*)', 1) AS ticker, CAST(body AS JSON) AS j
  FROM fetched_bodies WHERE url LIKE '%/v8/chart/%' AND body IS NOT NULL
),
ok AS (
  SELECT response_id, ticker,
         CAST(j->'$.chart.result[0].timestamp' AS BIGINT[]) AS ts,
         CAST(j->'$.chart.result[0].indicators.quote[0].close' AS DOUBLE[]) AS cl
  FROM c
  WHERE ((j->'$.chart.error') IS NULL OR json_type(j->'$.chart.error') = 'NULL')
    AND json_type(j->'$.chart.result') = 'ARRAY' AND json_array_length(j->'$.chart.result') > 0
)
SELECT response_id, ticker, CAST(to_timestamp(ts[i]) AT TIME ZONE 'UTC' AS DATE) AS date, cl[i] AS close
FROM ok, range(1, len(ts) + 1) AS r(i)
"""


def quote_stream_report(spark: SparkSession, root: str) -> DataFrame:
    """Bars appended by the streaming refresh after it has consumed every landed quote file.

    Runs the stream to completion (available-now trigger) with its sink and
    checkpoint in fresh folders below the session's checkpoint root.
    """
    from tessera.session import scratch_path
    from tessera.streaming import quotes as qs
    schema = _t(spark, root, "quotes").schema
    work = scratch_path(spark, "quote-stream")
    stored = _t(spark, root, "stock_bars")
    q = qs.start_quote_stream(spark, f"{root.rstrip('/')}/quotes.parque[t]", schema, _t(spark, root, "company_list"),
                              _t(spark, root, "stock"), stored, f"{work}/bars", f"{work}/checkpoint",
                              trigger={"availableNow": True}, base_path=root)
    q.awaitTermination()
    bar_schema = stored.select(*market.STORED_BAR_COLUMNS).schema
    return qs.read_appended(spark, f"{work}/bars", bar_schema)


#: Declared relationships of the market tables: (child table, column, parent table, parent column).
RELATIONSHIPS = (("portfolio", "user_id", "users", "user_id"), ("trades", "user_id", "users", "user_id"),
                 ("trades", "stock_id", "stock", "stock_id"), ("stock_bars", "stock_id", "stock", "stock_id"))


def foreign_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per declared relationship: child rows and orphans (rows whose parent is missing)."""
    parts = []
    for child, col, parent, pcol in RELATIONSHIPS:
        keys = _t(spark, root, parent).select(F.col(pcol).alias(col)).distinct().withColumn("_p", F.lit(True))
        checked = _t(spark, root, child).select(col).join(keys, col, "left")
        parts.append(checked.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_p").isNull()).alias("orphans"))
                     .select(F.lit(f"{child}.{col}->{parent}.{pcol}").alias("relationship"), "rows", "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{k}->{p}.{pk}' AS relationship, (SELECT count(*) FROM {c}) AS rows, "
    f"(SELECT count(*) FROM {c} WHERE {k} IS NULL OR {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphans"
    for c, k, p, pk in RELATIONSHIPS)


def blank_username_ids(users: DataFrame) -> DataFrame:
    """Users whose name is empty once trimmed of Unicode white space."""
    from tessera.functions.columns import utrim
    return users.where(utrim(F.coalesce(F.col("username"), F.lit(""))) == "").select("user_id")


def cascade_delete_report(spark: SparkSession, root: str) -> DataFrame:
    """Deleting users with a blank name, cascaded to their portfolios and transactions:
    per table the rows before and the rows removed.  (``integrity.cascade_delete``
    returns the remaining tables themselves.)"""
    users = _t(spark, root, "users")
    gone = blank_username_ids(users).distinct().withColumn("_gone", F.lit(True))
    parts = []
    for name in ("users", "portfolio", "trades"):
        t = _t(spark, root, name).select("user_id").join(gone, "user_id", "left")
        parts.append(t.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_gone").isNotNull()).alias("removed"))
                     .select(F.lit(name).alias("table"), "rows", "removed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CASCADE_DELETE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t} WHERE user_id IN (SELECT user_id FROM users WHERE "
    f"regexp_replace(coalesce(username, ''), '^[\\s\\pZ\\x{{85}}\\x{{0B}}]+|[\\s\\pZ\\x{{85}}\\x{{0B}}]+$', '', 'g') = '')) AS removed"
    for t in ("users", "portfolio", "trades"))

HOLD_BACKTEST_SQL = """
WITH c AS (SELECT stock_id, CAST(data_time AS DATE) AS day,
                  CAST(arg_max(close_price, struct_pack(t := data_time, p := close_price)) AS DOUBLE) AS close
           FROM stock_bars WHERE close_price > 0 AND stock_id IN (SELECT stock_id FROM stock) GROUP BY 1, 2),
p AS (SELECT *, max(close) OVER (PARTITION BY stock_id ORDER BY day) AS peak FROM c)
SELECT stock_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       arg_max(close, day) / arg_min(close, day) - 1 AS total_return, max(1 - close / peak) AS max_drawdown
FROM p GROUP BY stock_id
"""

_STOCK_IDS = f"SELECT stock_id, {_CLEAN.format(x='ticker')} AS ticker FROM stock WHERE {_CLEAN.format(x='ticker')} IS NOT NULL"

STOCK_MERGE_SQL = f"""
WITH i AS (SELECT stock_id, max(stock_id) OVER (PARTITION BY ticker) AS kept_id FROM ({_STOCK_IDS})),
t AS (SELECT DISTINCT i.*, data_time FROM stock_bars JOIN i USING (stock_id)),
b AS (SELECT *, stock_id = max(stock_id) OVER (PARTITION BY kept_id, data_time) AS moved FROM t)
SELECT stock_id, kept_id, (SELECT count(*) FROM trades WHERE trades.stock_id = i.stock_id) AS trades,
       (SELECT count(*) FROM b WHERE b.stock_id = i.stock_id AND moved) AS bars_moved,
       (SELECT count(*) FROM b WHERE b.stock_id = i.stock_id AND NOT moved) AS bars_dropped
FROM i WHERE stock_id < kept_id
"""

CLOSE_RECONCILE_SQL = f"""
WITH i AS ({_STOCK_IDS}),
r AS ({CHART_CLOSE_SERIES_SQL}),
c AS (SELECT {_CLEAN.format(x='r.ticker')} AS ticker, date,
             arg_max(close, struct_pack(a := fetched_at, b := response_id, c := close)) AS chart_close
      FROM r JOIN fetched_bodies USING (response_id) WHERE close IS NOT NULL GROUP BY 1, 2),
s AS (SELECT ticker, CAST(data_time AS DATE) AS date, arg_max(close_price, struct_pack(a := data_time, b := close_price)) AS stored_close
      FROM stock_bars JOIN i USING (stock_id) GROUP BY 1, 2)
SELECT ticker, date, chart_close, stored_close, CAST(stored_close AS DOUBLE) / nullif(chart_close, 0) - 1 AS gap
FROM (SELECT * FROM c WHERE ticker IN (SELECT ticker FROM i)) FULL JOIN s USING (ticker, date)
"""
