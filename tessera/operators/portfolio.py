"""Positions, profit and loss, latest prices and balances from trade history.

All per-(user, stock) work is one hash aggregate with map-side partial
aggregation, so a stock that takes a large share of the trades only adds rows
to the partial buffers, never a hot task.  Money stays in decimals; averages
are rounded half away from zero with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import clean_side, half_up_mean

SIDES = ("BUY", "SELL")


def valid_trades(trades: DataFrame, users: DataFrame, stock: DataFrame) -> DataFrame:
    """Trades that count for positions.

    The side, trimmed and upper-cased, must be BUY or SELL; quantity must be
    positive and price present; user and stock must exist.  Double submits
    (same content, new id) all count.  Output: user_id, stock_id, side, price,
    quantity, transaction_id, transaction_time.
    """
    t = (trades
         .withColumn("side", clean_side("transaction_type"))
         .where(F.col("side").isin(*SIDES) & (F.col("quantity") > 0) & F.col("price").isNotNull())
         .select("transaction_id", "user_id", "stock_id", "side", "price", "quantity", "transaction_time"))
    t = t.join(users.select("user_id"), "user_id", "left_semi")
    return t.join(stock.select("stock_id"), "stock_id", "left_semi")


def trade_totals(valid: DataFrame) -> DataFrame:
    """Per user and stock: bought, sold, avg_buy, avg_sell.

    Averages are quantity-weighted means of price, rounded half-up to 4 places;
    null for a side without trades.
    """
    is_buy = F.col("side") == "BUY"
    units = (F.col("price") * F.col("quantity")) * F.lit(10000)
    agg = (valid.groupBy("user_id", "stock_id").agg(
        F.sum(F.when(is_buy, F.col("quantity")).otherwise(0)).alias("bought"),
        F.sum(F.when(~is_buy, F.col("quantity")).otherwise(0)).alias("sold"),
        F.sum(F.when(is_buy, units)).cast("decimal(38,0)").alias("_buy_units"),
        F.sum(F.when(~is_buy, units)).cast("decimal(38,0)").alias("_sell_units"),
    ))
    return (agg
            .withColumn("avg_buy", F.when(F.col("bought") > 0, half_up_mean("_buy_units", "bought")))
            .withColumn("avg_sell", F.when(F.col("sold") > 0, half_up_mean("_sell_units", "sold")))
            .drop("_buy_units", "_sell_units"))


def positions(totals: DataFrame) -> DataFrame:
    """Open positions: shares = bought - sold (short when negative).

    The average price is that of the buys for a long position and of the
    sells for a short one.  Flat positions give no row.
    """
    shares = F.col("bought") - F.col("sold")
    return (totals.where(shares != 0)
            .select("user_id", "stock_id", shares.cast("bigint").alias("shares"),
                    F.when(shares > 0, F.col("avg_buy")).otherwise(F.col("avg_sell"))
                    .cast("decimal(15,4)").alias("avg_price")))


def realized_pnl(totals: DataFrame) -> DataFrame:
    """Profit on the closed quantity: min(bought, sold) x (avg_sell - avg_buy).

    Rounded half-up to 2 places; 0 when either side is empty.  Flat positions
    are included.
    """
    closed = F.least("bought", "sold")
    pnl = F.when((F.col("bought") == 0) | (F.col("sold") == 0), F.lit(0)).otherwise(
        F.round(closed.cast("decimal(20,0)") * (F.col("avg_sell") - F.col("avg_buy")), 2))
    return totals.select("user_id", "stock_id", F.col("bought").cast("bigint").alias("bought"),
                         F.col("sold").cast("bigint").alias("sold"),
                         pnl.cast("decimal(25,2)").alias("realized"))


BAR_COLUMNS = ("stock_id", "data_time", "current_price", "open_price", "close_price",
               "low_price", "high_price", "volume")


def latest_bar(bars: DataFrame) -> DataFrame:
    """The most recent bar of each stock.

    Ties on data_time (repeats or clashing values) go to the highest
    current_price, then close, open, high, low price and volume; nulls rank
    lowest.  ``max`` over a struct does this in one partial-plus-final
    aggregate with no window and no sort of the whole table.
    """
    order = F.struct("data_time", "current_price", "close_price", "open_price",
                     "high_price", "low_price", "volume")
    best = bars.groupBy("stock_id").agg(F.max(order).alias("b"))
    return best.select("stock_id", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS[1:]])


def latest_price(bars: DataFrame) -> DataFrame:
    """stock_id and the current_price of its latest bar (ties to the higher price)."""
    best = bars.groupBy("stock_id").agg(F.max(F.struct("data_time", "current_price")).alias("b"))
    return best.select("stock_id", F.col("b.current_price").alias("current_price"))


def unrealized_pnl(held: DataFrame, prices: DataFrame) -> DataFrame:
    """Add current_price, unrealized = (current - average) x shares and gain.

    Unrealized is rounded half-up to 2 places; a gain is a rounded value of at
    least zero.  A position without a price keeps its row with nulls.
    """
    out = held.join(prices, "stock_id", "left")
    unreal = F.round((F.col("current_price") - F.col("avg_price")) * F.col("shares").cast("decimal(20,0)"), 2)
    return (out.withColumn("unrealized", unreal.cast("decimal(25,2)"))
            .withColumn("gain", F.col("unrealized") >= 0))


def positions_page(trades: DataFrame, users: DataFrame, stock: DataFrame, bars: DataFrame) -> DataFrame:
    """The positions table of the portfolio page: holdings with latest price and PnL."""
    held = positions(trade_totals(valid_trades(trades, users, stock)))
    held = held.join(stock.select("stock_id", "ticker"), "stock_id", "left")
    out = unrealized_pnl(held, latest_price(bars))
    return out.select("user_id", "stock_id", "ticker", "shares", "avg_price",
                      F.col("current_price").cast("decimal(15,4)").alias("current_price"),
                      "unrealized", "gain")


def trade_cash(valid: DataFrame) -> DataFrame:
    """Signed cash flow of each valid trade: sales add, purchases subtract."""
    amount = F.col("price") * F.col("quantity").cast("decimal(20,0)")
    return valid.withColumn("cash", F.when(F.col("side") == "SELL", amount).otherwise(-amount))


def account_summary(portfolio: DataFrame, valid: DataFrame, bars: DataFrame) -> DataFrame:
    """Per user: opening cash, cash balance, unrealized and realized PnL.

    Opening cash is the sum of the user's portfolio balances (an omitted
    balance counts as 0.00); the balance adds sales and subtracts purchases.
    Users that trade but own no portfolio start from 0.
    """
    cash0 = (portfolio.groupBy("user_id")
             .agg(F.sum(F.coalesce("balance", F.lit(0).cast("decimal(15,2)"))).alias("opening")))
    flows = trade_cash(valid).groupBy("user_id").agg(F.sum("cash").alias("net_cash"))
    totals = trade_totals(valid)
    real = realized_pnl(totals).groupBy("user_id").agg(F.sum("realized").alias("realized"))
    unreal = (unrealized_pnl(positions(totals), latest_price(bars))
              .groupBy("user_id").agg(F.sum("unrealized").alias("unrealized")))
    users = cash0.select("user_id").unionByName(flows.select("user_id")).distinct()
    out = (users.join(cash0, "user_id", "left").join(flows, "user_id", "left")
           .join(real, "user_id", "left").join(unreal, "user_id", "left"))
    zero = F.lit(0)
    return out.select(
        "user_id",
        F.coalesce("opening", zero).cast("decimal(25,2)").alias("opening"),
        F.round(F.coalesce("opening", zero) + F.coalesce("net_cash", zero), 2).cast("decimal(25,2)").alias("balance"),
        F.coalesce("realized", zero).cast("decimal(25,2)").alias("realized"),
        F.coalesce("unrealized", zero).cast("decimal(25,2)").alias("unrealized"))


def balance_over_time(portfolio: DataFrame, valid: DataFrame) -> DataFrame:
    """Month-end cash balance per user, quiet months included.

    The month spine runs from the user's first to last trading month; a
    running sum over a window partitioned by user (never a single global
    partition) adds the month's net cash to the opening balance.
    """
    cash0 = (portfolio.groupBy("user_id")
             .agg(F.sum(F.coalesce("balance", F.lit(0).cast("decimal(15,2)"))).alias("opening")))
    monthly = (trade_cash(valid)
               .withColumn("month", F.trunc(F.to_date("transaction_time"), "month"))
               .groupBy("user_id", "month").agg(F.sum("cash").alias("net")))
    span = monthly.groupBy("user_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.select("user_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = (spine.join(monthly, ["user_id", "month"], "left").join(cash0, "user_id", "left")
           .withColumn("balance", F.coalesce("opening", F.lit(0)) + F.sum(F.coalesce("net", F.lit(0))).over(w)))
    return out.select("user_id", "month", F.col("balance").cast("decimal(25,2)").alias("balance"))
