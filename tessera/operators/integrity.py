"""Table integrity without a database: keys, column constraints, foreign keys, deletes.

Parquet tables enforce nothing, so each check returns new DataFrames: the
rows that pass and, where rows are refused, the reasons.  Every check is a
projection, an equi-join (semi or anti) or a per-key aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import rank_rows

INT_MIN, INT_MAX = -2147483648, 2147483647


def column_reasons(df: DataFrame, not_null: Sequence[str], max_length: dict[str, int] | None = None,
                   int_range: Sequence[str] = ()) -> F.Column:
    """Sorted, distinct refusal reasons of a row as an array of strings.

    ``null:<c>`` for a null in a NOT NULL column, ``too_long:<c>`` for a
    string longer than its limit (white space counts) and
    ``out_of_range:<c>`` for a value outside the 32-bit integer range.
    """
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in not_null]
    for c, limit in (max_length or {}).items():
        reasons.append(F.when(F.length(c) > limit, F.lit(f"too_long:{c}")))
    for c in int_range:
        reasons.append(F.when((F.col(c) < INT_MIN) | (F.col(c) > INT_MAX), F.lit(f"out_of_range:{c}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))


TRANSACTION_NOT_NULL = ("transaction_id", "user_id", "stock_id", "price", "quantity",
                        "transaction_type", "transaction_time")


def transaction_constraints(trades: DataFrame) -> DataFrame:
    """transaction_id, reasons, accepted for every transaction row.

    Mirrors the transaction table's declaration: every column NOT NULL, the
    side at most 4 characters, quantity a 32-bit integer.  The side's value and
    a non-positive quantity are business rules, not column constraints.
    """
    reasons = column_reasons(trades, TRANSACTION_NOT_NULL, {"transaction_type": 4}, ["quantity"])
    return trades.select("transaction_id", reasons.alias("reasons")).withColumn(
        "accepted", F.size("reasons") == 0)


def primary_key_append(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows to append and refused rows.

    A key already stored is refused (``stored``); a key repeated in the batch
    is appended once and its other rows are refused (``repeated``).  Which of
    differing repeats wins is fixed by the smallest row content.  Returns
    (accepted, refused with ``reason``).
    """
    key = list(key)
    stored_keys = stored.select(*key).distinct()
    cols = [c for c in batch.columns if c not in key]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in cols] or [F.lit(0)])
    fresh = batch.join(stored_keys, key, "left_anti").withColumn("_rn", F.row_number().over(w))
    accepted = fresh.where("_rn = 1").drop("_rn")
    repeated = fresh.where("_rn > 1").drop("_rn").withColumn("reason", F.lit("repeated"))
    stored_hits = batch.join(stored_keys, key, "left_semi").withColumn("reason", F.lit("stored"))
    return accepted, stored_hits.unionByName(repeated)


def surrogate_key_append(target: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Give ``rows`` consecutive ids after the current maximum of ``target``.

    Ranks follow ``order`` (1, 2, ... with no gaps, no de-duplication); an empty
    target counts as maximum 0.  The maximum is one aggregate; the ranks come
    from the bucketed distributed rank.
    """
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    ranked = rank_rows(rows, list(order), name="_rank")
    return ranked.withColumn(id_col, (top + F.col("_rank")).cast("bigint")).drop("_rank")


def foreign_key_check(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """(rows with a parent, orphans) by semi- and anti-join on the key."""
    parent_keys = parent.select(F.col(parent_key or child_key).alias(child_key)).distinct()
    return (child.join(parent_keys, child_key, "left_semi"), child.join(parent_keys, child_key, "left_anti"))


def cascade_delete(users: DataFrame, portfolio: DataFrame, trades: DataFrame, user_ids: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete users and, by cascade, their portfolios and transactions."""
    ids = user_ids.select("user_id").distinct()
    return tuple(t.join(ids, "user_id", "left_anti") for t in (users, portfolio, trades))


def duplicated_ticker_ids(stock: DataFrame) -> DataFrame:
    """Stock ids whose clean ticker also belongs to a higher stock_id."""
    from tessera.operators.market import ticker_id_map
    from tessera.functions.columns import clean_ticker
    top = ticker_id_map(stock).withColumnRenamed("stock_id", "_top")
    return (stock.select("stock_id", clean_ticker("ticker").alias("ticker")).join(top, "ticker")
            .where(F.col("stock_id") < F.col("_top")).select("stock_id"))


def restrict_delete(stock: DataFrame, trades: DataFrame, bars: DataFrame, requested: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Decide per requested stock whether it may be deleted.

    Deletion is refused while a transaction or stored bar refers to the stock.
    Returns (report: stock_id, trades, bars, deleted; remaining stock table).
    Requested ids missing from ``stock`` give no row.
    """
    req = requested.select("stock_id").distinct().join(stock.select("stock_id"), "stock_id", "left_semi")
    t = trades.join(req, "stock_id", "left_semi").groupBy("stock_id").agg(F.count(F.lit(1)).alias("trades"))
    b = bars.join(req, "stock_id", "left_semi").groupBy("stock_id").agg(F.count(F.lit(1)).alias("bars"))
    report = (req.join(t, "stock_id", "left").join(b, "stock_id", "left")
              .select("stock_id", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
                      F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars")))
    report = report.withColumn("deleted", (F.col("trades") == 0) & (F.col("bars") == 0))
    remaining = stock.join(report.where("deleted").select("stock_id"), "stock_id", "left_anti")
    return report, remaining


def merge_stocks(stock: DataFrame, trades: DataFrame, bars: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Keep the highest id of each clean ticker and move the others' transactions and bars to it.

    At a time for which several ids of a ticker have bars, those of the highest one stay.
    Returns (report per merged id, stock, trades, bars).
    """
    from tessera.functions.columns import clean_ticker
    from tessera.operators.market import ticker_id_map
    ids = (stock.select("stock_id", clean_ticker("ticker").alias("ticker"))
           .join(ticker_id_map(stock).withColumnRenamed("stock_id", "kept_id"), "ticker").select("stock_id", "kept_id"))
    merged = ids.where("stock_id < kept_id")
    ids = ids.join(merged.select("kept_id").distinct(), "kept_id", "left_semi")
    known = bars.join(ids, "stock_id", "left")
    times = known.where("kept_id is not null").groupBy("kept_id", "data_time", "stock_id").agg(F.count(F.lit(1)).alias("_n"))
    winners = times.groupBy("kept_id", "data_time").agg(F.max("stock_id").alias("winner"))
    moved = F.col("stock_id") == F.col("winner")
    per_bar = times.join(winners, ["kept_id", "data_time"]).groupBy("stock_id").agg(
        F.count_if(moved).alias("bars_moved"), F.count_if(~moved).alias("bars_dropped"))
    per_trade = trades.join(merged, "stock_id", "left_semi").groupBy("stock_id").agg(F.count(F.lit(1)).alias("trades"))
    report = merged.join(per_trade, "stock_id", "left").join(per_bar, "stock_id", "left").fillna(0).select(
        "stock_id", "kept_id", "trades", "bars_moved", "bars_dropped")
    own = F.coalesce("kept_id", "stock_id")
    new_bars = known.join(winners, ["kept_id", "data_time"], "left").where(F.col("winner").isNull() | moved)
    return (report, stock.join(merged, "stock_id", "left_anti"),
            trades.join(merged, "stock_id", "left").withColumn("stock_id", own).select(trades.columns),
            new_bars.withColumn("stock_id", own).select(bars.columns))
