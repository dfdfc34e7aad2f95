"""Company list (CSV as read) and the stock table it populates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import utrim
from tessera.operators.integrity import column_reasons, surrogate_key_append

FIELDS = ("ticker", "company_name", "sector", "exchange")
#: Column widths of the stock table (VARCHAR sizes).
STOCK_WIDTHS = {"ticker": 10, "company_name": 100, "sector": 50, "exchange": 50}


def company_csv_scan(company_list: DataFrame) -> DataFrame:
    """Fields by name, null as '', Unicode white space trimmed at both ends."""
    return company_list.select("line_no", *[utrim(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in FIELDS])


def read_company_csv(spark, path: str) -> DataFrame:
    """Read a company CSV with a header by column name; missing columns become ''.

    Empty fields, quoted or not, are read as '' rather than null.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    cols = [F.col(c) if c in raw.columns else F.lit("") for c in FIELDS]
    return raw.select(*[utrim(F.coalesce(c, F.lit(""))).alias(n) for c, n in zip(cols, FIELDS)])


def stock_table_populate(company_list: DataFrame, stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append every company-list line to the stock table under new consecutive ids.

    Lines whose fields exceed the stock table's widths are refused; the rest,
    blank and repeated lines included, get ids after the current maximum in
    line order.  Returns (appended rows, refused lines with reasons).
    """
    clean = company_csv_scan(company_list)
    checked = clean.withColumn("reasons", column_reasons(clean, (), STOCK_WIDTHS))
    ok = checked.where(F.size("reasons") == 0).drop("reasons")
    refused = checked.where(F.size("reasons") > 0)
    appended = surrogate_key_append(stock, ok, "stock_id", ["line_no"])
    return appended.select("stock_id", "company_name", "ticker", "sector", "exchange"), refused
