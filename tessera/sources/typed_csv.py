"""Quoted CSV files without a header, read by position into the typed market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns of each table in the order of the fields of its file.
TABLE_FIELDS = {
    "users": "user_id long, username string, password string",
    "portfolio": "portfolio_id long, user_id long, balance decimal(15,2)",
    "stock": "stock_id long, company_name string, ticker string, sector string, exchange string",
    "trades": ("transaction_id long, user_id long, stock_id long, price decimal(15,4), quantity long, "
               "transaction_type string, transaction_time timestamp_ntz"),
    "stock_bars": ("stock_id long, current_price decimal(15,4), open_price decimal(15,4), close_price decimal(15,4), "
                   "low_price decimal(15,4), high_price decimal(15,4), volume long, data_time timestamp_ntz"),
}
#: A quote within a field is doubled, and ``\N`` stands for null.
FORMAT = {"escape": '"', "nullValue": "\\N", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def typed_csv_load(spark: SparkSession, path: str, fields: str) -> tuple[DataFrame, DataFrame]:
    """Rows of a file or folder, and the lines refused, as (line).

    ``fields`` names and types the columns by position, as in ``TABLE_FIELDS``.  A line is
    refused if it has more or fewer fields, or one that its type can't hold.  Quoted empty text
    stays empty; a field with nothing in it, not even quotes, is null.  Blank lines are skipped.
    Every line is a record, so large files are read in parallel; a field can't hold a line break.
    """
    lines = spark.read.text(path).where("trim(value) <> ''")
    options = {**FORMAT, "emptyValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_refused"}
    parsed = lines.select(F.from_csv("value", f"{fields}, _refused string", options).alias("row")).select("row.*")
    return (parsed.where("_refused is null").drop("_refused"),
            parsed.where("_refused is not null").select(F.col("_refused").alias("line")))


def typed_csv_write(table: DataFrame, path: str) -> None:
    """Write a table so that ``typed_csv_load`` gives it back; ``path`` must not exist."""
    table.write.options(**FORMAT, quoteAll=True, emptyValue="").csv(path)
