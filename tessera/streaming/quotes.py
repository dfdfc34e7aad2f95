"""Continuous quote refresh with Structured Streaming.

Landed quote files are read as a file stream.  Each micro-batch appends the latest row of
every watched, mapped fetch that it brings to a log; ``read_appended`` turns the log into bars.

The log may hold a row twice, or several rows of one fetch, without any harm to the bars:

* of each fetch only its latest row counts, so a fetch that is spread over several files or
  batches gives the same bar as one that arrives whole;
* of each key only the earliest fetch counts, and keys that were stored before the stream
  never come back;
* a batch that broke off and runs again, or input that is replayed, brings rows that the log
  has already; they are left out where they can be, and change nothing otherwise.

No watermark is used: a late fetch is accepted whenever its key is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.operators import market

KEY = ["stock_id", "data_time"]
LOGGED = ["fetch_id", "fetched_at", *market.STORED_BAR_COLUMNS, "status"]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the store that Spark would read it from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _log_schema(bar_schema: StructType) -> StructType:
    bars = [bar_schema[c] for c in market.STORED_BAR_COLUMNS]
    return StructType([*StructType().add("fetch_id", "long").add("fetched_at", "timestamp_ntz"), *bars,
                       *StructType().add("status", "string")])


def start_quote_stream(spark: SparkSession, source: str, schema: StructType, company_list: DataFrame,
                       stock: DataFrame, stored_bars: DataFrame, sink: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       base_path: str | None = None) -> StreamingQuery:
    """Start the stream; ``trigger`` defaults to every 30 seconds.

    ``source`` is a folder (or glob) of landed quote files with ``schema``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    quotes = reader.parquet(source)
    watch = company_list.persist()
    ids = stock.persist()

    def run(batch: DataFrame, batch_id: int) -> None:
        found = market.fetch_candidates(batch, watch, ids).where("status is null or status = 'error'")
        stored = stored_bars.select(*KEY).join(found.select(*KEY).distinct(), KEY, "left_semi").distinct()
        found = found.join(stored.withColumn("old", F.lit(True)), KEY, "left").withColumn(
            "status", F.coalesce("status", F.when(F.col("old"), "stored")))
        if _exists(spark, sink):
            log = spark.read.schema(_log_schema(stored_bars.schema)).parquet(sink)
            found = found.join(log.select("fetch_id", "data_time"), ["fetch_id", "data_time"], "left_anti")
        found.select(*LOGGED).write.mode("append").parquet(sink)

    writer = quotes.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def read_appended(spark: SparkSession, sink: str, bar_schema: StructType) -> DataFrame:
    """All bars appended by the stream so far, one for each key."""
    log = spark.read.schema(_log_schema(bar_schema)).parquet(sink)
    rest = [c for c in LOGGED if c not in ("fetch_id", "data_time")]
    latest = log.groupBy("fetch_id").agg(F.max_by(F.struct("data_time", *rest), "data_time").alias("row"))
    usable = latest.select("fetch_id", "row.*").where("status is null")
    first = usable.groupBy(*KEY).agg(F.min_by(F.struct(*market.STORED_BAR_COLUMNS[2:]), F.struct("fetched_at", "fetch_id")).alias("bar"))
    return first.select(*KEY, "bar.*")
