"""A corpus that holds most files is not gathered in one task."""

import pytest
from pyspark.sql import functions as F
from tessera.plans import spam_jobs


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small enough to broadcast by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_files_of_a_corpus_stay_where_they_were_read(spark, no_small_tables, tmp_path):
    rows = [(i, f"a_{split}/a/{split}/ham/{i}", b"made up for the test") for i in range(40) for split in [("train", "test")[i % 2]]]
    emails = spark.createDataFrame(rows, "email_id long, path string, content binary")
    emails.repartition(4, "email_id").write.parquet(str(tmp_path / "emails.parquet"))
    docs = spam_jobs.Corpus(spark, str(tmp_path)).docs
    sizes = [r["count"] for r in docs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40 and max(sizes) < 40
