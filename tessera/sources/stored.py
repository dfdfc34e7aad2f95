"""Tables that jobs append to, delete from and read again.

A stored table is a folder with Parquet data folders and numbered manifests.  A manifest
lists the folders that make up the table, and the folders with the rows it refused.  A
write adds its data first and then the next manifest, in one step: a write that breaks off
leaves the table as it was, and of two writes from the same state, one fails.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path


def kept(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder below the checkpoint folder and read them back."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


class StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._file = lambda name: jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        self._store = self._file("data").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def create(cls, spark: SparkSession, path: str, landed: str) -> "StoredTable":
        """A new table below ``path`` that starts with the rows of a Parquet table, which is never changed."""
        table = cls(spark, path)
        table._commit(0, {"rows": [landed], "refused": []})
        return table

    def _commit(self, number: int, manifest: dict) -> None:
        out = self._store.create(self._file(f"manifest-{number:08d}.json"), False)
        out.writeBytes(json.dumps(manifest))
        out.close()

    def _latest(self) -> tuple[int, dict]:
        """Number of the next manifest and the content of the last whole one."""
        names = sorted(f.getPath().getName() for f in self._store.listStatus(self._file("."))
                       if f.getPath().getName().startswith("manifest-"))
        for name in reversed(names):
            text = "".join(r.value for r in self.spark.read.text(f"{self.path}/{name}").collect())
            if text.endswith("}"):  # a manifest that broke off lacks its end
                return int(names[-1][9:17]) + 1, json.loads(text)
        raise FileNotFoundError(f"no stored table at {self.path}")

    def _write(self, rows: DataFrame, kind: str) -> str:
        folder = f"{self.path}/{kind}-{os.urandom(8).hex()}"
        rows.write.parquet(folder)
        return folder

    def read(self) -> DataFrame:
        """All rows of the table as it is now; later writes don't change what was read."""
        return self.spark.read.parquet(*self._latest()[1]["rows"])

    def refused(self) -> DataFrame | None:
        """All rows that writes refused, or None if none reported any."""
        folders = self._latest()[1]["refused"]
        return self.spark.read.option("mergeSchema", True).parquet(*folders) if folders else None

    def append(self, rows: DataFrame, refused: DataFrame | None = None) -> DataFrame:
        """Add rows, and keep those that were refused; returns the added rows as stored."""
        return self._change(rows, refused, keep=True)

    def replace(self, rows: DataFrame, refused: DataFrame | None = None) -> DataFrame:
        """Put rows in place of the whole table."""
        return self._change(rows, refused, keep=False)

    def _change(self, rows: DataFrame, refused: DataFrame | None, keep: bool) -> DataFrame:
        number, manifest = self._latest()
        folder = self._write(rows, "rows")
        more = [] if refused is None else [self._write(refused, "refused")]
        self._commit(number, {"rows": (manifest["rows"] if keep else []) + [folder], "refused": manifest["refused"] + more})
        return self.spark.read.parquet(folder)
