"""Tables that outlive a job: histories, snapshots and quarantines.

A store is a folder of Parquet tables. A table is partitioned by the columns that name a
finished piece of work, such as a run date, so that a rerun replaces or skips whole
pieces and never touches others. The session setting ``spark.waiverwire.store`` names the
folder that all jobs of one input share; it must be on a file system that every executor
can reach. Jobs whose purpose is to write start with an empty store below the checkpoint
folder where it is not set. Others then keep no record of what they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waiverwire.session import materialize, work_dir

STORE_SETTING = "spark.waiverwire.store"


class Store:
    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or spark.conf.get(STORE_SETTING, None) or work_dir(spark, "store")).rstrip("/")

    @classmethod
    def lasting(cls, spark: SparkSession) -> Store | None:
        """The store that the session names, if it does."""
        return cls(spark) if spark.conf.get(STORE_SETTING, None) else None

    def _path(self, table: str) -> str:
        return f"{self.path}/{table}"

    def has(self, table: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(table))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def replace(self, rows: DataFrame, table: str, by: list[str]) -> DataFrame:
        """Write ``rows``, replacing exactly the pieces ``by`` that they belong to; returns the whole table."""
        (rows.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(self._path(table)))
        return self.read(table, rows)

    def add_missing(self, rows: DataFrame, table: str, by: list[str]) -> DataFrame:
        """Write only the pieces of ``rows`` that the table doesn't have yet; returns what was added."""
        if self.has(table):
            rows = rows.join(self.read(table, rows).select(*by).distinct(), by, "left_anti").select(*rows.columns)
        added = materialize(rows, f"new-{table}")  # fixed before writing: afterwards nothing is missing
        self.replace(added, table, by)
        return added

    def read(self, table: str, like: DataFrame) -> DataFrame:
        """The table with the columns and types of ``like``; empty where nothing has been written."""
        if not self.has(table):
            return self.spark.createDataFrame([], like.schema)
        return self.spark.read.schema(like.schema).parquet(self._path(table)).select(*like.columns)
