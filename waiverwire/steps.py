"""Storing the steps of a long job, and dropping those that are no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waiverwire.session import write_step, work_dir


class Steps:
    """The tables that one run of a job has written below the shared checkpoint folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, str] = {}

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and read them back."""
        path = self._paths[name] = work_dir(self.spark, name)
        return write_step(rows, path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object has written and no later step reads."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
