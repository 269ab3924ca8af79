"""Intermediate tables of a job in the folder that the cluster shares.

A written table cuts the lineage: after a lost executor, Spark reads it again
instead of repeating everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from littoral.session import fresh_dir


class Workspace:
    """A new folder for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = fresh_dir(spark, job)
        self._tables = 0

    def save(self, table: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Write ``table`` to a new place and return it as read from there.

        Spark writes at least 100 rows of a file, and reads up to 4,096, at a time.
        Tables with rows of megabytes need ``rows_per_file``, the most that a file holds (0 for no limit).
        """
        self._tables += 1
        path = f"{self.folder}/{self._tables}"
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
