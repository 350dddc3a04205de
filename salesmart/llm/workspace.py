"""Intermediate tables of one job, written to the shared folder and removed when no longer needed.

A written table cuts the lineage: losing an executor afterwards costs a re-read of a file, not a
re-run of the job. While a table is being written, Spark may delete that job's shuffle files as
soon as it ends, so the disk holds one step's shuffles at a time.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_work_path

# Arrow batches of bounded size, and shuffle files deleted at the end of each written step.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

#: Largest written size, compressed, of a table that is sent to every executor.
BROADCAST_BYTES = 8 << 20


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold inside the block and are put back after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Workspace:
    """A fresh folder under the session's shared folder for the tables of one job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = new_work_path(spark, purpose)
        self.tables: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and return it read back."""
        with settings(self.spark, STEP_SETTINGS):
            df.write.parquet(f"{self.path}/{name}")
        self.tables.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def write_side(self, df: DataFrame, name: str) -> DataFrame:
        """Write the narrow side of a join with texts. If its files are small it is marked for a
        broadcast, so the texts stay where they are; otherwise Spark shuffles both sides."""
        stored = self.write(df, name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        size = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
        return F.broadcast(stored) if size <= BROADCAST_BYTES else stored

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace wrote."""
        for name in names:
            if name not in self.tables:
                raise KeyError(f"{name} was not written by this workspace")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.tables.discard(name)
