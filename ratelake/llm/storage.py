"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Scratch:
    """A folder of this run for tables that are written once and read again, which also cuts their lineage.

    It lies in ``spark.checkpoint.dir``; a session without one is refused, as executors do not see each other's disks.
    ``drop`` deletes a table that this object wrote; the tables behind a returned DataFrame stay until their owner clears the folder.
    """

    def __init__(self, spark: SparkSession):
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError("start the session with spark.checkpoint.dir set to a folder that all executors share")
        self.spark = spark
        self.path = f"{root.rstrip('/')}/text-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.path}/{name}")
        self._written.add(name)
        return self.spark.read.schema(frame.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                self._written.remove(name)
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, after as many underscores as it takes to differ from the columns of ``frame``."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")
