"""Tables that jobs write on the way, and their end.

Written tables save recomputation when executors are lost, but a long job would
fill the shared folder with them.  Only folders that this process has written are deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_dir


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Steps:
    """Writes each table to the shared folder and deletes the one before it, which nothing needs any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.last = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        """``df``, written and read back.  Tables from earlier calls can't be read afterwards."""
        path = run_dir(self.spark, self.name)
        df.write.parquet(path)
        if self.last:
            delete(self.spark, self.last)
        self.last = path
        return self.spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Remembers what operators write for themselves while it is open, to delete it once their results are written."""

    current: Workspace | None = None

    def __init__(self):
        self.paths: list[str] = []

    def __enter__(self) -> Workspace:
        self.outer, Workspace.current = Workspace.current, self
        return self

    def __exit__(self, *_) -> None:
        Workspace.current = self.outer

    def read_by(self, df: DataFrame) -> bool:
        """Whether ``df`` still reads one of the remembered tables."""
        names = {path.rstrip("/").rsplit("/", 1)[-1] for path in self.paths}
        return any(names.intersection(file.split("/")) for file in df.inputFiles())

    def clear(self, spark: SparkSession) -> None:
        for path in self.paths:
            delete(spark, path)
        self.paths = []


def remember(path: str) -> None:
    """Tell the open workspace, if any, of a written folder."""
    if Workspace.current:
        Workspace.current.paths.append(path)
