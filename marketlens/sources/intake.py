"""Landing-folder intake of JSON event documents, one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def json_intake(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of the UTF-8 text files under ``path``: ``raw``, the
    line exactly (no trimming; an empty line gives '').  Lines split on
    newline only, so a carriage return inside a document is kept."""
    if streaming:
        reader = spark.readStream.format("text").option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        df = reader.load(path)
    else:
        df = spark.read.option("lineSep", "\n").text(path)
    return df.withColumnRenamed("value", "raw")
