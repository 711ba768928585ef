"""Reading a Parquet folder as a stream and running a query until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def _single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path`` as a stream: a folder of Parquet files, or one Parquet file (its folder,
    filtered to that file's name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress is kept in ``checkpoint``, so running again resumes after the last
    committed micro-batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not catch up within {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
