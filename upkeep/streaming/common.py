"""Reading arriving Parquet files as a stream and running a stream over what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def stream_files(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``source``, a table's folder or single file, as a stream.

    A trigger takes ``files_per_trigger`` files, or all that have arrived.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream's path must be a folder or a pattern; this pattern matches a single file too.
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file that has arrived, then stop; progress is kept in ``checkpoint``
    so the next run starts after the last file processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_all_available(writers: list[tuple[DataStreamWriter, str]]) -> None:
    """Like ``run_available`` for several streams, which run side by side."""
    queries = [w.option("checkpointLocation", cp).trigger(availableNow=True).start() for w, cp in writers]
    for q in queries:
        q.awaitTermination()
