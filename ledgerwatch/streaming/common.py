"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwatch.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``folder``, which may be a glob; ``file_glob`` picks files in it. Files
    count however old they are."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob for one input table, be it a single file or a folder of part files. (A stream
    over a plain path would take only a folder.)"""
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that drains what has landed, or one that keeps running."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_to_completion(query) -> None:
    """Block until an ``availableNow`` query has drained its source, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
