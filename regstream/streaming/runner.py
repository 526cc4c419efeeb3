"""Start, bound and observe streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, every: str | None = None) -> DataStreamWriter:
    """Trigger every `every` (e.g. '10 seconds') for a running service, else drain what is available and stop."""
    if every:
        return writer.trigger(processingTime=every)
    return writer.trigger(availableNow=True)


def run(
    writer: DataStreamWriter, every: str | None = None, timeout_s: float | None = None, until_drained: bool = False
) -> StreamingQuery:
    """Start the query and block until it ends.

    Without `every` the query drains what is available and stops. With
    `every` it triggers on that interval and runs until stopped, or, with
    `until_drained`, until everything available has been processed.
    """
    query = with_trigger(writer, every).start()
    if every and until_drained:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    elif timeout_s:
        query.awaitTermination(timeout_s)
    else:
        query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def to_console(stream: DataFrame, mode: str = "append", checkpoint: str | None = None, rows: int = 20) -> DataStreamWriter:
    """A console sink that prints each micro-batch (for operators watching a job)."""
    writer = stream.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer


def to_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by=()) -> DataStreamWriter:
    """An exactly-once Parquet file sink in append mode (its commit log makes replays harmless)."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.option("path", path)
