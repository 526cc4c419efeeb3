"""Streaming readers: message topics and landed files.

A topic is read from a broker when a bootstrap address is given (the Kafka
connector must be on the classpath); otherwise from landed Parquet files with
the same record columns, so that downstream code sees the same `key`, `value`,
`topic`, `partition`, `offset` and `timestamp` either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regstream.functions import schemas
from regstream.sources.tables import table_path


#: The file source skips files that are this much older than the newest one it has seen; landed files may come late.
NO_FILE_TOO_OLD = "36500d"


def _hadoop_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath)


def _file_stream(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    """Stream Parquet under `path`; a single file is streamed through its folder and a name filter."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_FILE_TOO_OLD)
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, value)
    if _hadoop_status(spark, path).isFile():
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_topic(
    spark: SparkSession,
    base: str,
    name: str,
    *,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream a topic from its earliest offset.

    With `bootstrap_servers`, subscribes to `topic` (default `name`) on the broker;
    a checkpoint then decides where a restarted query resumes. `min_partitions`
    splits broker partitions into at least that many tasks (no shuffle), so a
    topic with few partitions still parses on many cores; `max_offsets_per_trigger`
    bounds a micro-batch. Without a broker, streams the landed records at
    `<base>/<name>.parquet`.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic or name)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        return reader.load().select(*schemas.TOPIC_RECORD.fieldNames())
    return _file_stream(
        spark,
        table_path(base, name),
        schemas.TOPIC_RECORD,
        maxFilesPerTrigger=max_files_per_trigger,
    )


def stream_user_files(spark: SparkSession, folder: str, *, latest_first: bool = True, max_files: int = 1) -> DataFrame:
    """Stream landed user files under the declared schema, `max_files` per micro-batch, newest first."""
    return (
        spark.readStream.schema(schemas.USER_FILE)
        .option("latestFirst", latest_first)
        .option("maxFileAge", NO_FILE_TOO_OLD)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )
