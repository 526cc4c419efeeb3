"""Batch readers. Every table is read under its declared schema, never inferred.

Tables are addressed by a base folder and a table name: `<base>/<name>.parquet`,
which may be a single Parquet file or a folder of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regstream.functions import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Scan `<base>/<name>.parquet`, under `schema` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_userdata(spark: SparkSession, base: str) -> DataFrame:
    """Landed user rows: the 13 declared user fields plus file_name and file_mtime."""
    return read_table(spark, base, "userdata", schemas.USER_FILE)


def read_topic(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A topic's records as a bounded table with the broker's record columns."""
    return read_table(spark, base, name, schemas.TOPIC_RECORD)


def read_stored_counts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_counts", schemas.COUNTS)


def read_count_batches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_batches", schemas.COUNT_BATCHES)


def read_progress_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "progress_log", schemas.PROGRESS_LOG)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it has fewer splits than the cluster has cores.

    A large file written as one row group is read by one task, which would
    leave the rest of the cluster idle for CPU-heavy parsing. On a real
    dataset the scan already has far more splits than cores and this is a
    no-op, so no shuffle is added where the files give the parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
