"""Jobs over the recorded per-batch country counts and the stored count table.

The table starts as `stored_counts` (version 0); each accepted batch, in
ascending batch id, makes the next version. A batch repeated row for row is
harmless, and a batch holding one country twice with different counts is
rejected whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstream.operators import count_table
from regstream.sources.tables import read_count_batches, read_stored_counts
from regstream.sources.streams import NO_FILE_TOO_OLD
from regstream.streaming import runner, storage
from regstream.streaming.counting import CHANGE

# DuckDB restatements of the batch-history jobs.
APPLIED_BATCHES_SQL = """
WITH rows AS (SELECT DISTINCT batch_id, country, count_by_country FROM count_batches),
rejected AS (
  SELECT batch_id FROM rows GROUP BY batch_id, country HAVING count(*) > 1
),
accepted AS (SELECT * FROM rows WHERE batch_id NOT IN (SELECT batch_id FROM rejected))
SELECT *, dense_rank() OVER (ORDER BY batch_id) AS version FROM accepted
"""

COUNT_BATCH_REJECTIONS_SQL = """
WITH rows AS (SELECT DISTINCT batch_id, country, count_by_country FROM count_batches),
per_country AS (SELECT batch_id, country, count(*) AS n FROM rows GROUP BY ALL)
SELECT batch_id, sum(n)::BIGINT AS n_rows, count(*) FILTER (WHERE n > 1) AS n_conflicting_countries
FROM per_country GROUP BY batch_id HAVING count(*) FILTER (WHERE n > 1) > 0
"""


def table_at_version_sql(v: int | None = None) -> str:
    """DuckDB restatement of the count table after version `v` (all versions when None)."""
    limit = "" if v is None else f"WHERE version <= {int(v)}"
    return f"""
WITH applied AS ({APPLIED_BATCHES_SQL}),
latest AS (
  SELECT country, count_by_country FROM applied {limit}
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY version DESC) = 1
)
SELECT s.country, coalesce(l.count_by_country, s.count_by_country) AS count_by_country
FROM stored_counts s LEFT JOIN latest l ON s.country IS NOT DISTINCT FROM l.country
UNION ALL
SELECT l.country, l.count_by_country FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM stored_counts s WHERE s.country IS NOT DISTINCT FROM l.country)
"""


COUNTS_BATCHES_UPSERTED_SQL = table_at_version_sql()
COUNTS_AT_VERSION_SQL = table_at_version_sql(100)

COUNT_BATCH_CHANGES_SQL = f"""
WITH applied AS ({APPLIED_BATCHES_SQL}),
history AS (
  SELECT *, lag(count_by_country) OVER (PARTITION BY country ORDER BY version) AS prev,
         lag(version) OVER (PARTITION BY country ORDER BY version) IS NOT NULL AS seen
  FROM applied
),
joined AS (
  SELECT h.*, s.count_by_country AS stored FROM history h
  LEFT JOIN stored_counts s ON h.country IS NOT DISTINCT FROM s.country
)
SELECT country, count_by_country, 'insert' AS _change_type, 0::BIGINT AS _commit_version, NULL::BIGINT AS batch_id FROM stored_counts
UNION ALL
SELECT country, count_by_country, 'insert', version, batch_id FROM joined WHERE stored IS NULL AND NOT seen
UNION ALL
SELECT country, CASE WHEN seen THEN prev ELSE stored END, 'update_preimage', version, batch_id FROM joined WHERE stored IS NOT NULL OR seen
UNION ALL
SELECT country, count_by_country, 'update_postimage', version, batch_id FROM joined WHERE stored IS NOT NULL OR seen
"""

COUNTS_REPLICA_FROM_CHANGES_SQL = COUNTS_BATCHES_UPSERTED_SQL


def counts_batches_upserted(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The count table after every accepted batch; also writes it and the rejected batches."""
    folder = out or storage.run_folder(spark, "counts_batches_upserted")
    batches = read_count_batches(spark, base)
    table = count_table.table_at(read_stored_counts(spark, base), batches)
    count_table.rejected_batches(batches).write.mode("overwrite").parquet(f"{folder}/rejected")
    table.write.mode("overwrite").parquet(f"{folder}/table")
    return spark.read.schema(table.schema).parquet(f"{folder}/table")


def count_batch_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Recorded batches rejected for holding one country twice with different counts."""
    return count_table.rejected_batches(read_count_batches(spark, base))


def count_batch_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change rows of every table version: inserts, and pre- and post-images of updates."""
    return count_table.change_rows(read_stored_counts(spark, base), read_count_batches(spark, base))


def write_changes(changes: DataFrame, path: str, versions_per_folder: int = 1) -> None:
    """Write change rows in one job, one folder per table version (`v=<n>`, the layout the count
    sink uses), or per block of `versions_per_folder` versions (`v=<first version of the block>`).

    Rows are first hashed on the folder, so each folder is written by one task
    as one file, sorted by version, rather than as a small file from every task.
    """
    block = F.floor(F.col("_commit_version") / F.lit(versions_per_folder)) * F.lit(versions_per_folder)
    foldered = changes.withColumn("v", block.cast("bigint"))
    (
        foldered.repartition("v")
        .sortWithinPartitions("v", "_commit_version")
        .write.mode("overwrite")
        .partitionBy("v")
        .parquet(path)
    )


def stream_changes(spark: SparkSession, path: str, folders_per_trigger: int | None = None) -> DataFrame:
    """The change rows under `path` (folders `v=<n>` of one version or a block of versions) as a stream.

    The file source takes files oldest first, so folders published one after
    another (as the count sink does, one version per micro-batch) arrive in
    version order; with `folders_per_trigger=1` and one file per folder, each
    micro-batch carries one folder. Folders published together arrive
    together; every row carries `_commit_version` to order by.
    """
    schema = T.StructType(CHANGE.fields + [T.StructField("v", T.LongType())])
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", NO_FILE_TOO_OLD)
    if folders_per_trigger:
        reader = reader.option("maxFilesPerTrigger", folders_per_trigger)
    return reader.parquet(path).drop("v")


MOST_DELIVERIES = 64


def count_change_feed(spark: SparkSession, base: str, out: str | None = None, versions_per_folder: int = 128) -> DataFrame:
    """Publish the change rows of the recorded count history and consume them as a stream.

    A whole history is published at once, so versions are grouped into
    folders of `versions_per_folder` (one file each, sorted by version) to
    avoid a small file per version. The files are dated in version order and
    each micro-batch takes the next ones, so versions never go back from one to
    the next. It takes one file, or more where a long history would otherwise need
    over `MOST_DELIVERIES` micro-batches, whose fixed costs would grow with it.

    The consumer runs with a checkpoint and records, for every change row, the
    micro-batch that delivered it; a restart continues with the next version.
    """
    folder = out or storage.run_folder(spark, "count_change_feed")
    write_changes(count_batch_changes(spark, base), f"{folder}/changes", versions_per_folder=versions_per_folder)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("delivered_in", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{folder}/delivered/batch={batch_id}"
        )

    storage.date_in_order(spark, f"{folder}/changes")
    blocks = len(storage.numbered_folders(spark, f"{folder}/changes", "v="))
    feed = stream_changes(spark, f"{folder}/changes", folders_per_trigger=max(1, math.ceil(blocks / MOST_DELIVERIES)))
    runner.run(feed.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(deliver))
    schema = T.StructType(CHANGE.fields + [T.StructField("delivered_in", T.LongType())])
    return spark.read.schema(schema).parquet(f"{folder}/delivered").select(*schema.fieldNames())


def counts_replica_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """A replica of the count table rebuilt by replaying its change rows in version order."""
    return count_table.replay_changes(count_batch_changes(spark, base))


def counts_at_version(spark: SparkSession, base: str, v: int = 100) -> DataFrame:
    """The count table as it stood at version `v` (the last version when `v` is beyond it)."""
    return count_table.table_at(read_stored_counts(spark, base), read_count_batches(spark, base), version=v)
