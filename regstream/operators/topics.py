"""Operators over raw broker records: per-partition statistics, offset gaps, compaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstream.functions.text import utf8_text

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def union_topics(topics: list[DataFrame], columns=RECORD_COLUMNS) -> DataFrame:
    return reduce(DataFrame.unionByName, [t.select(*columns) for t in topics])


def partition_stats(records: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset range, missing offsets, arrival range, NULL keys and values."""
    stats = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_arrival"),
        F.max("timestamp").alias("max_arrival"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.count_if(F.col("key").isNull()).alias("n_null_keys"),
    )
    return stats.select(
        "topic",
        "partition",
        "n_messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("missing_offsets"),
        "min_arrival",
        "max_arrival",
        "n_null_values",
        "n_null_keys",
    )


def offset_gaps(records: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of missing offsets inside each topic partition: gap_start, gap_end, n_missing.

    Offsets are cut into blocks of `block` consecutive values. Gaps inside a
    block come from a `lead` over that block only; gaps that cross blocks come
    from the small table of per-block first and last offsets. No task ever
    sorts a whole topic partition, however large one grows, and copies of one
    record are reduced to one offset before any ordering.
    """
    # Copies of a record share its offset; keep each offset once (combined map-side).
    offsets = records.select("topic", "partition", "offset").distinct().withColumn(
        "_blk", F.floor(F.col("offset") / F.lit(block))
    )
    inside = offsets.withColumn(
        "_next",
        F.lead("offset").over(Window.partitionBy("topic", "partition", "_blk").orderBy("offset")),
    ).select("topic", "partition", F.col("offset").alias("_a"), F.col("_next").alias("_b"))
    blocks = offsets.groupBy("topic", "partition", "_blk").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("_last")
    )
    across = blocks.withColumn(
        "_b", F.lead("_first").over(Window.partitionBy("topic", "partition").orderBy("_blk"))
    ).select("topic", "partition", F.col("_last").alias("_a"), "_b")
    pairs = inside.unionByName(across).filter(F.col("_b") > F.col("_a") + 1)
    return pairs.select(
        "topic",
        "partition",
        (F.col("_a") + 1).alias("gap_start"),
        (F.col("_b") - 1).alias("gap_end"),
        (F.col("_b") - F.col("_a") - 1).alias("n_missing"),
    )


def key_value_text(records: DataFrame) -> DataFrame:
    """Message coordinates with key and value as UTF-8 text (invalid bytes give NULL)."""
    return records.select("partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def latest_per_key(records: DataFrame) -> DataFrame:
    """Compacted view: per key text, the latest message (broker time, partition, offset) and the key's count.

    Messages with NULL key bytes are ignored. Both parts are associative, so
    the same function merges a stored view with a new micro-batch's view.
    """
    keyed = records.filter(F.col("key").isNotNull()).select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        F.lit(1).cast("bigint").alias("n_messages"),
    )
    return merge_latest_views(keyed)


def merge_latest_views(views: DataFrame) -> DataFrame:
    """Combine rows of compacted views (or single messages) into one row per key."""
    merged = views.groupBy("key").agg(
        F.max(F.struct("arrival_ts", "partition", "offset", "value")).alias("_w"),
        F.sum("n_messages").alias("n_messages"),
    )
    return merged.select(
        "key", "_w.value", "_w.partition", "_w.offset", "_w.arrival_ts", F.col("n_messages").cast("bigint")
    )
