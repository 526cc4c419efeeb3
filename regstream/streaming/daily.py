"""Daily registration counts of a stream whose partitions are read at different speeds.

A message is late by its own arrival: by what had arrived before it, not by what had
been read. So a message read now can turn earlier ones late, and give an id another
first message. `DailyCountSink` keeps what it needs to correct the counts:
  - `seen/`: the messages that may count, one folder for each micro-batch;
  - `records/`: the messages that raised the greatest event time when they arrived,
    from which every watermark follows;
  - `counts/`: the table after each micro-batch.
For the ids of a micro-batch, and those with a message that it turned late, the message
that counted before and the one that counts now give -1 and +1. When a topic is read in
the order of arrival, no earlier message turns late and none is judged again.

Every write is keyed by the batch id and reads only what earlier micro-batches wrote,
so one that runs again after a crash writes the same once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstream.functions.text import duration_micros
from regstream.operators import event_time
from regstream.operators.count_table import COUNT
from regstream.operators.dedup import first_arrival
from regstream.streaming import storage

MESSAGE = "id long, arrival_ts timestamp, partition int, offset long, country string, registration_ts timestamp"
RECORD = "registration_ts timestamp, arrival_ts timestamp"
DAILY = f"window_start timestamp, window_end timestamp, country string, {COUNT} long"
KEYS = ["window_start", "window_end", "country"]


class DailyCountSink:
    """foreachBatch handler for parsed registrations: first-arriving, on-time ones per UTC day and country under `root`."""

    def __init__(self, root: str, delay="24 hours"):
        self.root = root.rstrip("/")
        self.delay = delay

    def __call__(self, parsed: DataFrame, batch_id: int) -> None:
        spark, version = parsed.sparkSession, batch_id + 1
        own = f"{self.root}/seen/batch_id={batch_id}"
        names = [field.split()[0] for field in MESSAGE.split(", ")]
        event_time.watermark_candidates(parsed).select(*names).write.mode("overwrite").parquet(own)
        fresh = spark.read.schema(MESSAGE).parquet(own)
        log = spark.read.schema(f"{MESSAGE}, batch_id long").parquet(f"{self.root}/seen")
        earlier = log.filter(F.col("batch_id") < batch_id).drop("batch_id")

        before = self._last(spark, "records", version, RECORD)
        storage.write_version(event_time.record_breaking(before.unionByName(fresh.select("registration_ts", "arrival_ts"))), f"{self.root}/records", version)
        now = storage.read_version(spark, f"{self.root}/records", version, RECORD)

        ids = fresh.select("id").unionByName(self._turned_late(earlier, before, now).select("id")).distinct()
        ids = ids.withColumnRenamed("id", "_id").persist()
        known = earlier.join(ids, earlier["id"].eqNullSafe(ids["_id"]), "left_semi").persist()
        changes = self._per_day(known, before, -1).unionByName(self._per_day(known.unionByName(fresh), now, 1))
        changes = changes.groupBy(*KEYS).agg(F.sum(COUNT).alias(COUNT)).filter(F.col(COUNT) != 0).persist()
        try:
            counts = self._last(spark, "counts", version, DAILY)
            counts = counts.unionByName(changes).groupBy(*KEYS).agg(F.sum(COUNT).alias(COUNT))
            storage.write_version(counts.filter(F.col(COUNT) > 0), f"{self.root}/counts", version)
            self._close_days(spark, changes, before, now, version)
        finally:
            changes.unpersist()
            known.unpersist()
            ids.unpersist()

    def _last(self, spark, table: str, version: int, schema: str) -> DataFrame:
        """A table as the micro-batches before `version` left it."""
        prior = storage.latest_before(spark, f"{self.root}/{table}", version)
        if prior is None:
            return spark.createDataFrame([], schema)
        return storage.read_version(spark, f"{self.root}/{table}", prior, schema)

    def _turned_late(self, earlier: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
        """Messages of earlier micro-batches that are late now, among those that newly read ones can have turned late."""
        greatest = now.agg(F.max(F.unix_micros("registration_ts"))).first()[0]
        first = now.join(before, ["registration_ts", "arrival_ts"], "left_anti").agg(F.min(F.unix_micros("arrival_ts"))).first()[0]
        if first is None:
            return earlier.limit(0)
        oldest_kept = F.timestamp_micros(F.lit(greatest - duration_micros(self.delay)))
        doubtful = earlier.filter((F.col("arrival_ts") > F.timestamp_micros(F.lit(first))) & (F.col("registration_ts") < oldest_kept))
        if doubtful.isEmpty():
            return doubtful
        kept = event_time.on_time_by(doubtful, now, delay=self.delay)
        return doubtful.join(kept, ["partition", "offset"], "left_anti")

    def _per_day(self, messages: DataFrame, records: DataFrame, sign: int) -> DataFrame:
        """`sign` times the ids whose first on-time message falls on each day and country."""
        winners = first_arrival(event_time.on_time_by(messages, records, delay=self.delay), "id")
        days = winners.select(*event_time.daily_window("registration_ts"), "country")
        return days.groupBy(*KEYS).agg((F.lit(sign) * F.count(F.lit(1))).alias(COUNT))

    def _close_days(self, spark, changes: DataFrame, before: DataFrame, now: DataFrame, version: int) -> None:
        """Write the counts of the days that the watermark has newly closed, and corrections of closed ones, to `closed/`."""
        old, new = (t.agg(F.max(F.unix_micros("registration_ts"))).first()[0] for t in (before, now))
        if new is None:
            return
        delay, end = duration_micros(self.delay), F.unix_micros("window_end")
        already = F.lit(False) if old is None else end <= old - delay
        counts = storage.read_version(spark, f"{self.root}/counts", version, DAILY)
        corrected = changes.filter(already).select(*KEYS, F.lit(0).cast("long").alias(COUNT), F.lit(True).alias("_corrected"))
        rows = counts.withColumn("_corrected", F.lit(False)).unionByName(corrected)
        rows = rows.groupBy(*KEYS).agg(F.max(COUNT).alias(COUNT), F.bool_or("_corrected").alias("_corrected"))
        rows = rows.filter(((end <= new - delay) & ~already) | F.col("_corrected")).drop("_corrected")
        rows.write.mode("overwrite").parquet(f"{self.root}/closed/batch_id={version - 1}")

    def counts(self, spark) -> DataFrame:
        """One row for each day and country with a counted message."""
        return storage.read_latest(spark, f"{self.root}/counts", DAILY)

    def closed(self, spark) -> DataFrame:
        """The counts of closed days; of a corrected one the latest."""
        if not storage.exists(spark, f"{self.root}/closed"):
            return spark.createDataFrame([], DAILY)
        rows = spark.read.schema(f"{DAILY}, batch_id long").parquet(f"{self.root}/closed")
        latest = rows.groupBy(*KEYS).agg(F.max(F.struct("batch_id", COUNT)).alias("_last"))
        return latest.select(*KEYS, F.col(f"_last.{COUNT}").alias(COUNT)).filter(F.col(COUNT) > 0)
