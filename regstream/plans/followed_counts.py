"""Follow the count table's changes while the registration job is still writing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.functions.payloads import parse_registrations
from regstream.functions.text import utc_date
from regstream.operators import event_time
from regstream.operators.count_table import COUNT
from regstream.plans.registrations import AS_OF, KEY_FIELDS, TOPIC
from regstream.sources.streams import stream_topic
from regstream.sources.tables import spread
from regstream.streaming import runner, storage
from regstream.streaming.counting import CountTableSink

FEED = f"country string, {COUNT} long, _change_type string, _commit_version long, arrival_date date"
ALL = 1_000_000_000  # rows to print


class PublishedCounts:
    """foreachBatch handler that keeps the count table under `root` and publishes each change of it in `feed/`.

    A micro-batch that changes a count makes the next version: one file with its change
    rows and its latest day of arrival. One that runs again makes the same version again.
    """

    def __init__(self, root: str, as_of, horizon: str):
        self.sink = CountTableSink(f"{root}/table")
        self.feed = f"{root}/feed"
        self.as_of, self.horizon = as_of, horizon

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_registrations(spread(batch), fields=KEY_FIELDS).persist()
        try:
            day = parsed.agg(F.max(F.unix_date(utc_date("arrival_ts")))).first()[0]
            self.sink(event_time.recent(parsed, "registration_ts", self.as_of, self.horizon), batch_id)
        finally:
            parsed.unpersist()
        changes = storage.read_version(spark, self.sink.changes_root, batch_id + 1, self.sink.change_schema)
        if not changes.isEmpty():
            version = sum(earlier < batch_id for earlier in storage.list_versions(spark, self.feed, "batch="))
            told = changes.withColumn("_commit_version", F.lit(version).cast("long")).withColumn("arrival_date", F.date_from_unix_date(F.lit(day)))
            storage.write_version(told.select("country", COUNT, "_change_type", "_commit_version", "arrival_date").coalesce(1), self.feed, batch_id, "batch=")


def follow(spark: SparkSession, feed: str, root: str, every: str = "1 second"):
    """Start a stream that prints and keeps each version of a feed under `root`, in their order; return its query.

    A version is kept in a folder of its own. One that is read again, since the
    writer or this stream was restarted, replaces itself.
    """
    stream = spark.readStream.schema(f"{FEED}, batch long").option("maxFilesPerTrigger", 1).option("ignoreMissingFiles", True).parquet(feed)

    def keep(batch: DataFrame, _: int) -> None:
        rows = batch.drop("batch").persist()
        try:
            first = rows.first()
            if first is not None:
                rows.show(ALL, truncate=False)
                storage.write_version(rows.drop("_commit_version"), f"{root}/received", first["_commit_version"], "_commit_version=")
        finally:
            rows.unpersist()

    writer = stream.writeStream.queryName("count_table_follower").option("checkpointLocation", f"{root}/follower_checkpoint").foreachBatch(keep)
    return runner.with_trigger(writer, every).start()


def count_table_followed(spark: SparkSession, base: str, as_of=AS_OF, horizon="30 days", out: str | None = None, **limits) -> DataFrame:
    """Every change row of the count table that a second stream received while the first wrote the table.

    The writer merges the topic's counts per country into a table absent at first, a
    micro-batch at a time; `limits` bound them as in `stream_topic`. The follower reads the
    changes from the first version on. Each has its own checkpoint, and both go on where
    they stopped when the job runs again on the same `out` folder.
    """
    folder = out or storage.run_folder(spark, "count_table_followed")
    counts = PublishedCounts(folder, as_of, horizon)
    storage.make_folder(spark, counts.feed)
    follower = follow(spark, counts.feed, folder)
    try:
        records = stream_topic(spark, base, TOPIC, **limits)
        runner.run(records.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(counts))
        follower.processAllAvailable()
    finally:
        follower.stop()
    if not storage.exists(spark, f"{folder}/received"):
        return spark.createDataFrame([], FEED)
    return spark.read.schema(FEED).parquet(f"{folder}/received").select(*(field.split()[0] for field in FEED.split(", ")))
