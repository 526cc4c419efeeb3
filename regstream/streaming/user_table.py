"""A stored user table into which micro-batches of registrations are merged as whole records.

Rows lie in parts by a hash of their id. A micro-batch writes new versions of the parts
that its ids fall in and leaves the others alone; readers take the latest version of each
part. Nothing that is read is overwritten, so a crash loses nothing. Each merged row keeps
the place of its message, so a message that arrived earlier never replaces a later one,
and a micro-batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstream.functions import schemas
from regstream.operators.dedup import ARRIVAL_ORDER, last_by
from regstream.streaming import storage

PLACE = T.StructType([T.StructField("arrival_ts", T.TimestampType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
ROW = T.StructType([*schemas.USER_FIELDS.fields, T.StructField("place", PLACE)])


class UserTable:
    """foreachBatch handler for parsed registrations, merging them into the table at `root`; `parts` is fixed for its life."""

    def __init__(self, root: str, parts: int = 64):
        self.root = root.rstrip("/")
        self.parts = parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, version: int) -> None:
        parted = rows.withColumn("part", self._part())
        # Rows without an id share a part; a hash of the whole row spreads it over several files.
        spread = F.when(F.col("id").isNull(), F.pmod(F.xxhash64(*schemas.USER_FIELD_NAMES), F.lit(self.parts)))
        parted.repartition("part", spread).write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/v={version}")

    def create_if_absent(self, users: DataFrame) -> None:
        """Version 0: the landed users, of which repeated rows are kept."""
        if 0 not in storage.list_versions(users.sparkSession, self.root):
            self._write(users.select(*schemas.USER_FIELD_NAMES, F.lit(None).cast(PLACE).alias("place")), 0)

    def _rows(self, spark: SparkSession, before: int | None = None, parts: set[int] | None = None) -> DataFrame:
        """The rows of all parts, or of some, as they were before version `before`."""
        latest: dict[int, int] = {}
        for version in storage.list_versions(spark, self.root):
            if before is None or version < before:
                latest |= dict.fromkeys(storage.numbered_folders(spark, f"{self.root}/v={version}", "part="), version)
        paths = [f"{self.root}/v={version}/part={part}" for part, version in latest.items() if parts is None or part in parts]
        return spark.read.schema(ROW).parquet(*paths) if paths else spark.createDataFrame([], ROW)

    def __call__(self, parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        known = parsed.filter(F.col("id").isNotNull())
        fresh = last_by(known.select(*ARRIVAL_ORDER, *schemas.USER_FIELD_NAMES), "id", ARRIVAL_ORDER)
        fresh = fresh.select(*schemas.USER_FIELD_NAMES, F.struct(*ARRIVAL_ORDER).alias("place")).persist()
        try:
            touched = {row[0] for row in fresh.select(self._part()).distinct().collect()}  # `parts` numbers at most
            if not touched:
                return
            rows = self._rows(spark, batch_id + 1, touched)
            stored = rows.groupBy(F.col("id").alias("_id")).agg(F.max("place").alias("_place"))
            newer = fresh.join(stored, fresh["id"] == stored["_id"], "left")
            newer = newer.filter(F.col("_place").isNull() | (F.col("place") >= F.col("_place"))).select(*ROW.fieldNames())
            kept = rows.join(newer.select(F.col("id").alias("_id")), rows["id"] == F.col("_id"), "left_anti")
            self._write(kept.unionByName(newer), batch_id + 1)
        finally:
            fresh.unpersist()

    def users(self, spark: SparkSession) -> DataFrame:
        """The merged table: the 13 user fields of every row."""
        return self._rows(spark).select(*schemas.USER_FIELD_NAMES)
