"""Every version of a user's record with the time it was valid, and each sale on the version valid when it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstream.operators.enrich import LATEST_USER_ORDER
from regstream.plans.sales import PARSED_SALES_SQL, sales
from regstream.sources.tables import read_userdata
from regstream.streaming import storage

USER_HISTORY_SQL = f"""
WITH versions AS (
  SELECT id, registration_dttm AS valid_from, country, salary, email FROM userdata WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, registration_dttm ORDER BY file_mtime DESC NULLS LAST, file_name DESC NULLS LAST,
    country DESC NULLS LAST, salary DESC NULLS LAST, email DESC NULLS LAST) = 1
), history AS (
  SELECT *, row_number() OVER w AS version_no, lead(valid_from) OVER w AS valid_to
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT h.id, h.version_no, h.valid_from, h.valid_to, h.country, h.salary, h.email,
       count(s.user_id) AS n_sales, coalesce(sum(s.price), 0)::BIGINT AS revenue
FROM history h LEFT JOIN ({PARSED_SALES_SQL}) s
  ON s.user_id = h.id AND s.sale_ts IS NOT NULL AND (h.version_no = 1 OR h.valid_from <= s.sale_ts) AND (h.valid_to IS NULL OR s.sale_ts < h.valid_to)
GROUP BY ALL
"""


def versions(users: DataFrame) -> DataFrame:
    """One row per id and registration time, NULL being the earliest: the latest record, numbered, with its validity."""
    best = users.filter(F.col("id").isNotNull()).groupBy("id", F.col("registration_dttm").alias("valid_from")).agg(
        F.max(F.struct(*LATEST_USER_ORDER)).alias("last")
    )
    in_time = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    return best.select(
        "id", F.row_number().over(in_time).alias("version_no"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
        "last.country", "last.salary", "last.email",
    )


def version_at(moments: DataFrame, history: DataFrame) -> DataFrame:
    """`moments` (id, at) of known ids with `version_no`, the last version from before or at that time, else the first.

    The windows see an id once for each of its seconds and versions, however many sales it has.
    """
    known = moments.select("id", "at").distinct().join(history.select("id").distinct(), "id", "left_semi")
    both = known.withColumn("sold", F.lit(True)).unionByName(history.select("id", F.col("valid_from").alias("at"), F.lit(False).alias("sold")))
    so_far = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first(), "sold").rowsBetween(Window.unboundedPreceding, 0)
    begun = F.count(F.when(~F.col("sold"), 1)).over(so_far)
    return both.select("id", "at", "sold", F.greatest(begun, F.lit(1)).cast("int").alias("version_no")).filter("sold").drop("sold")


def user_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the history table and each sale with its version; return the history with sales and revenue per version.

    Sales without a time or of unknown users are left out.
    """
    folder = out or storage.run_folder(spark, "user_history")
    history = versions(read_userdata(spark, base))
    history.write.mode("overwrite").parquet(f"{folder}/history")
    history = spark.read.schema(history.schema).parquet(f"{folder}/history")

    sold = sales(spark, base).filter(F.col("user_id").isNotNull() & F.col("sale_ts").isNotNull())
    sold = sold.select("partition", "offset", F.col("user_id").alias("id"), "price", F.col("sale_ts").alias("at"))
    booked = sold.join(version_at(sold, history), ["id", "at"]).select("partition", "offset", "id", "version_no", F.col("at").alias("sale_ts"), "price")
    booked.write.mode("overwrite").parquet(f"{folder}/sales")

    totals = spark.read.schema(booked.schema).parquet(f"{folder}/sales").groupBy("id", "version_no").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("revenue")
    )
    return history.join(totals, ["id", "version_no"], "left").select(
        *history.columns, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_sales", "revenue"))
    )
