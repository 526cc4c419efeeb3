"""Order-dependent values (positions, previous values) over groups of any size.

A window over a whole group runs in one task, and a group may hold a third
of all rows. These helpers cut each group into blocks of consecutive order
values: the window runs inside a block, and a small table with one row per
block carries what each block needs from the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20


def _keys_match(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def positions(df: DataFrame, order_col: str, name: str = "position", block: int = BLOCK) -> DataFrame:
    """Add `name`: the 1-based position of each row in ascending `order_col` (values must be distinct)."""
    blk = F.floor(F.col(order_col) / F.lit(block))
    rows = df.withColumn("_blk", blk).withColumn(
        "_in", F.row_number().over(Window.partitionBy("_blk").orderBy(order_col))
    )
    sizes = rows.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: rows in all earlier blocks.
    before = sizes.select(
        "_blk",
        F.coalesce(F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    return rows.join(before, "_blk").withColumn(name, (F.col("_before") + F.col("_in")).cast("bigint")).drop(
        "_blk", "_in", "_before"
    )


def previous_values(
    df: DataFrame, keys: list[str], order_col: str, value_cols: list[str], prefix: str = "prev_", block: int = BLOCK
) -> DataFrame:
    """Add `prev_<col>` for each value column: its value on the row with the next smaller `order_col`
    among rows with the same keys (NULL keys equal), or NULL for a key's first row.

    `order_col` must be numeric and distinct within a key.
    """
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in value_cols])
    blk = F.floor(F.col(order_col) / F.lit(block))
    rows = df.withColumn("_blk", blk).withColumn(
        "_prev_in", F.lag(packed).over(Window.partitionBy(*keys, "_blk").orderBy(order_col))
    )
    lasts = rows.groupBy(*keys, "_blk").agg(F.max(packed).alias("_last"))
    # One row per (key, block): the last row of the key's previous non-empty block.
    carried = lasts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_blk").alias("_k_blk"),
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk")).alias("_prev_blk"),
    )
    cond = _keys_match(rows, carried, keys, "_k_") & (rows["_blk"] == carried["_k_blk"])
    joined = rows.join(carried, cond, "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_blk"))
    out = joined.select(*df.columns, prev.alias("_prev"))
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_prev.{c}"))
    return out.withColumn(f"{prefix}{order_col}", F.col("_prev._o")).drop("_prev")
