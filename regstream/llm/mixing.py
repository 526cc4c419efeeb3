"""Mixing sources to target weights along a curriculum that changes over training.

Every source has a weight, and a drift by which its share rises or falls over
the training run. The integral of this schedule is the number of words the mix
takes from the source by a given time. Laying the source's documents end to end
and inverting the integral gives each document its time in training; sorting by
time gives the mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstream.llm.stored import stored
from regstream.sources.tables import read_table

SLOTS = 4096  # parts of a source that are laid out apart, so that no task holds a whole source


@dataclass(frozen=True)
class Schedule:
    """A source's mean weight, and its change over the run: from weight * (1 - drift) to weight * (1 + drift)."""

    weight: float
    drift: float = 0.0


CYCLE = (Schedule(3, -0.5), Schedule(1, 0.5), Schedule(2))


def source_targets(sizes: list[int], weights: list[float], share: float, least: float, most: float) -> list[float]:
    """Words to take of each source: by weight, but from `least` to `most` times its size.

    What the limits cut off or add is shared out again by weight until every
    source is within them; all together come to `share` times all sizes.
    """
    low, high = 0.0, max([most * size / w for size, w in zip(sizes, weights, strict=True)], default=0.0)
    for _ in range(100):  # the level of words a weight at which the sum comes out right
        level = (low + high) / 2
        targets = [min(max(level * w, least * size), most * size) for size, w in zip(sizes, weights, strict=True)]
        low, high = (level, high) if sum(targets) < share * sum(sizes) else (low, level)
    return [min(max(high * w, least * size), most * size) for size, w in zip(sizes, weights, strict=True)]


def row_hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"), F.col("text"))


def _time(done: Column, drift: Column) -> Column:
    """When in training (0 to 1) a source with this drift has given the share `done` of its words."""
    start = 1 - drift
    curved = (F.sqrt(start * start + 4 * drift * done) - start) / (2 * drift)
    return F.when(F.abs(drift) < 1e-9, done).otherwise(curved)


def mix_plan(documents: DataFrame, cycle: tuple[Schedule, ...] = CYCLE, share: float = 1.5, least: float = 0.0, most: float = 2.0, key: str = "doc_id") -> DataFrame:
    """What the mix takes of each row of `documents` (key, source, text), in the order of training.

    Columns: key, source, size (words), source_size, target (both of its source),
    taken (words, repeats counted), times (when each pass over it starts) and
    row_hash (of key and text).
    Sources get the schedules of `cycle` in turn, in order of their names, NULL
    last. A source's taken words come to its target exactly: the document where
    the target ends gives only its first words in that pass. A NULL or empty text
    has size 0 and gives nothing; equal rows may get different shares, the same in
    every run; no documents give no rows. The driver holds a row for each source.
    """
    order = row_hash(key)
    sized = stored(documents.select(key, "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
                                    order.alias("order"), F.pmod(order, F.lit(SLOTS)).alias("slot")))
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    totals = sorted(((r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    schedules = [cycle[k % len(cycle)] for k in range(len(totals))]
    targets = source_targets([size for _, size in totals], [s.weight for s in schedules], share, least, most)
    rows = [(name, size, float(target), float(s.drift)) for (name, size), target, s in zip(totals, targets, schedules, strict=True)]
    sources = documents.sparkSession.createDataFrame(rows, "name string, source_size long, target double, drift double")

    before = F.sum("slot_size").over(Window.partitionBy("source").orderBy("slot")) - F.col("slot_size")
    starts = slots.select(F.col("source").alias("of"), F.col("slot").alias("part"), before.alias("slot_start"))
    within = F.sum("size").over(Window.partitionBy("source", "slot").orderBy("order", key, "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = (sized.withColumn("within", within)
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("part")))
            .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))))
    start = F.col("slot_start") + F.col("within")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    rest = F.round(F.col("target")) - full * F.col("source_size")
    taken = full * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    passes = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)
    times = F.transform(F.sequence(F.lit(0), passes.cast("int")), lambda k: _time(F.least((k * F.col("source_size") + F.col("start")) / F.col("target"), F.lit(1.0)), F.col("drift")))
    planned = laid.withColumns({"start": start, "taken": taken.cast("long")}).withColumn("times", F.when(passes > 0, F.slice(times, 1, passes.cast("int"))).otherwise(F.array().cast("array<double>")))
    return planned.select(key, "source", "size", "source_size", "target", "taken", "times", F.col("order").alias("row_hash")).orderBy(F.try_element_at("times", F.lit(1)).asc_nulls_last(), key)


def mix_documents(documents: DataFrame, key: str = "doc_id", **plan) -> DataFrame:
    """The mixed documents in the order of training, a row for each pass, with the columns of `documents`.

    A document is given whole in each of its passes; a last pass of under half its words is left out.
    Equal rows are read as one that has the passes of all.
    """
    plan_rows = mix_plan(documents, key=key, **plan).where("taken > 0")
    passes = F.slice("times", 1, F.round(F.col("taken") / F.col("size")).cast("int"))
    times = plan_rows.select(F.col("row_hash").alias("_hash"), F.explode(passes).alias("_time"))
    distinct = documents.withColumn("_hash", row_hash(key)).dropDuplicates(["_hash"])
    return distinct.join(times, "_hash").orderBy("_time", key).select(*documents.columns)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The share of every document in a mix of one and a half times the corpus, none taken more than twice."""
    return mix_plan(read_table(spark, base, "documents"))
