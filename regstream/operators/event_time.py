"""Event-time operators: horizons, watermarks, late and future rows, windowed counts.

These are the bounded (batch) forms of the streaming semantics. They are
exact for any input and are also what each micro-batch of the streaming jobs
applies to its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstream.functions.text import duration_micros, floor_time, timestamp_literal
from regstream.operators.dedup import count_rows, first_arrival

HOUR = 3_600_000_000
DAY = 86_400_000_000


def _ts(value) -> Column:
    return value if isinstance(value, Column) else timestamp_literal(value)


def recent(df: DataFrame, ts: str, as_of, horizon="24 hours") -> DataFrame:
    """Rows with `ts >= as_of - horizon`: inclusive bound, later-than-as_of rows kept, NULL times dropped."""
    cutoff = F.timestamp_micros(F.unix_micros(_ts(as_of)) - F.lit(duration_micros(horizon)))
    return df.filter(F.col(ts) >= cutoff)


def within(df: DataFrame, ts: str, start: Column, end: Column) -> DataFrame:
    """Rows with start <= ts <= end."""
    return df.filter((F.col(ts) >= start) & (F.col(ts) <= end))


def is_future(event_ts: str = "registration_ts", arrival_ts: str = "arrival_ts", tolerance="1 hour") -> Column:
    """True for rows dated more than `tolerance` after their arrival."""
    return F.unix_micros(F.col(event_ts)) > F.unix_micros(F.col(arrival_ts)) + F.lit(duration_micros(tolerance))


def watermark_candidates(df: DataFrame, event_ts="registration_ts", arrival_ts="arrival_ts", tolerance="1 hour") -> DataFrame:
    """Rows that may advance the watermark: a known event time no more than `tolerance` after arrival."""
    return df.filter(F.col(event_ts).isNotNull() & ~is_future(event_ts, arrival_ts, tolerance))


def with_watermark(
    candidates: DataFrame,
    event_ts: str = "registration_ts",
    arrival_ts: str = "arrival_ts",
    delay="24 hours",
    slices: int | None = None,
) -> DataFrame:
    """Add `watermark`: the greatest event time among rows that arrived strictly earlier, minus `delay`.

    This running maximum in arrival order is computed without a global sort.
    Approximate quantiles of arrival time (`slices` - 1 numbers, read once)
    cut the rows into balanced, ordered slices, so a burst of arrivals is
    spread over several slices while equal arrival times stay together. Each
    slice keeps its own running maximum, and a table with one row per slice
    supplies the maximum of all earlier slices.
    """
    spark = candidates.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = candidates.withColumn("_a", F.unix_micros(F.col(arrival_ts))).withColumn("_e", F.unix_micros(F.col(event_ts)))
    cuts = rows.agg(F.percentile_approx("_a", [i / slices for i in range(1, slices)], 10_000).alias("q")).first()["q"]
    bounds = F.array(*[F.lit(b) for b in sorted(set(cuts or []))]) if cuts else F.array().cast("array<bigint>")
    sliced = rows.withColumn("_s", F.size(F.filter(bounds, lambda b: b < F.col("_a"))))
    per_slice = sliced.groupBy("_s").agg(F.max("_e").alias("_smax"))
    earlier = per_slice.select(
        "_s",
        F.max("_smax").over(Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    in_slice = Window.partitionBy("_s").orderBy("_a").rangeBetween(Window.unboundedPreceding, -1)
    marked = sliced.withColumn("_ins", F.max("_e").over(in_slice)).join(earlier, "_s")
    seen = F.greatest(F.col("_prior"), F.col("_ins"))
    return marked.withColumn(
        "watermark", F.timestamp_micros(seen - F.lit(duration_micros(delay)))
    ).drop("_a", "_e", "_s", "_ins", "_prior")


def record_breaking(
    candidates: DataFrame, event_ts: str = "registration_ts", arrival_ts: str = "arrival_ts"
) -> DataFrame:
    """The candidates that raised the greatest event time when they arrived: event and arrival time.

    They decide every watermark. There is at most one for each event time, so
    they grow with the time that a stream covers, not with its rows.
    """
    earliest = candidates.groupBy(event_ts).agg(F.min(arrival_ts).alias(arrival_ts))
    seen = with_watermark(earliest, event_ts, arrival_ts, delay="0 seconds")
    return seen.filter(F.col("watermark").isNull() | (F.col(event_ts) > F.col("watermark"))).drop("watermark")


def on_time_by(
    candidates: DataFrame, records: DataFrame, event_ts="registration_ts", arrival_ts="arrival_ts", delay="24 hours"
) -> DataFrame:
    """The `candidates` that are not late, judged by the `record_breaking` ones of all messages, these included."""
    both = candidates.withColumn("_own", F.lit(True)).unionByName(records, allowMissingColumns=True)
    marked = with_watermark(both, event_ts, arrival_ts, delay).filter("_own")
    late = F.coalesce(F.col(event_ts) < F.col("watermark"), F.lit(False))
    return marked.filter(~late).select(*candidates.columns)


def split_late(
    df: DataFrame, event_ts="registration_ts", arrival_ts="arrival_ts", delay="24 hours", tolerance="1 hour"
) -> DataFrame:
    """Watermark candidates with `watermark` and `is_late` (event time strictly below the watermark)."""
    marked = with_watermark(watermark_candidates(df, event_ts, arrival_ts, tolerance), event_ts, arrival_ts, delay)
    return marked.withColumn("is_late", F.coalesce(F.col(event_ts) < F.col("watermark"), F.lit(False)))


def on_time(df: DataFrame, **kwargs) -> DataFrame:
    """Rows a watermark keeps: known event time, not dated in the future, not late."""
    return split_late(df, **kwargs).filter(~F.col("is_late")).drop("watermark", "is_late")


def daily_window(ts: str) -> list[Column]:
    """UTC day window of a timestamp as window_start and window_end."""
    start = floor_time(ts, DAY)
    return [start.alias("window_start"), F.timestamp_micros(F.unix_micros(start) + F.lit(DAY)).alias("window_end")]


def daily_counts(eligible: DataFrame, ts: str = "registration_ts", key: str = "id") -> DataFrame:
    """Per UTC day and country, the number of first-arriving messages per id among `eligible`."""
    winners = first_arrival(eligible.select(key, "arrival_ts", "partition", "offset", "country", ts), key)
    windowed = winners.select(*daily_window(ts), "country")
    return count_rows(windowed, ["window_start", "window_end", "country"])


def trailing_counts(parsed: DataFrame, as_of, horizon="24 hours", ts="registration_ts") -> DataFrame:
    """Distinct ids per country over [as_of - horizon, as_of], from messages arrived by as_of.

    An id is counted once, in the country of its first-arriving qualifying message.
    Expiry is evaluated at read time, so an idle stream still answers correctly.
    """
    end = _ts(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(duration_micros(horizon)))
    qualifying = within(parsed, ts, start, end).filter(
        (F.col("arrival_ts") <= end) & F.col("id").isNotNull()
    )
    winners = first_arrival(qualifying.select("id", "arrival_ts", "partition", "offset", "country"), "id")
    return count_rows(winners, "country", "n_registrations")


def sliding_counts(
    parsed: DataFrame, first_as_of, last_as_of, step="1 hour", horizon="24 hours", ts="registration_ts"
) -> DataFrame:
    """`trailing_counts` at every `step` from `first_as_of` to `last_as_of`, in one pass.

    A message qualifies for the as_of values at or after both its arrival and its
    event time and no more than `horizon` after its event time, so each message
    is expanded to at most horizon/step + 1 as_of values (a bounded fan-out,
    never pairs of messages). Then the first-arriving message per (as_of, id)
    picks the country.
    """
    step_us, horizon_us = duration_micros(step), duration_micros(horizon)
    lo, hi = F.unix_micros(_ts(first_as_of)), F.unix_micros(_ts(last_as_of))

    def ceil_step(us: Column) -> Column:
        return F.ceil((us - lo) / F.lit(step_us)) * F.lit(step_us) + lo

    def floor_step(us: Column) -> Column:
        return F.floor((us - lo) / F.lit(step_us)) * F.lit(step_us) + lo

    e = F.unix_micros(F.col(ts))
    a = F.unix_micros(F.col("arrival_ts"))
    first = F.greatest(ceil_step(e), ceil_step(a), lo)
    last = F.least(floor_step(e + F.lit(horizon_us)), hi)
    rows = parsed.filter(F.col("id").isNotNull() & F.col(ts).isNotNull()).select(
        "id", "arrival_ts", "partition", "offset", "country", first.alias("_first"), last.alias("_last")
    ).filter(F.col("_first") <= F.col("_last"))
    expanded = rows.select(
        F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(step_us))).alias("_as_of"),
        "id",
        "arrival_ts",
        "partition",
        "offset",
        "country",
    )
    winners = first_arrival(expanded, ["_as_of", "id"])
    counted = count_rows(winners.select(F.timestamp_micros("_as_of").alias("as_of"), "country"), ["as_of", "country"], "n_registrations")
    return counted
