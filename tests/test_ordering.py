"""Blocked ordering helpers and the sliced watermark against direct computations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from regstream.operators.event_time import with_watermark
from regstream.operators.ordering import positions, previous_values


def test_positions_across_blocks(spark):
    values = random.Random(3).sample(range(-50, 500), 120)
    df = spark.createDataFrame([(v,) for v in values], "b bigint")
    expected = {v: i + 1 for i, v in enumerate(sorted(values))}
    for block in (1, 7, 64, 1 << 20):
        got = {r["b"]: r["position"] for r in positions(df, "b", block=block).collect()}
        assert got == expected


def test_previous_values_across_blocks(spark):
    rnd = random.Random(5)
    # A hot key (None) holds most rows; versions are sparse.
    rows = [(rnd.choice([None, None, None, "A", "B"]), v, rnd.randint(0, 9)) for v in rnd.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "k string, v bigint, x bigint")
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        prev = None
        for r in ordered:
            expected[(key, r[1])] = (prev[2] if prev else None, prev[1] if prev else None)
            prev = r
    for block in (1, 16, 1 << 20):
        got = {(r["k"], r["v"]): (r["prev_x"], r["prev_v"]) for r in previous_values(df, ["k"], "v", ["x"], block=block).collect()}
        assert got == expected


def test_sliced_watermark_with_bursts(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        # A third of the rows arrive in one burst with equal arrival times.
        arrival = base + (dt.timedelta(minutes=30) if i % 3 == 0 else dt.timedelta(minutes=rnd.randint(0, 5000)))
        event = arrival - dt.timedelta(hours=rnd.randint(0, 60))
        rows.append((i, arrival, event))
    df = spark.createDataFrame(rows, "i int, arrival_ts timestamp, registration_ts timestamp")
    expected = {}
    for i, a, e in rows:
        earlier = [x[2] for x in rows if x[1] < a]
        expected[i] = max(earlier) - dt.timedelta(days=1) if earlier else None
    for slices in (1, 3, 8, 50):
        got = {r["i"]: r["watermark"] for r in with_watermark(df, slices=slices).select("i", "watermark").collect()}
        got = {k: (v.replace(tzinfo=dt.timezone.utc) if v else None) for k, v in got.items()}
        assert got == expected
