"""Daily counts of messages (made up for the test) that are read in any order, against counts of all at once."""

import datetime as dt
import random

import pytest

from regstream.operators import event_time
from regstream.streaming.daily import MESSAGE, DailyCountSink

START = dt.datetime(2025, 3, 1)


def messages(rng, n=160):
    rows = []
    for offset in range(n):
        arrival = START + dt.timedelta(minutes=40 * offset + rng.randint(0, 30))
        event = arrival - dt.timedelta(hours=rng.choice([0, 0, 0, 1, 5, 23, 26, 40, 80]), minutes=rng.randint(0, 59))
        if rng.random() < 0.03:
            event = arrival + dt.timedelta(hours=2)
        rows.append((rng.choice([None, *range(60)]), arrival, offset % 3, offset, rng.choice(["A", "B", "", None]), None if rng.random() < 0.03 else event))
    return rows


def as_rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_cut_gives_the_same_counts(spark, scratch, seed):
    rng = random.Random(seed)
    rows = messages(rng)
    whole = spark.createDataFrame(rows, MESSAGE)
    want = as_rows(event_time.daily_counts(event_time.on_time(whole)))
    sink, left = DailyCountSink(scratch), {p: [r for r in rows if r[2] == p] for p in range(3)}
    for batch_id in range(4):
        taken = []
        for own in left.values():
            size = len(own) if batch_id == 3 else rng.choice([0, 10, 30])
            taken += own[:size]
            del own[:size]
        batch = spark.createDataFrame(taken, MESSAGE)
        sink(batch, batch_id)
        if batch_id == 2:
            sink(batch, batch_id)  # run again after a crash
    assert as_rows(sink.counts(spark)) == want
    eligible = event_time.on_time(whole).agg({"registration_ts": "max"}).first()[0]
    assert as_rows(sink.closed(spark)) == {r for r in want if r[1] <= eligible - dt.timedelta(hours=24)}


def test_changes_of_a_micro_batch_are_computed_once(spark, scratch, monkeypatch):
    kept, close_days = [], DailyCountSink._close_days

    def noted(self, spark, changes, *rest):
        kept.append(changes.is_cached)
        close_days(self, spark, changes, *rest)

    monkeypatch.setattr(DailyCountSink, "_close_days", noted)
    DailyCountSink(scratch)(spark.createDataFrame(messages(random.Random(3), 20), MESSAGE), 0)
    assert kept == [True]
