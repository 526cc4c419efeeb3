"""Event-time queries against sequential, row-by-row restatements of their rules."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from regstream.plans import registrations
from tests import plain_rules as ref

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 3, 31, tzinfo=UTC)
DAY = dt.timedelta(days=1)
HOUR = dt.timedelta(hours=1)


def _utc(value):
    if value is None:
        return None
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    rows = []
    for r in pq.read_table(f"{base}/user_topic.parquet").to_pylist():
        parsed = ref.parse_registration(r["value"])
        parsed.update(partition=r["partition"], offset=r["offset"], arrival_ts=_utc(r["timestamp"]))
        rows.append(parsed)
    return base, rows


def _arrival(r):
    return (r["arrival_ts"], r["partition"], r["offset"])


def _first_per_id(rows):
    best = {}
    for r in rows:
        if r["id"] not in best or _arrival(r) < _arrival(best[r["id"]]):
            best[r["id"]] = r
    return best


def _late_rows(rows):
    candidates = [r for r in rows if r["registration_ts"] is not None and r["registration_ts"] <= r["arrival_ts"] + HOUR]
    candidates.sort(key=lambda r: r["arrival_ts"])
    late, on_time = {}, []
    seen_max, i = None, 0
    while i < len(candidates):
        j = i
        while j < len(candidates) and candidates[j]["arrival_ts"] == candidates[i]["arrival_ts"]:
            j += 1
        group = candidates[i:j]
        mark = seen_max - DAY if seen_max is not None else None
        for r in group:
            if mark is not None and r["registration_ts"] < mark:
                late[(r["partition"], r["offset"])] = mark
            else:
                on_time.append(r)
        top = max(r["registration_ts"] for r in group)
        seen_max = top if seen_max is None else max(seen_max, top)
        i = j
    return late, on_time


def _day(ts):
    return dt.datetime(ts.year, ts.month, ts.day, tzinfo=UTC)


def test_late_registrations(spark, case):
    base, rows = case
    late, _ = _late_rows(rows)
    got = {(r["partition"], r["offset"]): _utc(r["watermark"]) for r in registrations.late_registrations(spark, base).collect()}
    assert got == late


def _trailing(rows, as_of):
    q = [r for r in rows if r["id"] is not None and r["registration_ts"] is not None
         and r["arrival_ts"] <= as_of and as_of - DAY <= r["registration_ts"] <= as_of]
    return collections.Counter(r["country"] for r in _first_per_id(q).values())


def test_deduplicated_registrations(spark, case):
    base, rows = case
    expected = {i: (r["partition"], r["offset"]) for i, r in _first_per_id(rows).items()}
    got = {r["id"]: (r["partition"], r["offset"]) for r in registrations.deduplicated_registrations(spark, base).collect()}
    assert got == expected
