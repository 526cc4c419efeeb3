"""Remaining registration jobs against plain-Python computations."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from regstream.plans import registrations
from tests import plain_rules as ref

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 3, 31, tzinfo=UTC)


def _utc(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    rows = []
    for r in pq.read_table(f"{base}/user_topic.parquet").to_pylist():
        p = ref.parse_registration(r["value"])
        p.update(partition=r["partition"], offset=r["offset"], arrival_ts=_utc(r["timestamp"]), value=r["value"], topic=r["topic"])
        rows.append(p)
    return base, rows


def test_recent_future_lateness(spark, case):
    base, rows = case
    recent = collections.Counter((r["partition"], r["offset"]) for r in rows
                                 if r["registration_ts"] and r["registration_ts"] >= AS_OF - dt.timedelta(days=1))
    assert collections.Counter((r[0], r[1]) for r in registrations.recent_registrations(spark, base).collect()) == recent
    future = {(r["partition"], r["offset"]) for r in rows
              if r["registration_ts"] and r["registration_ts"] > r["arrival_ts"] + dt.timedelta(hours=1)}
    assert {(r[0], r[1]) for r in registrations.future_registrations(spark, base).collect()} == future

    def bucket(r):
        if r["registration_ts"] is None:
            return "no_time"
        d = r["arrival_ts"] - r["registration_ts"]
        if d < dt.timedelta(0):
            return "future"
        for limit, name in ((dt.timedelta(minutes=1), "under_1m"), (dt.timedelta(hours=1), "under_1h"), (dt.timedelta(days=1), "under_24h")):
            if d < limit:
                return name
        return "over_24h"
    want = collections.Counter((r["arrival_ts"].date(), bucket(r)) for r in rows)
    assert {(r[0], r[1]): r[2] for r in registrations.registration_lateness(spark, base).collect()} == dict(want)


def test_duplicates_and_profile(spark, case):
    base, rows = case
    groups = collections.defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            groups[r["id"]].append(r)
    want = {i: (len(g), len({bytes(r["value"]) for r in g}), len({r["country"] for r in g if r["country"] is not None}),
                min(r["arrival_ts"] for r in g), max(r["arrival_ts"] for r in g)) for i, g in groups.items() if len(g) >= 2}
    got = {r[0]: (r[1], r[2], r[3], _utc(r[4]), _utc(r[5])) for r in registrations.duplicate_registrations(spark, base).collect()}
    assert got == want
    first = {}
    for r in rows:
        k = r["id"]
        if k not in first or (r["arrival_ts"], r["partition"], r["offset"]) < (first[k]["arrival_ts"], first[k]["partition"], first[k]["offset"]):
            first[k] = r
    kept = list(first.values())
    ts = [r["registration_ts"] for r in kept if r["registration_ts"]]
    sal = [r["salary"] for r in kept if r["salary"] is not None]
    prof = registrations.registration_profile(spark, base).collect()[0]
    assert tuple(_utc(v) for v in prof) == (sum(r["id"] is not None for r in kept), min(ts), max(ts), min(sal), max(sal))


def test_parse_errors(spark, case, scratch):
    base, rows = case
    def reason(r):
        if r["value"] is None:
            return "null_value"
        if len(r["value"]) == 0:
            return "empty"
        if r["raw_text"] is None:
            return "invalid_utf8"
        if ref.json_object(r["raw_text"]) is None:
            return "not_json"
        if r["id"] is None:
            return "no_id"
        if r["registration_dttm"] is None:
            return "bad_time"
        return None
    want = {(r["partition"], r["offset"]): (reason(r), r["raw_text"]) for r in rows if reason(r)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in registrations.registration_parse_errors(spark, base, out=scratch).collect()}
    assert got == want


def test_charset_diff(spark, case):
    base, rows = case
    want = {}
    for r in rows:
        v = r["value"]
        if v is None or not any(b >= 0x80 for b in bytes(v)):
            continue
        latin = ref.json_object(bytes(v).decode("latin-1"))
        want[(r["partition"], r["offset"])] = (r["raw_text"] is not None, r["country"], ref.typed(latin, "country", "string"))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in registrations.registration_charset_diff(spark, base).collect()}
    assert got == want


def test_approx_distinct_within_error(spark, case):
    base, rows = case
    exact = collections.defaultdict(set)
    for r in rows:
        if r["id"] is not None:
            exact[r["country"]].add(r["id"])
    got = {r[0]: r[1] for r in registrations.approx_distinct_registrants_by_country(spark, base).collect()}
    assert set(got) == set(exact)
    for c, ids in exact.items():
        assert abs(got[c] - len(ids)) <= 0.05 * len(ids) + 1


def test_approx_daily_matches_exact_pairs(spark, data_dir):
    from regstream.operators import event_time
    from pyspark.sql import functions as F

    base = f"{data_dir}/sf0.01"
    eligible = event_time.on_time(registrations.registrations(spark, base)).filter(F.col("id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in eligible.groupBy(
        F.date_trunc("day", "registration_ts"), "country").agg(F.count_distinct("id")).collect()}
    got = {(r[0], r[2]): r[3] for r in registrations.approx_distinct_registrants_daily(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n + 1 for k, n in exact.items())
