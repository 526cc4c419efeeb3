"""Progress-log tables against a plain-Python reading of the landed JSON events."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from regstream.plans import progress
from tests import plain_rules as ref

UTC = dt.timezone.utc


def _utc(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    return v


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    log = [{k: _utc(v) for k, v in r.items()} for r in pq.read_table(f"{base}/progress_log.parquet").to_pylist()]
    rows = {}
    for r in sorted(log, key=lambda r: r["logged_at"]):
        e = ref.json_object(r["payload"])
        if e is None or _str(e.get("id")) is None or _str(e.get("runId")) is None or _int(e.get("batchId")) is None:
            continue
        rows.setdefault((e["id"], e["runId"], e["batchId"]), e)
    return base, log, rows


def test_batch_table(spark, case):
    base, _, rows = case
    expected = {}
    for key, e in rows.items():
        ops = e.get("stateOperators") or []
        totals = [_int(o.get("numRowsTotal")) for o in ops if _int(o.get("numRowsTotal")) is not None]
        expected[key] = (
            _str(e.get("name")), ref.iso(e.get("timestamp")), _int(e.get("batchDuration")), _int(e.get("numInputRows")),
            _int((e.get("durationMs") or {}).get("triggerExecution")), len(ops), sum(totals) if totals else None,
            _str((e.get("sink") or {}).get("description")),
        )
    got = {(r["query_id"], r["run_id"], r["batch_id"]): (r["name"], _utc(r["event_ts"]), r["batch_duration_ms"], r["num_input_rows"],
            r["trigger_execution_ms"], r["n_state_operators"], r["state_rows_total"], r["sink"])
           for r in progress.stream_progress(spark, base).collect()}
    assert got == expected


def test_summary_and_terminations(spark, case):
    base, log, rows = case
    ends = collections.defaultdict(list)
    for r in log:
        e = ref.json_object(r["payload"])
        if r["event_type"] == "QueryTerminatedEvent" and e and _str(e.get("id")) and _str(e.get("runId")):
            ends[(e["id"], e["runId"])].append((r["logged_at"], e.get("exception")))
    got_ends = {(r[0], r[1]): (r[2], r[3], _utc(r[4])) for r in progress.query_terminations(spark, base).collect()}
    assert got_ends == {k: (any(x is not None for _, x in v), max((x for _, x in v if x is not None), default=None), min(t for t, _ in v))
                        for k, v in ends.items()}
    runs = collections.defaultdict(list)
    for (q, run, b), e in rows.items():
        runs[(q, run)].append((b, e))
    got = {(r["query_id"], r["run_id"]): r for r in progress.stream_progress_summary(spark, base).collect()}
    assert set(got) == set(runs)
    for key, items in runs.items():
        r = got[key]
        names = [_str(e.get("name")) for _, e in items if _str(e.get("name"))]
        assert r["n_batches"] == len(items)
        assert (r["min_batch_id"], r["max_batch_id"]) == (min(b for b, _ in items), max(b for b, _ in items))
        inputs = [_int(e.get("numInputRows")) for _, e in items if _int(e.get("numInputRows")) is not None]
        assert r["total_input_rows"] == (sum(inputs) if inputs else None)
        assert r["name"] == (max(names) if names else None)
        failed = None if key not in ends else any(x is not None for _, x in ends[key])
        assert r["failed"] == failed


def test_state_operators_and_dedup_growth(spark, case):
    base, _, rows = case
    expected = {}
    growth = collections.defaultdict(list)
    for (q, run, b), e in rows.items():
        for i, o in enumerate(e.get("stateOperators") or []):
            expected[(q, run, b, i)] = (o.get("operatorName"), o.get("numRowsTotal"), o.get("numRowsUpdated"), o.get("numRowsRemoved"),
                                        o.get("numRowsDroppedByWatermark"), o.get("memoryUsedBytes"))
            if (o.get("operatorName") or "").startswith("dedupe"):
                growth[(q, run, o["operatorName"])].append((b, o))
    got = {(r[0], r[1], r[2], r[3]): tuple(r[4:]) for r in progress.state_operator_metrics(spark, base).collect()}
    assert got == expected
    got_growth = {(r[0], r[1], r[2]): tuple(r[3:]) for r in progress.dedup_state_growth(spark, base).collect()}
    want = {}
    for key, items in growth.items():
        items.sort(key=lambda x: x[0])
        removed = [o.get("numRowsRemoved") for _, o in items if o.get("numRowsRemoved") is not None]
        want[key] = (len({b for b, _ in items}), items[0][1].get("numRowsTotal"), items[-1][1].get("numRowsTotal"),
                     max(o.get("numRowsTotal") for _, o in items), sum(removed) if removed else None,
                     max(o.get("memoryUsedBytes") for _, o in items))
    assert got_growth == want


def test_source_offsets_and_lag(spark, case):
    base, _, rows = case
    expected = {}
    for (q, run, b), e in rows.items():
        for i, s in enumerate(e.get("sources") or []):
            end = s.get("endOffset")
            if not isinstance(end, dict):
                continue
            for topic, parts in end.items():
                if not isinstance(parts, dict):
                    continue
                for p, off in parts.items():
                    start = ((s.get("startOffset") or {}).get(topic) or {}).get(p)
                    latest = ((s.get("latestOffset") or {}).get(topic) or {}).get(p)
                    expected[(q, run, b, i, topic, int(p))] = (s.get("description"), start, off, latest,
                                                               off - start if start is not None else None, ref.iso(e.get("timestamp")))
    got = {(r[0], r[1], r[2], r[3], r[5], r[6]): (r[4], r[7], r[8], r[9], r[10]) for r in progress.source_offsets(spark, base).collect()}
    assert got == {k: v[:5] for k, v in expected.items()}
    best = {}
    for k, v in expected.items():
        q, run, b = k[0], k[1], k[2]
        order = (b, v[5] or dt.datetime.min.replace(tzinfo=UTC), run)
        if q not in best or order > best[q]:
            best[q] = order
    want = {}
    for k, v in expected.items():
        q, run, b, _, topic, p = k
        if (b, run) == (best[q][0], best[q][2]):
            want[(q, topic, p)] = (b, v[2], v[3], v[3] - v[2] if v[3] is not None else None)
    got_lag = {(r[0], r[1], r[2]): tuple(r[3:]) for r in progress.source_lag_latest(spark, base).collect()}
    assert got_lag == want


def test_slow_replayed_event_time(spark, case):
    base, _, rows = case
    slow = {k for k, e in rows.items() if (_int(e.get("batchDuration")) or 0) > 10_000}
    assert {(r[0], r[1], r[2]) for r in progress.slow_batches(spark, base).collect()} == slow
    by_batch = collections.defaultdict(list)
    for (q, run, b), e in rows.items():
        by_batch[(q, b)].append((run, e))
    want = {k: (len({r for r, _ in v}), len({_int(e.get("numInputRows")) for _, e in v}) == 1)
            for k, v in by_batch.items() if len({r for r, _ in v}) >= 2}
    got = {(r[0], r[1]): (r[2], r[5]) for r in progress.replayed_batches(spark, base).collect()}
    assert got == want
    et = {k: tuple(ref.iso((e["eventTime"] or {}).get(f)) for f in ("min", "max", "watermark"))
          for k, e in rows.items() if isinstance(e.get("eventTime"), dict)}
    got_et = {(r[0], r[1], r[2]): (_utc(r[4]), _utc(r[5]), _utc(r[6])) for r in progress.event_time_progress(spark, base).collect()}
    assert got_et == et
