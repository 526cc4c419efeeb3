"""Each job against its DuckDB restatement over the same tables."""

import collections
import datetime as dt
import decimal
import math

import duckdb
import pytest

from regstream.plans import count_history, progress, registrations, user_history

UTC = dt.timezone.utc
TABLES = ["userdata", "user_topic", "sale_topic", "test_topic", "stored_counts", "count_batches", "progress_log"]

ORACLES = {
    "parsed_registrations": (registrations.parsed_registrations, registrations.PARSED_REGISTRATIONS_ORACLE),
    "recent_registrations": (registrations.recent_registrations, registrations.RECENT_REGISTRATIONS_SQL),
    "deduplicated_registrations": (registrations.deduplicated_registrations, registrations.DEDUPLICATED_REGISTRATIONS_SQL),
    "duplicate_registrations": (registrations.duplicate_registrations, registrations.DUPLICATE_REGISTRATIONS_SQL),
    "late_registrations": (registrations.late_registrations, registrations.LATE_REGISTRATIONS_SQL),
    "future_registrations": (registrations.future_registrations, registrations.FUTURE_REGISTRATIONS_SQL),
    "registration_lateness": (registrations.registration_lateness, registrations.REGISTRATION_LATENESS_SQL),
    "registration_profile": (registrations.registration_profile, registrations.REGISTRATION_PROFILE_SQL),
    "registration_parse_errors": (registrations.registration_parse_errors, registrations.REGISTRATION_PARSE_ERRORS_SQL),
    "user_history": (user_history.user_history, user_history.USER_HISTORY_SQL),
    "count_batch_rejections": (count_history.count_batch_rejections, count_history.COUNT_BATCH_REJECTIONS_SQL),
    "counts_batches_upserted": (count_history.counts_batches_upserted, count_history.COUNTS_BATCHES_UPSERTED_SQL),
    "counts_at_version": (count_history.counts_at_version, count_history.COUNTS_AT_VERSION_SQL),
    "count_batch_changes": (count_history.count_batch_changes, count_history.COUNT_BATCH_CHANGES_SQL),
    "counts_replica_from_changes": (count_history.counts_replica_from_changes, count_history.COUNTS_REPLICA_FROM_CHANGES_SQL),
    "stream_progress": (progress.stream_progress, progress.STREAM_PROGRESS_SQL),
    "slow_batches": (progress.slow_batches, progress.SLOW_BATCHES_SQL),
    "query_terminations": (progress.query_terminations, progress.QUERY_TERMINATIONS_SQL),
    "replayed_batches": (progress.replayed_batches, progress.REPLAYED_BATCHES_SQL),
    "event_time_progress": (progress.event_time_progress, progress.EVENT_TIME_PROGRESS_SQL),
    "state_operator_metrics": (progress.state_operator_metrics, progress.STATE_OPERATOR_METRICS_SQL),
    "dedup_state_growth": (progress.dedup_state_growth, progress.DEDUP_STATE_GROWTH_SQL),
    "stream_progress_summary": (progress.stream_progress_summary, progress.STREAM_PROGRESS_SUMMARY_SQL),
    "source_offsets": (progress.source_offsets, progress.SOURCE_OFFSETS_SQL),
    "source_lag_latest": (progress.source_lag_latest, progress.SOURCE_LAG_LATEST_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def con(request, data_dir):
    base = f"{data_dir}/{request.param}"
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        db.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield base, db
    db.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, con, name):
    base, db = con
    fn, sql = ORACLES[name]
    got = collections.Counter(tuple(_norm(v) for v in r) for r in fn(spark, base).collect())
    want = collections.Counter(tuple(_norm(v) for v in r) for r in db.execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
