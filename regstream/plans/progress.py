"""Jobs over landed streaming progress events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regstream.operators import progress
from regstream.sources.tables import read_progress_log

# DuckDB restatement of the progress rows: object payloads with text id and runId and an
# integer batchId, one per (id, runId, batchId), the first landed.
PROGRESS_ROWS_SQL = """
WITH events AS (
  SELECT logged_at, event_type, payload FROM progress_log
  WHERE coalesce(try(json_type(payload)) = 'OBJECT', false)
)
SELECT logged_at, payload,
       try(json_extract_string(payload, '$.id')) AS query_id, try(json_extract_string(payload, '$.runId')) AS run_id,
       try(json_extract_string(payload, '$.batchId'))::BIGINT AS batch_id
FROM events
WHERE try(json_type(payload, '$.id')) = 'VARCHAR' AND try(json_type(payload, '$.runId')) = 'VARCHAR'
  AND try(json_type(payload, '$.batchId')) IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY query_id, run_id, batch_id ORDER BY logged_at) = 1
"""

STREAM_PROGRESS_SQL = f"""
SELECT query_id, run_id,
  CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS name,
  batch_id,
  try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS event_ts,
  try_cast(json_extract_string(payload, '$.batchDuration') AS BIGINT) AS batch_duration_ms,
  try_cast(json_extract_string(payload, '$.numInputRows') AS BIGINT) AS num_input_rows,
  try_cast(json_extract_string(payload, '$.inputRowsPerSecond') AS DOUBLE) AS input_rows_per_second,
  try_cast(json_extract_string(payload, '$.processedRowsPerSecond') AS DOUBLE) AS processed_rows_per_second,
  try_cast(json_extract_string(payload, '$.durationMs.triggerExecution') AS BIGINT) AS trigger_execution_ms,
  coalesce(json_array_length(payload, '$.stateOperators'), 0)::INTEGER AS n_state_operators,
  list_sum(list_transform(from_json(json_extract(payload, '$.stateOperators'), '[{{"numRowsTotal": "BIGINT"}}]'),
                          lambda x: x.numRowsTotal)) AS state_rows_total,
  json_extract_string(payload, '$.sink.description') AS sink
FROM ({PROGRESS_ROWS_SQL})
"""

SLOW_BATCHES_SQL = f"""
SELECT query_id, run_id, batch_id, batch_duration_ms, num_input_rows, event_ts
FROM ({STREAM_PROGRESS_SQL}) WHERE batch_duration_ms > 10000
"""

QUERY_TERMINATIONS_SQL = """
WITH objects AS (
  SELECT logged_at, CASE WHEN coalesce(try(json_type(payload)) = 'OBJECT', false) THEN payload END AS payload
  FROM progress_log WHERE event_type = 'QueryTerminatedEvent'
), ends AS (
  SELECT logged_at, json_extract_string(payload, '$.id') AS query_id, json_extract_string(payload, '$.runId') AS run_id,
         CASE WHEN json_type(payload, '$.exception') = 'VARCHAR' THEN json_extract_string(payload, '$.exception') END AS exception
  FROM objects
  WHERE json_type(payload, '$.id') = 'VARCHAR' AND json_type(payload, '$.runId') = 'VARCHAR'
)
SELECT query_id, run_id, bool_or(exception IS NOT NULL) AS failed, max(exception) AS exception, min(logged_at) AS terminated_at
FROM ends GROUP BY ALL
"""

REPLAYED_BATCHES_SQL = f"""
SELECT query_id, batch_id, count(DISTINCT run_id) AS n_runs, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT coalesce(num_input_rows::VARCHAR, 'null')) = 1 AS same_input
FROM ({STREAM_PROGRESS_SQL}) GROUP BY ALL HAVING count(DISTINCT run_id) >= 2
"""


EVENT_TIME_PROGRESS_SQL = f"""
SELECT query_id, run_id, batch_id,
  try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS event_ts,
  try_cast(json_extract_string(payload, '$.eventTime.min') AS TIMESTAMPTZ) AS event_time_min,
  try_cast(json_extract_string(payload, '$.eventTime.max') AS TIMESTAMPTZ) AS event_time_max,
  try_cast(json_extract_string(payload, '$.eventTime.watermark') AS TIMESTAMPTZ) AS watermark
FROM ({PROGRESS_ROWS_SQL}) WHERE json_type(payload, '$.eventTime') = 'OBJECT'
"""

STATE_OPERATOR_METRICS_SQL = f"""
WITH ops AS (
  SELECT query_id, run_id, batch_id,
    from_json(json_extract(payload, '$.stateOperators'),
      '[{{"operatorName": "VARCHAR", "numRowsTotal": "BIGINT", "numRowsUpdated": "BIGINT", "numRowsRemoved": "BIGINT",
         "numRowsDroppedByWatermark": "BIGINT", "memoryUsedBytes": "BIGINT"}}]') AS list
  FROM ({PROGRESS_ROWS_SQL}) WHERE json_type(payload, '$.stateOperators') = 'ARRAY'
), flat AS (
  SELECT query_id, run_id, batch_id, unnest(list) AS op, generate_subscripts(list, 1) AS i FROM ops
)
SELECT query_id, run_id, batch_id, (i - 1)::INTEGER AS operator_index, op.operatorName AS operator_name,
       op.numRowsTotal AS num_rows_total, op.numRowsUpdated AS num_rows_updated, op.numRowsRemoved AS num_rows_removed,
       op.numRowsDroppedByWatermark AS num_rows_dropped_by_watermark, op.memoryUsedBytes AS memory_used_bytes
FROM flat
"""


DEDUP_STATE_GROWTH_SQL = f"""
SELECT query_id, run_id, operator_name, count(DISTINCT batch_id) AS n_batches,
       arg_min(num_rows_total, batch_id) AS first_rows_total, arg_max(num_rows_total, batch_id) AS last_rows_total,
       max(num_rows_total) AS max_rows_total, sum(num_rows_removed) AS total_rows_removed,
       max(memory_used_bytes) AS max_memory_used_bytes
FROM ({STATE_OPERATOR_METRICS_SQL}) WHERE starts_with(operator_name, 'dedupe') GROUP BY ALL
"""

STREAM_PROGRESS_SUMMARY_SQL = f"""
WITH runs AS (
  SELECT query_id, run_id, max(name) AS name, count(*) AS n_batches, min(batch_id) AS min_batch_id,
         max(batch_id) AS max_batch_id, sum(num_input_rows) AS total_input_rows,
         max(batch_duration_ms) AS max_batch_duration_ms, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
  FROM ({STREAM_PROGRESS_SQL}) GROUP BY ALL
)
SELECT r.*, t.failed FROM runs r
LEFT JOIN ({QUERY_TERMINATIONS_SQL}) t ON r.query_id = t.query_id AND r.run_id = t.run_id
"""

SOURCE_OFFSETS_TIMED_SQL = f"""
WITH sources AS (
  SELECT query_id, run_id, batch_id, try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS event_ts, unnest(from_json(json_extract(payload, '$.sources'), '["JSON"]')) AS s,
         generate_subscripts(from_json(json_extract(payload, '$.sources'), '["JSON"]'), 1) - 1 AS source_index
  FROM ({PROGRESS_ROWS_SQL}) WHERE json_type(payload, '$.sources') = 'ARRAY'
), topics AS (
  SELECT *, unnest(json_keys(json_extract(s, '$.endOffset'))) AS topic
  FROM sources WHERE json_type(s, '$.endOffset') = 'OBJECT'
), parts AS (
  SELECT *, json_extract(s, '$.endOffset."' || topic || '"') AS ends FROM topics
), flat AS (
  SELECT *, unnest(json_keys(ends)) AS pkey FROM parts WHERE json_type(ends) = 'OBJECT'
)
SELECT query_id, run_id, batch_id, source_index::INTEGER AS source_index,
  json_extract_string(s, '$.description') AS source_description, topic, pkey::INTEGER AS "partition",
  try_cast(json_extract_string(s, '$.startOffset."' || topic || '"."' || pkey || '"') AS BIGINT) AS start_offset,
  try_cast(json_extract_string(ends, '$."' || pkey || '"') AS BIGINT) AS end_offset,
  try_cast(json_extract_string(s, '$.latestOffset."' || topic || '"."' || pkey || '"') AS BIGINT) AS latest_offset,
  try_cast(json_extract_string(ends, '$."' || pkey || '"') AS BIGINT)
    - try_cast(json_extract_string(s, '$.startOffset."' || topic || '"."' || pkey || '"') AS BIGINT) AS n_offsets,
  event_ts
FROM flat
"""

SOURCE_OFFSETS_SQL = f"""
SELECT query_id, run_id, batch_id, source_index, source_description, topic, "partition", start_offset, end_offset,
       latest_offset, n_offsets
FROM ({SOURCE_OFFSETS_TIMED_SQL})
"""

SOURCE_LAG_LATEST_SQL = f"""
WITH offsets AS (SELECT * FROM ({SOURCE_OFFSETS_TIMED_SQL})), chosen AS (
  SELECT DISTINCT query_id, first_value(run_id) OVER w AS run_id, first_value(batch_id) OVER w AS batch_id
  FROM offsets
  WINDOW w AS (PARTITION BY query_id ORDER BY batch_id DESC, event_ts DESC NULLS LAST, run_id DESC)
)
SELECT o.query_id, o.topic, o."partition", o.batch_id, o.end_offset, o.latest_offset,
       o.latest_offset - o.end_offset AS lag
FROM offsets o JOIN chosen c ON o.query_id = c.query_id AND o.run_id = c.run_id AND o.batch_id = c.batch_id
QUALIFY row_number() OVER (PARTITION BY o.query_id, o.topic, o."partition" ORDER BY o.source_index DESC) = 1
"""


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_progress_log(spark, base)


def stream_progress(spark: SparkSession, base: str) -> DataFrame:
    """One row per micro-batch of every landed progress event."""
    return progress.batch_table(_log(spark, base))


def stream_progress_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per run of each streaming query."""
    return progress.run_summary(_log(spark, base))


def state_operator_metrics(spark: SparkSession, base: str) -> DataFrame:
    """State-operator metrics of every micro-batch, one row per operator."""
    return progress.state_operators(_log(spark, base))


def source_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Per-partition topic offsets read by every micro-batch."""
    return progress.source_offsets(_log(spark, base)).drop("event_ts")


def source_lag_latest(spark: SparkSession, base: str) -> DataFrame:
    """Consumer lag per query, topic and partition at each query's latest micro-batch."""
    return progress.latest_lag(progress.source_offsets(_log(spark, base)))


def slow_batches(spark: SparkSession, base: str, interval_ms: int = 10_000) -> DataFrame:
    """Micro-batches that took longer than the trigger interval."""
    return progress.slow_batches(_log(spark, base), interval_ms)


def replayed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Micro-batch ids a restarted query ran again."""
    return progress.replayed_batches(_log(spark, base))


def query_terminations(spark: SparkSession, base: str) -> DataFrame:
    """Query stops, marking those that ended with an error."""
    return progress.terminations(_log(spark, base))


def event_time_progress(spark: SparkSession, base: str) -> DataFrame:
    """Event-time range and watermark reported by each micro-batch."""
    return progress.event_time_rows(_log(spark, base))


def dedup_state_growth(spark: SparkSession, base: str) -> DataFrame:
    """Growth of each query run's deduplication state."""
    return progress.dedup_state_growth(_log(spark, base))
