"""Jobs over the registration topic: parse, land, quarantine, deduplicate, profile.

Each job takes the folder holding the tables (`base`) and returns a DataFrame.
Jobs that must write take an output folder, defaulting to a fresh folder under
the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstream.functions import schemas
from regstream.functions.payloads import parse_fields, parse_registrations, registration_problem, with_parsed
from regstream.functions.text import duration_micros, has_high_byte, iso_timestamp, latin1_text, to_second, utc_date, utf8_text
from regstream.operators import event_time
from regstream.operators.dedup import first_arrival
from regstream.operators.profile import profile
from regstream.sources.streams import stream_topic
from regstream.sources.tables import read_topic, spread
from regstream.streaming import runner, storage

TOPIC = "user_topic"
AS_OF = "2025-03-31T00:00:00Z"

# DuckDB restatement of the registration parse over the `user_topic` table, used
# by the SQL oracles of the registration and count jobs (session time zone UTC).
PARSED_REGISTRATIONS_SQL = r"""
WITH decoded AS (
  SELECT "partition", "offset", "timestamp" AS arrival_ts, value, topic,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS raw_text
  FROM user_topic
), objects AS (
  SELECT *, coalesce(try(json_type(raw_text)) = 'OBJECT', false) AS is_object,
         CASE WHEN coalesce(try(json_type(raw_text)) = 'OBJECT', false) THEN raw_text END AS obj_text
  FROM decoded
), fields AS (
  SELECT "partition", "offset", arrival_ts, value, topic, raw_text, is_object,
    CASE WHEN is_object AND json_type(obj_text, '$.registration_dttm') = 'VARCHAR'
         THEN json_extract_string(obj_text, '$.registration_dttm') END AS dttm_text,
    CASE WHEN is_object AND json_type(obj_text, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(obj_text, '$.id') AS BIGINT) END AS id,
    CASE WHEN is_object AND json_type(obj_text, '$.first_name') = 'VARCHAR' THEN json_extract_string(obj_text, '$.first_name') END AS first_name,
    CASE WHEN is_object AND json_type(obj_text, '$.last_name') = 'VARCHAR' THEN json_extract_string(obj_text, '$.last_name') END AS last_name,
    CASE WHEN is_object AND json_type(obj_text, '$.email') = 'VARCHAR' THEN json_extract_string(obj_text, '$.email') END AS email,
    CASE WHEN is_object AND json_type(obj_text, '$.gender') = 'VARCHAR' THEN json_extract_string(obj_text, '$.gender') END AS gender,
    CASE WHEN is_object AND json_type(obj_text, '$.ip_address') = 'VARCHAR' THEN json_extract_string(obj_text, '$.ip_address') END AS ip_address,
    CASE WHEN is_object AND json_type(obj_text, '$.cc') = 'VARCHAR' THEN json_extract_string(obj_text, '$.cc') END AS cc,
    CASE WHEN is_object AND json_type(obj_text, '$.country') = 'VARCHAR' THEN json_extract_string(obj_text, '$.country') END AS country,
    CASE WHEN is_object AND json_type(obj_text, '$.birthdate') = 'VARCHAR' THEN json_extract_string(obj_text, '$.birthdate') END AS birthdate,
    CASE WHEN is_object AND json_type(obj_text, '$.salary') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(obj_text, '$.salary') AS DOUBLE) END AS salary,
    CASE WHEN is_object AND json_type(obj_text, '$.title') = 'VARCHAR' THEN json_extract_string(obj_text, '$.title') END AS title,
    CASE WHEN is_object AND json_type(obj_text, '$.comments') = 'VARCHAR' THEN json_extract_string(obj_text, '$.comments') END AS comments
  FROM objects
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(dttm_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(dttm_text, '(Z|[+-]\d{2}:\d{2})$') THEN dttm_text ELSE dttm_text || 'Z' END AS TIMESTAMPTZ)
    END AS registration_dttm
  FROM fields
)
SELECT "partition", "offset", arrival_ts, value, topic, raw_text, is_object, registration_dttm, id, first_name, last_name,
       email, gender, ip_address, cc, country, birthdate, salary, title, comments,
       date_trunc('second', registration_dttm) AS registration_ts
FROM timed
"""

PARSED_REGISTRATIONS_ORACLE = f"""
SELECT "partition", "offset", arrival_ts, raw_text, registration_dttm, id, first_name, last_name, email, gender,
       ip_address, cc, country, birthdate, salary, title, comments, registration_ts
FROM ({PARSED_REGISTRATIONS_SQL})
"""

RECENT_REGISTRATIONS_SQL = f"""
SELECT "partition", "offset", id, country, registration_ts
FROM ({PARSED_REGISTRATIONS_SQL})
WHERE registration_ts >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
"""

DEDUPLICATED_REGISTRATIONS_SQL = f"""
SELECT id, "partition", "offset", country, registration_ts
FROM ({PARSED_REGISTRATIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, "partition", "offset") = 1
"""

DUPLICATE_REGISTRATIONS_SQL = f"""
SELECT id, count(*) AS n_messages, count(DISTINCT value) AS n_distinct_payloads,
       count(DISTINCT country) AS n_countries, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM ({PARSED_REGISTRATIONS_SQL})
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) >= 2
"""

LATE_REGISTRATIONS_SQL = f"""
WITH candidates AS (
  SELECT * FROM ({PARSED_REGISTRATIONS_SQL})
  WHERE registration_ts IS NOT NULL AND registration_ts <= arrival_ts + INTERVAL 1 HOUR
), marked AS (
  SELECT *, max(registration_ts) OVER (ORDER BY arrival_ts
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 24 HOUR AS watermark
  FROM candidates
)
SELECT "partition", "offset", id, registration_ts, arrival_ts, watermark
FROM marked
WHERE registration_ts < watermark
"""

FUTURE_REGISTRATIONS_SQL = f"""
SELECT "partition", "offset", id, country, registration_ts, arrival_ts
FROM ({PARSED_REGISTRATIONS_SQL})
WHERE registration_ts > arrival_ts + INTERVAL 1 HOUR
"""

REGISTRATION_LATENESS_SQL = f"""
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date,
  CASE WHEN registration_ts IS NULL THEN 'no_time'
       WHEN arrival_ts < registration_ts THEN 'future'
       WHEN arrival_ts - registration_ts < INTERVAL 1 MINUTE THEN 'under_1m'
       WHEN arrival_ts - registration_ts < INTERVAL 1 HOUR THEN 'under_1h'
       WHEN arrival_ts - registration_ts < INTERVAL 24 HOUR THEN 'under_24h'
       ELSE 'over_24h' END AS bucket,
  count(*) AS n_messages
FROM ({PARSED_REGISTRATIONS_SQL})
GROUP BY ALL
"""

REGISTRATION_PROFILE_SQL = f"""
WITH kept AS (
  SELECT id, registration_ts, salary
  FROM ({PARSED_REGISTRATIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, "partition", "offset") = 1
)
SELECT count(id) AS count_id, min(registration_ts) AS min_registration_ts, max(registration_ts) AS max_registration_ts,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM kept
"""

REGISTRATION_PARSE_ERRORS_SQL = f"""
WITH reasons AS (
  SELECT "partition", "offset", raw_text,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN raw_text IS NULL THEN 'invalid_utf8'
         WHEN NOT is_object THEN 'not_json'
         WHEN id IS NULL THEN 'no_id'
         WHEN registration_dttm IS NULL THEN 'bad_time' END AS reason
  FROM ({PARSED_REGISTRATIONS_SQL})
)
SELECT "partition", "offset", reason, raw_text FROM reasons WHERE reason IS NOT NULL
"""


def registrations(spark: SparkSession, base: str, keep=None, fields=None) -> DataFrame:
    """Every registration message parsed (bounded read of the topic); `fields` limits the parsed user fields."""
    return parse_registrations(spread(read_topic(spark, base, TOPIC)), keep=keep, fields=fields)


# The user fields most jobs need.
KEY_FIELDS = ["registration_dttm", "id", "country"]


def parsed_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Decode and parse every registration message into the typed user fields and an event time."""
    return registrations(spark, base)


def registration_landing(spark: SparkSession, base: str, out: str | None = None, bootstrap_servers=None, every: str | None = None, **limits) -> DataFrame:
    """Land the registration topic as a typed Parquet table, each message once.

    The stream starts at the earliest offset and writes through the exactly-once
    file sink; a restart on the same checkpoint resumes after the last committed
    batch, so no message is landed twice. Unparsed messages keep their raw text.
    """
    folder = out or storage.run_folder(spark, "registration_landing")
    stream = parse_registrations(stream_topic(spark, base, TOPIC, bootstrap_servers=bootstrap_servers, **limits))
    runner.run(runner.to_parquet(stream, f"{folder}/table", f"{folder}/checkpoint"), every)
    return spark.read.schema(stream.schema).parquet(f"{folder}/table")


def registration_problems(spark: SparkSession, base: str) -> DataFrame:
    parsed = registrations(spark, base, keep=["value", "is_object"], fields=["registration_dttm", "id"])
    return parsed.select(
        "partition", "offset", registration_problem(F.col("value"), F.col("raw_text"), F.col("is_object")).alias("reason"), "raw_text"
    )


def registration_parse_errors(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine registration messages that cannot be counted, with the first reason that applies."""
    folder = out or storage.run_folder(spark, "registration_quarantine")
    bad = registration_problems(spark, base).filter(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(folder)
    return spark.read.schema(bad.schema).parquet(folder)


def recovered(quarantined: DataFrame) -> DataFrame:
    """Repair quarantined messages (partition, offset, value, reason): with id, country and registration_ts, NULL where beyond repair.

    A value that is not UTF-8 is read as ISO-8859-1, and an id given as text of up
    to 18 digits as that number.
    """
    names = ["registration_dttm", "id", "country"]
    payload = T.StructType([schemas.REGISTRATION_PAYLOAD[name] for name in names])
    id_text = T.StructType([T.StructField("id", T.StringType())])
    rows = quarantined.withColumn("_text", F.coalesce(utf8_text("value"), latin1_text("value")))
    rows = with_parsed(with_parsed(rows, F.col("_text"), payload), F.col("_text"), id_text, "_as_text")
    number = F.when(F.col("_as_text.id").rlike(r"^[0-9]{1,18}\z"), F.col("_as_text.id").try_cast("long"))
    time = iso_timestamp(F.col("_payload.registration_dttm"))
    rows = rows.withColumn("id", F.coalesce("_payload.id", number)).withColumn("registration_ts", to_second(time))
    usable = F.col("id").isNotNull() & F.col("registration_ts").isNotNull()
    return rows.select(
        "partition", "offset", "value", "reason",
        *(F.when(usable, F.col(c)).alias(n) for c, n in (("id", "id"), ("_payload.country", "country"), ("registration_ts", "registration_ts"))),
    )


def registrations_recovered(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantined registration messages that can be counted once repaired.

    Usable messages are landed in `registrations/source=topic`, the recovered ones beside
    them in `source=recovered`, and the others stay in `quarantine/` with their reason. A
    rerun on the same `out` folder replaces all three, so that no message is landed twice.
    """
    folder = out or storage.run_folder(spark, "registrations_recovered")
    parsed = registrations(spark, base, keep=["value", "is_object"], fields=KEY_FIELDS)
    told = parsed.withColumn("reason", registration_problem(F.col("value"), F.col("raw_text"), F.col("is_object")))
    columns = ["partition", "offset", "reason", "id", "country", "registration_ts"]
    told.filter(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(f"{folder}/registrations/source=topic")
    repaired = recovered(told.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"))
    found = F.col("id").isNotNull()
    repaired.filter(found).select(*columns).write.mode("overwrite").parquet(f"{folder}/registrations/source=recovered")
    repaired.filter(~found).select("partition", "offset", "reason", "value").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/registrations/source=recovered")


def recent_registrations(spark: SparkSession, base: str, as_of=AS_OF, horizon="24 hours") -> DataFrame:
    """Registration messages whose event time is within `horizon` before `as_of` (later times kept)."""
    parsed = registrations(spark, base, fields=KEY_FIELDS)
    return event_time.recent(parsed, "registration_ts", as_of, horizon).select(
        "partition", "offset", "id", "country", "registration_ts"
    )


def deduplicated_registrations(spark: SparkSession, base: str, out: str | None = None, bootstrap_servers=None, every: str | None = None, **limits) -> DataFrame:
    """One registration message per user id, the first to arrive (all NULL ids are one key).

    Runs as a stream whose aggregation state (one row per id, kept under the
    checkpoint) holds each id's earliest message. That state is exact
    whatever order micro-batches arrive in, survives restarts, and is
    combined map-side, so a hot id never gathers all its messages in one task.
    Each micro-batch's changed ids are written to a folder keyed by batch id;
    the reader takes each id's row from its latest batch.
    """
    folder = out or storage.run_folder(spark, "deduplicated_registrations")
    parsed = parse_registrations(stream_topic(spark, base, TOPIC, bootstrap_servers=bootstrap_servers, **limits), fields=KEY_FIELDS)
    firsts = parsed.groupBy("id").agg(
        F.min(F.struct("arrival_ts", "partition", "offset", "country", "registration_ts")).alias("w")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", "w").write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
    runner.run(writer, every)
    log = spark.read.parquet(f"{folder}/changes")
    latest = log.groupBy("id").agg(F.max(F.struct("batch_id", "w")).alias("_l"))
    return latest.select(
        "id",
        F.col("_l.w.partition").alias("partition"),
        F.col("_l.w.offset").alias("offset"),
        F.col("_l.w.country").alias("country"),
        F.col("_l.w.registration_ts").alias("registration_ts"),
    )


def duplicate_registrations(spark: SparkSession, base: str) -> DataFrame:
    """User ids carried by two or more messages: payload and country variety, arrival range."""
    parsed = registrations(spark, base, keep=["value"], fields=["id", "country"]).filter(F.col("id").isNotNull())
    grouped = parsed.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.sha2("value", 256)).alias("n_distinct_payloads"),
        F.count_distinct("country").alias("n_countries"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return grouped.filter(F.col("n_messages") >= 2).select(
        "id",
        "n_messages",
        F.col("n_distinct_payloads").cast("bigint"),
        F.col("n_countries").cast("bigint"),
        "first_arrival",
        "last_arrival",
    )


def late_registrations(spark: SparkSession, base: str, delay="24 hours") -> DataFrame:
    """Messages a `delay` event-time watermark drops as late, with the watermark they met."""
    marked = event_time.split_late(registrations(spark, base, fields=KEY_FIELDS), delay=delay)
    return marked.filter(F.col("is_late")).select(
        "partition", "offset", "id", "registration_ts", "arrival_ts", "watermark"
    )


def future_registrations(spark: SparkSession, base: str, tolerance="1 hour") -> DataFrame:
    """Messages dated more than `tolerance` after they arrived (they would push a watermark forward)."""
    parsed = registrations(spark, base, fields=KEY_FIELDS)
    return parsed.filter(event_time.is_future(tolerance=tolerance)).select(
        "partition", "offset", "id", "country", "registration_ts", "arrival_ts"
    )


def registration_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Arrival delay buckets per arrival day: no_time, future, under_1m, under_1h, under_24h, over_24h."""
    parsed = registrations(spark, base, fields=["registration_dttm"])
    delay = F.unix_micros("arrival_ts") - F.unix_micros("registration_ts")
    bucket = (
        F.when(F.col("registration_ts").isNull(), F.lit("no_time"))
        .when(delay < 0, F.lit("future"))
        .when(delay < duration_micros("1 minute"), F.lit("under_1m"))
        .when(delay < duration_micros("1 hour"), F.lit("under_1h"))
        .when(delay < duration_micros("24 hours"), F.lit("under_24h"))
        .otherwise(F.lit("over_24h"))
    )
    return parsed.groupBy(utc_date("arrival_ts").alias("arrival_date"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def registration_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of the first-arriving message per id: id count, event-time and salary ranges."""
    parsed = registrations(spark, base, fields=["registration_dttm", "id", "salary"])
    kept = first_arrival(parsed.select("id", "arrival_ts", "partition", "offset", "registration_ts", "salary"), "id")
    return profile(kept, "id", ("registration_ts", "salary"))


def registration_charset_diff(spark: SparkSession, base: str) -> DataFrame:
    """Messages with non-ASCII bytes: is the value valid UTF-8, and its country read as UTF-8 vs Latin-1."""
    records = spread(read_topic(spark, base, TOPIC)).filter(has_high_byte("value"))
    only_country = T.StructType([schemas.REGISTRATION_PAYLOAD["country"]])
    utf8 = parse_registrations(records, keep=["value"], fields=["country"])
    return utf8.select(
        "partition",
        "offset",
        F.col("raw_text").isNotNull().alias("valid_utf8"),
        F.col("country").alias("country_utf8"),
        parse_fields(latin1_text("value"), only_country)["country"].alias("country_latin1"),
    )


def approx_distinct_registrants_by_country(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registering ids per country (HyperLogLog++, relative error about `rsd`)."""
    parsed = registrations(spark, base, fields=["id", "country"]).filter(F.col("id").isNotNull())
    return parsed.groupBy("country").agg(F.approx_count_distinct("id", rsd).alias("approx_n"))


SKETCHES = "window_start timestamp, window_end timestamp, country string, sketch binary"
RECORDS = "registration_ts timestamp, arrival_ts timestamp"


def approx_distinct_registrants_daily(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    lg_k: int = 14,
    delay="24 hours",
    bootstrap_servers=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming approximate distinct registering ids per UTC day and country under a watermark.

    Each micro-batch parses its messages, drops those dated over an hour after
    arrival and those late under a `delay` watermark (the greatest event time
    of messages that arrived earlier, in this or earlier micro-batches, minus
    the delay), and sketches the remaining ids per (day, country) with
    HyperLogLog (`hll_sketch_agg`, 2^lg_k buckets: about 0.8% relative error
    at the default). The batch's sketches are unioned into the stored ones
    (`hll_union_agg`), so state is one small sketch per day and country, never
    the ids themselves. The messages that raised the greatest event time are kept
    too, so a message read late is judged by what had arrived before it. Sketches
    can't give an id back: one that a message read later turns late stays in.
    Both are written as a version per micro-batch, keyed by batch id, and the
    checkpoint makes a restart continue with the next batch.
    """
    folder = out or storage.run_folder(spark, "approx_distinct_registrants_daily")
    sketch_root, record_root = f"{folder}/sketches", f"{folder}/records"
    empty_sketches = spark.createDataFrame([], SKETCHES)
    if not storage.list_versions(spark, sketch_root):
        storage.write_version(spark.createDataFrame([], RECORDS), record_root, 0)
        storage.write_version(empty_sketches, sketch_root, 0)

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prior_version = storage.latest_before(spark, sketch_root, version)
        before = storage.read_version(spark, record_root, prior_version, RECORDS)
        parsed = parse_registrations(spread(batch), fields=KEY_FIELDS)
        # Only what the sketches need is kept, not the messages' text.
        candidates = event_time.watermark_candidates(parsed).select("id", "country", "registration_ts", "arrival_ts").persist()
        try:
            seen = before.unionByName(candidates.select("registration_ts", "arrival_ts"))
            storage.write_version(event_time.record_breaking(seen), record_root, version)
            now = storage.read_version(spark, record_root, version, RECORDS)
            eligible = event_time.on_time_by(candidates, now, delay=delay).filter(F.col("id").isNotNull())
            fresh = eligible.groupBy(*event_time.daily_window("registration_ts"), "country").agg(
                F.hll_sketch_agg("id", lg_k).alias("sketch")
            )
            prior = storage.read_version(spark, sketch_root, prior_version, empty_sketches.schema)
            merged = prior.unionByName(fresh).groupBy("window_start", "window_end", "country").agg(
                F.hll_union_agg("sketch").alias("sketch")
            )
            storage.write_version(merged, sketch_root, version)
        finally:
            candidates.unpersist()

    records = stream_topic(
        spark, base, TOPIC, bootstrap_servers=bootstrap_servers, max_files_per_trigger=max_files_per_trigger
    )
    runner.run(records.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(process))
    sketches = storage.read_latest(spark, sketch_root, empty_sketches.schema)
    return sketches.select(
        "window_start", "window_end", "country", F.hll_sketch_estimate("sketch").alias("approx_n")
    )
