"""Small operators on rows built here, odd rows included."""

import datetime as dt
from regstream.streaming.runner import run, to_console


def test_console_sink_runs_each_micro_batch(spark, data_dir, scratch):
    from regstream.operators.topics import key_value_text
    from regstream.sources.streams import stream_topic

    stream = key_value_text(stream_topic(spark, f"{data_dir}/sf0.001", "test_topic"))
    query = run(to_console(stream, checkpoint=f"{scratch}/cp", rows=3))
    # The console output goes to Spark's own stdout; the commit log shows the batch completed.
    assert query.lastProgress["numInputRows"] == spark.read.parquet(f"{data_dir}/sf0.001/test_topic.parquet").count()
    import os
    assert os.path.exists(f"{scratch}/cp/commits/0")


def test_iso_times(spark):
    from regstream.functions.text import iso_timestamp

    utc = dt.timezone.utc
    cases = {
        "2025-03-01T05:53:20.507+05:30": dt.datetime(2025, 3, 1, 0, 23, 20, 507000, tzinfo=utc),
        "2025-03-01 00:26:02": dt.datetime(2025, 3, 1, 0, 26, 2, tzinfo=utc),
        "2025-03-01T10:00:59.123456789Z": dt.datetime(2025, 3, 1, 10, 0, 59, 123456, tzinfo=utc),
        "2024-02-29T23:59:59-01:00": dt.datetime(2024, 3, 1, 0, 59, 59, tzinfo=utc),
        "2025-02-30T10:00:00Z": None,
        "2025-03-01T25:00:00Z": None,
        "2025-03-01T10:00:60Z": None,
        "2025-03-01": None,
        "17/03/2025 10:00": None,
        "yesterday": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", iso_timestamp("t").alias("ts")).collect()}
    got = {k: (v.replace(tzinfo=utc) if v else None) for k, v in got.items()}
    assert got == cases
