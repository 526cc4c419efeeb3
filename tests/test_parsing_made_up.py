"""Parsing of odd payloads built here (all values are made up for the test)."""

import datetime as dt

from regstream.functions.payloads import parse_registrations, parse_sales, registration_problem, sale_problem
from pyspark.sql import functions as F

UTC = dt.timezone.utc
RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _records(spark, values):
    arrival = dt.datetime(2025, 3, 10, tzinfo=UTC)
    return spark.createDataFrame(
        [(None, v, "t", 0, i, arrival, 0) for i, v in enumerate(values)], RECORD
    )


def test_registration_payloads(spark):
    values = [
        b'{"registration_dttm":"2025-03-01T10:00:00.9Z","id":7,"country":"Brazil","salary":10}',
        b'{"registration_dttm":"2025-03-01 10:00:00","id":"7","country":"Brazil","salary":"n/a"}',
        b'{"id":8,"country":null,"salary":"NaN","extra":{"x":[1,2]}}',
        '{"id":9,"country":"España","comments":"line\\nbreak \\"quoted\\" \\u00e9"}'.encode("utf-8"),
        b'{"id":10,"country":"Espa\xf1a"}',
        b'{"id":11,"country":"Bra',
        b"registration 12 country=Brazil",
        b"",
        None,
        b'{"id":13,"registration_dttm":"2025-02-30T10:00:00Z"}',
        b'{"id":14} trailing',
    ]
    rows = parse_registrations(_records(spark, values), keep=["value"]).select(
        "offset", "raw_text", "id", "country", "salary", "comments", "registration_ts",
        registration_problem(F.col("value"), F.col("raw_text")).alias("problem"),
    ).orderBy("offset").collect()
    got = [(r["id"], r["country"], r["salary"], r["problem"]) for r in rows]
    assert got == [
        (7, "Brazil", 10.0, None),
        (None, "Brazil", None, "no_id"),
        (8, None, None, "bad_time"),
        (9, "España", None, "bad_time"),
        (None, None, None, "invalid_utf8"),
        (None, None, None, "not_json"),
        (None, None, None, "not_json"),
        (None, None, None, "empty"),
        (None, None, None, "null_value"),
        (13, None, None, "bad_time"),
        (None, None, None, "not_json"),
    ]
    assert rows[0]["registration_ts"].replace(tzinfo=UTC) == dt.datetime(2025, 3, 1, 10, tzinfo=UTC)
    assert rows[3]["comments"] == 'line\nbreak "quoted" é'
    assert rows[4]["raw_text"] is None and rows[7]["raw_text"] == ""


def test_latin1_reading(spark):
    values = [b'{"id":1,"country":"Espa\xf1a"}', '{"id":2,"country":"España"}'.encode("utf-8")]
    rows = parse_registrations(_records(spark, values), charset="iso-8859-1").orderBy("offset").collect()
    assert [r["country"] for r in rows] == ["España", "EspaÃ±a"]


def test_sale_payloads(spark):
    values = [
        b'{"sale_dt":"2025-03-02T09:00:00Z","price":100,"user_id":1}',
        b'{"sale_dt":"2025-03-02 09:00:00","price":"100","user_id":-1,"currency":"EUR"}',
        b'{"sale_dt":"yesterday","price":12.5,"user_id":99999999999}',
        b'{"sale_dt":"2025-03-02T09:00:00+05:30","price":2147483648}',
        b'{"sale_dt":"17/03/2025 10:00","price":-5,"user_id":3}',
    ]
    rows = parse_sales(_records(spark, values), keep=["value"]).select(
        "sale_dt", "price", "user_id", "sale_ts", sale_problem(F.col("value"), F.col("raw_text")).alias("problem")
    ).collect()
    ts = [r["sale_ts"].replace(tzinfo=UTC) if r["sale_ts"] else None for r in rows]
    assert [(r["price"], r["user_id"], r["problem"]) for r in rows] == [
        (100, 1, None),
        (None, -1, "bad_price"),
        (None, 99999999999, "bad_sale_dt"),
        (None, None, "no_user_id"),
        (-5, 3, "bad_sale_dt"),
    ]
    assert ts[:4] == [
        dt.datetime(2025, 3, 2, 9, tzinfo=UTC),
        dt.datetime(2025, 3, 2, 9, tzinfo=UTC),
        None,
        dt.datetime(2025, 3, 2, 3, 30, tzinfo=UTC),
    ]
