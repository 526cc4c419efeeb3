import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from regstream.functions.payloads import parse_registrations, parse_sales
from regstream.sources.tables import read_topic
from tests import plain_rules as ref

UTC = dt.timezone.utc


def _utc(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    return value


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return _utc(a) == _utc(b)


def _compare(spark_rows, expected, columns):
    got = {(r["partition"], r["offset"]): r for r in spark_rows}
    assert len(got) == len(expected)
    bad = []
    for key, exp in expected.items():
        row = got[key]
        for c in columns:
            if not _same(row[c], exp[c]):
                bad.append((key, c, row[c], exp[c]))
    assert not bad, bad[:10]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registrations_match_plain_python(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    table = pq.read_table(f"{base}/user_topic.parquet", columns=["partition", "offset", "value"]).to_pylist()
    # Offsets repeat only on exact copies, so (partition, offset) keys the expected rows.
    expected = {(r["partition"], r["offset"]): ref.parse_registration(r["value"]) for r in table}
    rows = parse_registrations(read_topic(spark, base, "user_topic")).collect()
    _compare(rows, expected, ["raw_text", *ref.USER_FIELDS, "registration_ts"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_match_plain_python(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    table = pq.read_table(f"{base}/sale_topic.parquet", columns=["partition", "offset", "value"]).to_pylist()
    expected = {(r["partition"], r["offset"]): ref.parse_sale(r["value"]) for r in table}
    rows = parse_sales(read_topic(spark, base, "sale_topic")).collect()
    _compare(rows, expected, ["raw_text", "sale_dt", "price", "user_id", "sale_ts"])
