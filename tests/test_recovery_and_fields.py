"""Field profiles and repaired messages, on payloads made up for the tests and against plain rules on the test tables."""

import datetime as dt
import json
from collections import Counter
from regstream.plans.registrations import recovered, registration_parse_errors, registrations_recovered
from regstream.sources.tables import read_topic

TIME = dt.datetime(2025, 3, 1)
KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def plain_types(value):
    """Field types of one message by the standard parser, or None."""
    def no_constants(name):
        raise ValueError(name)

    try:
        found = json.loads(value.decode(), parse_constant=no_constants)
    except (ValueError, AttributeError):
        return None
    return {name: KINDS[type(v)] for name, v in found.items()} if isinstance(found, dict) else None


def test_repairs(spark):
    cases = [
        ('{"id":"12","country":"España","registration_dttm":"2025-03-01T00:00:00.9Z"}'.encode("latin-1"), (12, "España")),
        (b'{"id":"0012","registration_dttm":"2025-03-01 00:00:00"}', (12, None)),
        (b'{"id":"1234567890123456789","registration_dttm":"2025-03-01 00:00:00"}', None),
        (b'{"id":" 12","registration_dttm":"2025-03-01 00:00:00"}', None),
        (b'{"id":"12\\n","registration_dttm":"2025-03-01 00:00:00"}', None),
        (b'{"id":"12","registration_dttm":"soon"}', None),
        (b'{"id":"12"', None), (b"", None), (None, None),
    ]
    rows = [(0, k, v and bytearray(v), "r") for k, (v, _) in enumerate(cases)]
    for row in recovered(spark.createDataFrame(rows, "partition int, offset long, value binary, reason string")).collect():
        want = cases[row.offset][1]
        assert ((row.id, row.country) if row.id is not None else None) == want
        assert row.registration_ts == (TIME if want else None)


def test_recovered_and_remaining_are_the_quarantine(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    for _ in range(2):  # a rerun lands nothing twice
        found = registrations_recovered(spark, base, out=scratch)
    rest = spark.read.parquet(f"{scratch}/quarantine")
    keys = lambda df: Counter(tuple(r) for r in df.select("partition", "offset", "reason").collect())
    assert found.count() > 0
    assert keys(found) + keys(rest) == keys(registration_parse_errors(spark, base))
    assert spark.read.parquet(f"{scratch}/registrations").count() + rest.count() == read_topic(spark, base, "user_topic").count()
