"""Registrations (made up for the test) merged into user rows, whatever the micro-batches."""

import datetime as dt
import random
from collections import Counter

import pytest

from regstream.functions import schemas
from regstream.streaming.user_table import UserTable

FIELDS = schemas.USER_FIELD_NAMES
START = dt.datetime(2025, 3, 1)
MESSAGE = "arrival_ts timestamp, partition int, offset long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.USER_FIELDS)


def user(rng, id_):
    values = dict.fromkeys(FIELDS) | {"id": id_, "country": rng.choice([None, "", "A", "B"]), "salary": rng.choice([None, 1.5]), "comments": str(rng.randint(0, 9))}
    return tuple(values.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_last_arrival_replaces_all_rows_of_its_id(spark, scratch, seed):
    rng = random.Random(seed)
    landed = [user(rng, rng.choice([None, *range(30)])) for _ in range(60)]
    landed.append(landed[0])
    messages = [(START + dt.timedelta(minutes=rng.randint(0, 20)), k % 3, k, *user(rng, rng.choice([None, *range(20, 50)]))) for k in range(60)]
    last = {}
    for message in sorted(messages, key=lambda m: m[:3]):
        last[message[3 + FIELDS.index("id")]] = message[3:]
    last.pop(None, None)
    want = Counter(row for row in landed if row[FIELDS.index("id")] not in last) + Counter(last.values())

    table = UserTable(scratch, parts=7)
    table.create_if_absent(spark.createDataFrame(landed, schemas.USER_FIELDS))
    rng.shuffle(messages)
    for batch_id, batch in enumerate([messages[:5], [], messages[5:40], messages[40:]]):
        for _ in range(1 + (batch_id == 2)):  # one runs again after a crash
            table(spark.createDataFrame(batch, MESSAGE), batch_id)
    assert Counter(map(tuple, table.users(spark).collect())) == want
