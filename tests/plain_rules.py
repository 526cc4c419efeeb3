"""Plain-Python restatements of the parsing rules, used as brute-force checks.

They run on the driver over small test tables only; the library never uses them.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
USER_FIELDS = ["registration_dttm", "id", "first_name", "last_name", "email", "gender", "ip_address", "cc",
               "country", "birthdate", "salary", "title", "comments"]


def utf8(raw: bytes | None) -> str | None:
    if raw is None:
        return None
    try:
        return bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return None


def json_object(text: str | None) -> dict | None:
    if not text:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def iso(text) -> dt.datetime | None:
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micro = int((frac[1:] + "000000")[:6]) if frac else 0
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return (value - offset).replace(tzinfo=dt.timezone.utc)


def typed(obj: dict | None, name: str, kind: str):
    if obj is None:
        return None
    value = obj.get(name)
    if kind == "int64":
        return value if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63 else None
    if kind == "int32":
        return value if isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31 else None
    if kind == "number":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def to_second(value: dt.datetime | None):
    return value.replace(microsecond=0) if value else None


def parse_registration(raw: bytes | None) -> dict:
    text = utf8(raw)
    obj = json_object(text)
    row = {"raw_text": text}
    for name in USER_FIELDS:
        kind = {"id": "int64", "salary": "number"}.get(name, "string")
        row[name] = typed(obj, name, kind)
    row["registration_dttm"] = iso(row["registration_dttm"])
    row["registration_ts"] = to_second(row["registration_dttm"])
    return row


def parse_sale(raw: bytes | None) -> dict:
    text = utf8(raw)
    obj = json_object(text)
    row = {
        "raw_text": text,
        "sale_dt": typed(obj, "sale_dt", "string"),
        "price": typed(obj, "price", "int32"),
        "user_id": typed(obj, "user_id", "int64"),
    }
    row["sale_ts"] = to_second(iso(row["sale_dt"]))
    return row
