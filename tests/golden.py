"""Small hand-made inputs for golden and edge-case tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.events import FLAT_SCHEMA

CITY_ROWS = [
    # id, city, lat, lng (decimal comma as in the city file), time zone
    ("0", "Sydney", "-33,865", "151,2094", "Australia/Sydney"),
    ("1", "Melbourne", "-37,8136", "144,9631", "Australia/Melbourne"),
    ("2", "Brisbane", "-27,4678", "153,0281", "Australia/Brisbane"),
    ("3", "Perth", "-31,9522", "115,8589", "Australia/Perth"),
    ("4", "Adelaide", "-34,9289", "138,6011", "Australia/Adelaide"),
    ("5", "Darwin", "-12,4381", "130,8411", "Australia/Darwin"),
]


def city_tables(spark: SparkSession, rows=CITY_ROWS) -> tuple[DataFrame, DataFrame]:
    raw = spark.createDataFrame([r[:4] for r in rows], "id STRING, city STRING, lat STRING, lng STRING")
    zones = spark.createDataFrame([(r[1], r[4]) for r in rows if r[4]], "city STRING, timezone STRING")
    return raw, zones


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def event(kind, user=None, target=None, message_id=None, when=None, lat=None, lon=None, day=None):
    """One flat event row: ``user`` is the sender or subscriber, ``target`` the recipient or channel."""
    t = ts(when) if when else None
    d = day or (t.date() if t else dt.date(2022, 5, 1))
    msg = kind == "message"
    sub = kind == "subscription"
    return (
        message_id,
        user if msg else None,
        target if msg else None,
        t,
        target if sub else None,
        user if sub else None,
        kind,
        lat,
        lon,
        d,
    )


GOLDEN_EVENTS = [
    event("message", 1, None, 101, "2022-05-01 01:00:00", -37.8136, 144.9631),
    event("message", 1, 9, 102, "2022-05-01 10:00:00", -33.865, 151.2094),
    event("message", 1, 9, 102, "2022-05-01 10:00:00", -33.865, 151.2094),
    event("message", 2, 1, 103, "2022-05-01 11:00:00", -33.866, 151.2094),
    event("message", 3, 9, 104, "2022-05-02 00:00:00", -33.865, 151.2194),
    event("message", 4, 9, 105, "2022-05-02 01:00:00", -33.885, 151.2094),
    event("message", 5, 9, 106, "2022-05-02 02:00:00", None, 151.2094),
    event("subscription", 1, 10, None, "2022-05-01 03:00:00"),
    event("subscription", 2, 10, None, "2022-05-01 03:00:00"),
    event("subscription", 3, 10, None, "2022-05-01 03:00:00"),
    event("subscription", 4, 10, None, "2022-05-01 03:00:00"),
    event("subscription", 5, 10, None, "2022-05-01 03:00:00"),
    event("subscription", 1, 20, None, "2022-05-02 03:00:00", -33.865, 151.2094),
    event("subscription", 3, 20, None, "2022-05-02 03:00:00", -33.865, 151.2094),
    event("reaction", None, None, None, "2022-05-01 04:00:00", -33.865, 151.2094),
    event("registration", None, None, None, "2022-05-02 05:00:00", -37.8136, 144.9631),
]


def flat_events(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FLAT_SCHEMA)
