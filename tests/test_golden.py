"""Golden results on hand-made rows, and edge cases of the ordering and location rules."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import GOLDEN_EVENTS, city_tables, event, flat_events, ts
from geomarts.operators.locate import located_messages
from geomarts.operators.users import user_geo_mart, user_latest_city
from geomarts.plans.marts import build_friend_mart, build_zone_mart
from geomarts.sources.cities import parse_cities
from geomarts.sources.positions import PositionInputError, check_positions


@pytest.fixture()
def cities(spark):
    raw, zones = city_tables(spark)
    return parse_cities(raw, zones)


def _mart(spark, cities, rows):
    return user_geo_mart(located_messages(flat_events(spark, rows), cities))


def test_user_mart_golden(spark, cities):
    got = {r["user_id"]: r for r in _mart(spark, cities, GOLDEN_EVENTS).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[1]["act_city"], got[1]["home_city"], got[1]["travel_count"]) == ("Sydney", "Melbourne", 2)
    assert got[1]["travel_array"] == ["Melbourne", "Sydney"]
    assert got[1]["local_time"] == ts("2022-05-01 20:00:00")
    assert got[2]["local_time"] == ts("2022-05-01 21:00:00")
    assert got[3]["local_time"] == ts("2022-05-02 10:00:00")
    assert got[4]["local_time"] == ts("2022-05-02 11:00:00")
    for u in (2, 3, 4):
        assert (got[u]["act_city"], got[u]["home_city"], got[u]["travel_array"]) == ("Sydney", "Sydney", ["Sydney"])


def test_zone_mart_golden(spark, cities):
    got = sorted(tuple(r) for r in build_zone_mart(flat_events(spark, GOLDEN_EVENTS), cities).collect())
    assert got == [
        (ts("2022-04-25 00:00:00"), "Melbourne", 1, 0, 0, 0),
        (ts("2022-04-25 00:00:00"), "Sydney", 2, 1, 0, 0),
        (ts("2022-05-02 00:00:00"), "Melbourne", 0, 0, 0, 1),
        (ts("2022-05-02 00:00:00"), "Sydney", 2, 0, 2, 0),
    ]


def test_zone_mart_messages_only_has_zero_other_counters(spark, cities):
    got = build_zone_mart(flat_events(spark, GOLDEN_EVENTS), cities, kinds=("message",)).collect()
    assert all(r["week_reaction"] == r["week_subscription"] == r["week_user"] == 0 for r in got)
    assert sum(r["week_message"] for r in got) == 5


def test_friend_mart_golden(spark, cities):
    as_of = dt.datetime(2022, 5, 3)
    flat = flat_events(spark, GOLDEN_EVENTS)
    got = sorted(tuple(r) for r in build_friend_mart(flat, cities, as_of).collect())
    stamp, local = ts("2022-05-03 00:00:00"), ts("2022-05-03 10:00:00")
    assert got == [(1, 3, stamp, "Sydney", local), (2, 3, stamp, "Sydney", local)]
    assert build_friend_mart(flat, cities, as_of, metric="planar").count() == 0


def test_dst_end_two_utc_times_share_a_local_time(spark, cities):
    rows = [
        event("message", 7, None, 1, "2022-04-02 15:30:00", -33.865, 151.2094),
        event("message", 7, None, 2, "2022-04-02 16:30:00", -33.865, 151.2094),
    ]
    latest = user_latest_city(located_messages(flat_events(spark, rows), cities)).collect()[0]
    assert latest["datetime"] == ts("2022-04-02 16:30:00")
    assert latest["local_time"] == ts("2022-04-03 02:30:00")
    mart = _mart(spark, cities, rows).collect()[0]
    assert mart["local_time"] == ts("2022-04-03 02:30:00")


def test_same_time_higher_message_id_is_latest(spark, cities):
    rows = [
        event("message", 7, None, 5, "2022-05-01 10:00:00", -33.865, 151.2094),
        event("message", 7, None, 6, "2022-05-01 10:00:00", -37.8136, 144.9631),
    ]
    r = _mart(spark, cities, rows).collect()[0]
    assert (r["act_city"], r["home_city"]) == ("Melbourne", "Sydney")


def test_null_time_is_neither_home_nor_current_and_comes_last(spark, cities):
    rows = [
        event("message", 7, None, 1, None, -33.865, 151.2094, day=dt.date(2022, 5, 1)),
        event("message", 7, None, 2, "2022-05-01 10:00:00", -37.8136, 144.9631),
        event("message", 7, None, 3, "2022-05-01 11:00:00", -27.4678, 153.0281),
    ]
    r = _mart(spark, cities, rows).collect()[0]
    assert (r["home_city"], r["act_city"]) == ("Melbourne", "Brisbane")
    assert r["travel_array"] == ["Melbourne", "Brisbane", "Sydney"]


def test_only_null_times_use_the_last_message(spark, cities):
    rows = [
        event("message", 7, None, 1, None, -33.865, 151.2094, day=dt.date(2022, 5, 1)),
        event("message", 7, None, 2, None, -37.8136, 144.9631, day=dt.date(2022, 5, 1)),
    ]
    r = _mart(spark, cities, rows).collect()[0]
    assert (r["home_city"], r["act_city"], r["local_time"]) == ("Sydney", "Melbourne", None)


def test_messages_without_id_are_all_kept(spark, cities):
    rows = [
        event("message", 7, None, None, "2022-05-01 10:00:00", -33.865, 151.2094),
        event("message", 7, None, None, "2022-05-01 10:00:00", -33.865, 151.2094),
    ]
    assert located_messages(flat_events(spark, rows), cities).count() == 2


def test_copies_of_a_message_keep_the_closest(spark, cities):
    rows = [
        event("message", 7, None, 1, "2022-05-01 10:00:30", -33.870, 151.2094),
        event("message", 7, None, 1, "2022-05-01 10:00:00", -33.865, 151.2094),
    ]
    got = located_messages(flat_events(spark, rows), cities).collect()
    assert len(got) == 1 and got[0]["datetime"] == ts("2022-05-01 10:00:00")


def test_equidistant_cities_go_to_the_smaller_name(spark):
    raw = spark.createDataFrame(
        [("1", "Zeta", "1,0", "0,0"), ("2", "Alpha", "-1,0", "0,0")], "id STRING, city STRING, lat STRING, lng STRING"
    )
    cities = parse_cities(raw, None)
    rows = [event("message", 7, None, 1, "2022-05-01 10:00:00", 0.0, 0.0)]
    assert located_messages(flat_events(spark, rows), cities).collect()[0]["city"] == "Alpha"


def test_unreadable_city_coordinates_are_dropped(spark):
    raw = spark.createDataFrame(
        [
            ("1", "Good", "-33,5", "151,1"),
            ("2", "Ex", "x", "150,0"),
            ("3", "Empty", "", "150,0"),
            ("4", "Null", None, "150,0"),
            ("5", "Twice", "-37,8,1", "148,5"),
            ("6", "Far", "-95,0", "150,0"),
            ("7", "Dot", "-31.2", "115.8"),
        ],
        "id STRING, city STRING, lat STRING, lng STRING",
    )
    assert sorted(r["city"] for r in parse_cities(raw, None).collect()) == ["Dot", "Good"]


def test_city_without_zone_gives_null_local_time(spark):
    raw, zones = city_tables(spark, [("0", "Sydney", "-33,865", "151,2094", None)])
    cities = parse_cities(raw, zones)
    rows = [event("message", 7, None, 1, "2022-05-01 10:00:00", -33.865, 151.2094)]
    r = _mart(spark, cities, rows).collect()[0]
    assert r["act_city"] == "Sydney" and r["local_time"] is None


def test_no_cities_or_no_events_give_empty_marts_with_schema(spark, cities):
    raw = spark.createDataFrame([], "id STRING, city STRING, lat STRING, lng STRING")
    none = parse_cities(raw, None)
    flat = flat_events(spark, GOLDEN_EVENTS)
    for df in (user_geo_mart(located_messages(flat, none)), build_zone_mart(flat, none)):
        assert df.count() == 0
    empty = flat_events(spark, [])
    assert _mart(spark, cities, []).columns == [
        "user_id",
        "act_city",
        "home_city",
        "travel_count",
        "travel_array",
        "local_time",
    ]
    assert build_zone_mart(empty, cities).count() == 0
    assert build_friend_mart(empty, cities, dt.datetime(2022, 5, 3)).count() == 0


def test_position_table_without_lat_is_an_error(spark):
    with pytest.raises(PositionInputError):
        check_positions(spark.createDataFrame([(1, 2.0)], "user_id BIGINT, lon DOUBLE"))
