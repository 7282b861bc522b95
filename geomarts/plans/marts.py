"""The three marts and their variants, composed from the operators.

Each function takes DataFrames and returns a DataFrame; reading and writing happen in
:mod:`geomarts.plans.jobs` and :mod:`geomarts.plans.refresh`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import local_time
from geomarts.operators.locate import located_events, located_messages, nearest_city
from geomarts.operators.social import (
    DEFAULT_BLOCK,
    contact_pairs,
    distinct_subscriptions,
    nearby_co_subscribers,
    uncontacted,
)
from geomarts.operators.users import latest_user_positions
from geomarts.operators.zones import zone_week_counts
from geomarts.sources.events import EVENT_KINDS
from geomarts.sources.positions import usable_positions


def build_zone_mart(flat_events: DataFrame, cities: DataFrame, kinds=EVENT_KINDS) -> DataFrame:
    """Zone mart. ``kinds=('message',)`` counts only messages; the other three counters are then zero."""
    return zone_week_counts(located_events(flat_events, cities, kinds))


def _as_of_literal(as_of) -> F.Column:
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    return F.lit(as_of).cast("timestamp_ntz")


def stamp_recommendations(near: DataFrame, contacts: DataFrame, as_of) -> DataFrame:
    """Drop contact pairs and add the run time and the left user's zone and local time."""
    stamp = _as_of_literal(as_of)
    return uncontacted(near, contacts).select(
        "user_left",
        "user_right",
        stamp.alias("processed_dttm"),
        "zone_id",
        local_time(stamp, F.col("city_timezone")).alias("local_time"),
    )


def message_positions(messages: DataFrame) -> DataFrame:
    """Default friend-mart positions: each user's latest located message, with its city."""
    return latest_user_positions(messages).select(
        "user_id", "lat", "lon", F.col("city").alias("zone_id"), "city_timezone"
    )


def table_positions(positions: DataFrame, cities: DataFrame) -> DataFrame:
    """Friend-mart positions from a supplied position table; the zone is the nearest city."""
    near = nearest_city(usable_positions(positions), cities)
    return near.select("user_id", "lat", "lon", F.col("city").alias("zone_id"), "city_timezone")


def friend_recommendations(
    subs: DataFrame,
    contacts: DataFrame,
    positions: DataFrame,
    as_of,
    radius_km: float = 1.0,
    metric: str = "haversine",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Co-subscribers within ``radius_km`` who never exchanged a message, stamped with
    ``as_of`` and the left user's zone. ``positions`` has ``user_id, lat, lon, zone_id,
    city_timezone``.
    """
    near = nearby_co_subscribers(subs, positions, radius_km, metric, ("zone_id", "city_timezone"), block)
    return stamp_recommendations(near, contacts, as_of)


def build_friend_mart(
    flat_events: DataFrame,
    cities: DataFrame,
    as_of,
    radius_km: float = 1.0,
    metric: str = "haversine",
    positions: DataFrame | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Friend mart from the event log. Positions default to each user's latest located message."""
    if positions is None:
        msgs = messages if messages is not None else located_messages(flat_events, cities)
        positions = message_positions(msgs)
    return friend_recommendations(
        distinct_subscriptions(flat_events), contact_pairs(flat_events), positions, as_of, radius_km, metric
    )
