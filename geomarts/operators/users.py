"""Per-user summaries of located messages: the user mart and its parts.

``min``/``max`` of a struct key pick the first and the latest message without a window sort,
and partial aggregation runs before the shuffle, so a user with millions of messages costs one
small row per map task. The travel history is sorted within each hour of a user, and the sorted
hours are then put together, so no task sorts a heavy account's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.order import history_order_key, latest_order_key
from geomarts.functions.time import local_time
from geomarts.operators.history import NO_TIME, hour_number

USER_MART_COLUMNS = ["user_id", "act_city", "home_city", "travel_count", "travel_array", "local_time"]


def _latest(messages: DataFrame):
    return F.max(
        F.struct(
            latest_order_key().alias("k"),
            F.col("city_timezone").alias("tz"),
            F.col("lat").alias("lat"),
            F.col("lon").alias("lon"),
            F.col("datetime").alias("dt"),
        )
    )


def _sorted_hours(messages: DataFrame) -> DataFrame:
    """Per user and hour: the cities of its messages in history order, and the last message."""
    rows = F.array_sort(F.collect_list(F.struct(history_order_key().alias("k"), F.col("city_timezone").alias("tz"))))
    hours = messages.groupBy("user_id", hour_number().alias("_hour")).agg(rows.alias("_rows"))
    return hours.select("user_id", "_hour", F.transform("_rows", lambda x: x["k"]["c"]).alias("_cities"), F.element_at("_rows", -1).alias("_last"))


def _travel_array() -> Column:
    """The cities of a user's sorted hours, one hour after the other."""
    return F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_hour", "_cities"))), lambda x: x["_cities"]))


def user_geo_mart(messages: DataFrame) -> DataFrame:
    """Current city, home city, ordered travel history and local time per user.

    History order: datetime ascending with nulls last, then message_id with nulls last, then
    city. ``home_city`` is the first message's city; ``act_city`` the latest message's (a null
    time only when the user has no other); ``travel_array`` every message's city in history
    order; ``local_time`` the act message's time in its city's zone.
    """
    latest = F.max_by("_last", F.struct(F.col("_hour") < NO_TIME, "_hour"))
    agg = _sorted_hours(messages).groupBy("user_id").agg(latest.alias("_act"), _travel_array().alias("travel_array"))
    return agg.select(
        "user_id",
        F.col("_act.k.c").alias("act_city"),
        F.col("travel_array")[0].alias("home_city"),
        F.size("travel_array").cast("long").alias("travel_count"),
        "travel_array",
        local_time(F.col("_act.k.t"), F.col("_act.tz")).alias("local_time"),
    )


def user_latest_city(messages: DataFrame) -> DataFrame:
    """Latest located message per user: ``act_city``, its UTC ``datetime`` and ``local_time``."""
    agg = messages.groupBy("user_id").agg(_latest(messages).alias("_act"))
    return agg.select(
        "user_id",
        F.col("_act.k.c").alias("act_city"),
        F.col("_act.dt").alias("datetime"),
        local_time(F.col("_act.dt"), F.col("_act.tz")).alias("local_time"),
    )


def latest_user_positions(messages: DataFrame) -> DataFrame:
    """Position of each user's latest located message (the message that gives ``act_city``)."""
    agg = messages.groupBy("user_id").agg(_latest(messages).alias("_act"))
    return agg.select(
        "user_id",
        F.col("_act.lat").alias("lat"),
        F.col("_act.lon").alias("lon"),
        F.col("_act.k.c").alias("city"),
        F.col("_act.dt").alias("datetime"),
        F.col("_act.tz").alias("city_timezone"),
    )


def user_home_city(messages: DataFrame) -> DataFrame:
    """City and time of each user's first located message in history order."""
    agg = messages.groupBy("user_id").agg(F.min(history_order_key()).alias("_home"))
    return agg.select("user_id", F.col("_home.c").alias("home_city"), F.col("_home.t").alias("first_seen"))


def user_travel_history(messages: DataFrame) -> DataFrame:
    """Every located message's city per user in history order, and the number of entries."""
    agg = _sorted_hours(messages).groupBy("user_id").agg(_travel_array().alias("travel_array"))
    return agg.select("user_id", F.size("travel_array").cast("long").alias("travel_count"), "travel_array")


def user_last_zone(messages: DataFrame) -> DataFrame:
    """Zone, time zone and arrival day of each user's last active arrival day.

    Order: date descending, then datetime descending with nulls last, message_id descending
    with nulls last, city descending. The arrival day leads, so a late-arriving old message
    can win over a newer one that arrived earlier.
    """
    key = F.struct(
        F.col("date").alias("d"),
        F.col("datetime").isNotNull().alias("t_real"),
        F.col("datetime").alias("t"),
        F.col("message_id").isNotNull().alias("m_real"),
        F.col("message_id").alias("m"),
        F.col("city").alias("c"),
        F.col("city_timezone").alias("tz"),
    )
    agg = messages.groupBy("user_id").agg(F.max(key).alias("_last"))
    return agg.select(
        "user_id",
        F.col("_last.c").alias("zone_id"),
        F.col("_last.tz").alias("city_timezone"),
        F.col("_last.d").alias("last_date"),
    )


def travelling_users(messages: DataFrame) -> DataFrame:
    """Users whose current city differs from their home city, with distinct cities visited.

    Messages are first summed up per user and city, so a long history is never held whole.
    """
    cities = messages.groupBy("user_id", "city").agg(
        F.min(history_order_key()).alias("first"), F.max(latest_order_key()).alias("last"), F.count("*").alias("n")
    )
    users = cities.groupBy("user_id").agg(
        F.min("first")["c"].alias("home_city"), F.max("last")["c"].alias("act_city"), F.sum("n").alias("travel_count"), F.count("*").alias("distinct_cities")
    )
    return users.where(F.col("act_city") != F.col("home_city"))


def current_users_per_city(mart: DataFrame) -> DataFrame:
    """Users currently in each city and how many of them have it as home."""
    return mart.groupBy(F.col("act_city").alias("city")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("home_city") == F.col("act_city")).alias("home_users"),
    ).select("city", "users", "home_users", (F.col("users") - F.col("home_users")).alias("visitors"))


def home_to_current_city_flows(mart: DataFrame) -> DataFrame:
    """Number of users per (home city, current city)."""
    return mart.groupBy("home_city", "act_city").agg(F.count(F.lit(1)).alias("users"))


def travel_count_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``travel_count`` per current city.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy) and
    returns values that occur in the data; the user count is exact.
    """
    q = F.percentile_approx("travel_count", [0.5, 0.9, 0.99], accuracy)
    return (
        mart.groupBy(F.col("act_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
        .select(
            "city",
            "users",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )
