"""What follows from the order of a user's messages: steps, stays and moves.

A heavy account's history is never sorted in one task. Rows are put in order within one hour of
a user, and what an hour needs from those before it is carried by one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.order import history_order_key

_HOUR = ["user_id", "_hour"]
NO_TIME = 2**31 - 1


def hour_number() -> Column:
    """Hours since 1970 of a row's ``datetime``; rows without a time come after all others."""
    return F.coalesce(F.unix_date(F.to_date("datetime")) * 24 + F.hour("datetime"), F.lit(NO_TIME))


def _by_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hour", hour_number())


def _hours_before():
    return Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)


def travel_steps(messages: DataFrame) -> DataFrame:
    """Every message's city in history order as ``(user_id, step, city)``, step 1 first."""
    rows = _by_hour(messages.select("user_id", "datetime", "message_id", "city"))
    hours = rows.groupBy(*_HOUR).agg(F.count("*").alias("n"))
    hours = hours.select(*_HOUR, F.coalesce(F.sum("n").over(_hours_before()), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*_HOUR).orderBy(history_order_key()))
    return rows.withColumn("_place", place).join(hours, _HOUR).select("user_id", (F.col("_before") + F.col("_place")).alias("step"), "city")


def with_previous(rows: DataFrame, order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null among the user's rows before this one.

    ``rows`` have a user_id and a datetime, by which ``order`` sorts first.
    """
    rows = _by_hour(rows).withColumn("_at", order).withColumn("_value", value)
    hours = rows.where("_value is not null").groupBy(*_HOUR).agg(F.max_by("_value", "_at").alias("_last"))
    every = rows.select(*_HOUR).distinct().join(hours, _HOUR, "left")
    carried = every.select(*_HOUR, F.last("_last", ignorenulls=True).over(_hours_before()).alias("_carried"))
    within = Window.partitionBy(*_HOUR).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_own", F.last("_value", ignorenulls=True).over(within)).join(carried, _HOUR)
    return found.withColumn(name, F.coalesce("_own", "_carried")).drop("_hour", "_at", "_value", "_own", "_carried")


def _consecutive(messages: DataFrame) -> DataFrame:
    """Messages with a time, each with the user's ``previous`` one (null for the first)."""
    timed = messages.where("datetime is not null").select("user_id", "message_id", "datetime", "lat", "lon", "city")
    order = F.struct(history_order_key(), "lat", "lon")
    return with_previous(timed, order, F.struct("message_id", "datetime", "lat", "lon", "city"), "previous")


def _micros(start: Column, end: Column) -> Column:
    """Microseconds between two times, whatever the session's time zone."""
    gap = end - start
    parts = [F.extract(F.lit(unit), gap) * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))]
    return ((parts[0] + parts[1] + parts[2]).cast("long") * 1_000_000) + (parts[3] * 1_000_000).cast("long")


def dwell_times(messages: DataFrame) -> DataFrame:
    """Seconds that each user stayed in each city: ``user_id, city, dwell_seconds``.

    The time from one message to the next counts for the city of the earlier one.
    """
    stay = F.struct(F.col("previous.city").alias("city"), _micros(F.col("previous.datetime"), F.col("datetime")).alias("micros"))
    here = F.struct("city", F.lit(0).cast("long").alias("micros"))
    parts = _consecutive(messages).select("user_id", F.explode(F.array(here, stay)).alias("s")).where("s.city is not null")
    return parts.groupBy("user_id", F.col("s.city").alias("city")).agg((F.sum("s.micros") / 1e6).alias("dwell_seconds"))


def implausible_moves(messages: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Changes of city between neighbouring messages that are faster than ``max_kmh``.

    ``kmh`` is null for a change in no time, which always counts.
    """
    moves = _consecutive(messages).where(F.col("previous.city") != F.col("city"))
    hours = _micros(F.col("previous.datetime"), F.col("datetime")) / 3.6e9
    distance = haversine_km(F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon"))
    found = moves.withColumn("distance_km", distance).withColumn("_hours", hours)
    return found.where((F.col("_hours") == 0) | (F.col("distance_km") > F.col("_hours") * max_kmh)).select(
        "user_id",
        F.col("previous.message_id").alias("from_message_id"),
        F.col("message_id").alias("to_message_id"),
        F.col("previous.datetime").alias("from_time"),
        F.col("datetime").alias("to_time"),
        F.col("previous.city").alias("from_city"),
        F.col("city").alias("to_city"),
        "distance_km",
        F.when(F.col("_hours") > 0, F.col("distance_km") / F.col("_hours")).alias("kmh"),
    )


def message_flows(messages: DataFrame) -> DataFrame:
    """Messages from each city to each other: ``from_city, to_city, messages, senders``.

    ``messages`` are located and have a ``message_to``. A recipient is in the city of their own
    last message up to the time of the one they get; ``to_city`` is null if there is none.
    """
    timed = messages.where("datetime is not null")
    own = timed.select("user_id", "datetime", "message_id", "city", F.lit(None).cast("long").alias("sender"))
    sent = timed.where("message_to is not null and message_to != user_id").select(
        F.col("message_to").alias("user_id"), "datetime", "message_id", "city", F.col("user_id").alias("sender")
    )
    # At the same time, a recipient's own message comes first.
    order = F.struct("datetime", F.col("sender").isNotNull(), history_order_key())
    placed = with_previous(own.unionByName(sent), order, F.when(F.col("sender").isNull(), F.col("city")), "to_city")
    flows = placed.where("sender is not null").groupBy(F.col("city").alias("from_city"), "to_city", "sender").agg(F.count("*").alias("n"))
    return flows.groupBy("from_city", "to_city").agg(F.sum("n").alias("messages"), F.count("*").alias("senders"))
