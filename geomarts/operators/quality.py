"""Data-quality views of the raw event log: profiling and quarantine rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.sources.events import EVENT_KINDS, FLAT_COLUMNS


def events_profile_by_day(flat_events: DataFrame) -> DataFrame:
    """Per arrival day and raw event type: rows, rows without a position, without the kind's
    user, arrived late (event day before arrival day) and without a time."""
    t = F.col("event_type")
    no_user = F.when(t == "message", F.col("message_from").isNull()).when(
        t == "subscription", F.col("subscription_user").isNull()
    ).otherwise(F.lit(False))
    late = F.col("datetime").isNotNull() & (F.to_date("datetime") < F.col("date"))
    return flat_events.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position"),
        F.count_if(no_user).alias("no_user"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("datetime").isNull()).alias("null_time"),
    )


def quarantine_reason(kinds=EVENT_KINDS) -> Column:
    """The first broken rule of a row, or null for a usable row.

    ``bad_type``: a null type or not exactly one of the kinds (a stray case or space is not
    repaired); ``no_position``: a missing or out-of-range coordinate; ``no_time``: no datetime;
    ``no_user``: a message without a sender, a subscription without a user or channel.
    """
    t = F.col("event_type")
    lat, lon = F.col("lat"), F.col("lon")
    bad_pos = lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)
    no_user = ((t == "message") & F.col("message_from").isNull()) | (
        (t == "subscription") & (F.col("subscription_user").isNull() | F.col("subscription_channel").isNull())
    )
    return (
        F.when(t.isNull() | ~t.isin(list(kinds)), "bad_type")
        .when(bad_pos, "no_position")
        .when(F.col("datetime").isNull(), "no_time")
        .when(no_user, "no_user")
    )


def split_quarantine(flat_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); every row lands in exactly one."""
    tagged = flat_events.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).select(*FLAT_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*FLAT_COLUMNS, "reason")
    return clean, bad
