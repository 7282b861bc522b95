"""Weekly activity counts per zone (nearest city)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import local_time, week_start

ZONE_MART_COLUMNS = ["week", "zone_id", "week_message", "week_reaction", "week_subscription", "week_user"]


def _counters():
    t = F.col("event_type")
    return [
        F.count_if(t == "message").alias("week_message"),
        F.count_if(t == "reaction").alias("week_reaction"),
        F.count_if(t == "subscription").alias("week_subscription"),
        F.count_if(t == "registration").alias("week_user"),
    ]


def zone_week_counts(events: DataFrame, week: str = "week") -> DataFrame:
    """Counts of the four kinds per (week, zone); groups without events are absent.

    ``week_user`` counts registrations. Partial aggregation runs before the shuffle, so the
    shuffle carries at most one row per (week, zone) per map task.
    """
    return (
        events.groupBy(F.col(week).alias("week"), F.col("city").alias("zone_id"))
        .agg(*_counters())
        .select(*ZONE_MART_COLUMNS)
    )


def zone_week_counts_by_local_week(events: DataFrame) -> DataFrame:
    """Counts bucketed by the Monday of the event's local wall-clock week in its city's zone.

    Events without a time or a zone are not counted; late rows count in the week they happened.
    """
    located = events.where(F.col("datetime").isNotNull() & F.col("city_timezone").isNotNull())
    return zone_week_counts(located.withColumn("_local_week", week_start(local_time("datetime", "city_timezone"))), "_local_week")


def approx_senders_per_zone_week(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct message senders per (week, zone) with a HyperLogLog++ sketch."""
    msgs = events.where(F.col("event_type") == "message")
    return msgs.groupBy("week", F.col("city").alias("zone_id")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("senders")
    )


def scale_sampled_counts(counts: DataFrame, fraction: float) -> DataFrame:
    """Turn counts over a sample kept with probability ``fraction`` into estimates."""
    cols = ["week_message", "week_reaction", "week_subscription", "week_user"]
    return counts.select(
        "week",
        "zone_id",
        *[F.round(F.col(c) / F.lit(float(fraction))).cast("long").alias(c) for c in cols],
    )
