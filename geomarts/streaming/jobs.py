"""Streaming jobs that keep the marts current as event files arrive.

Each job reads the log as a file stream (declared schema), processes micro-batches with
``foreachBatch`` and keeps its state and output as tables under ``state_dir``. What grows with
the log is kept as changes per batch:

* ``stream_contact_pairs``: Spark's own streaming aggregation (update mode) of contact
  pairs; each batch adds the changed pairs' new totals, the largest of which is current.
* ``stream_zone_week_counts``: located messages are kept, so a copy arriving
  in a later batch can replace the one counted earlier; counts change by the difference.
* ``stream_user_current_city``: touched users' latest message is recomputed from their
  messages, so a late message wins only if it is later by datetime.
* ``stream_friend_recommendations``: subscriptions, contacts and positions are kept as
  state, and the recommendations are recomputed from them after each batch, so a pair is
  withdrawn as soon as a message between them arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.operators.locate import events_from_messages, located_messages, located_other_events
from geomarts.operators.social import contact_pairs, distinct_subscriptions
from geomarts.operators.users import user_latest_city, latest_user_positions
from geomarts.operators.zones import ZONE_MART_COLUMNS, zone_week_counts
from geomarts.plans.marts import friend_recommendations
from geomarts.sources.events import flatten_events
from geomarts.sources.tables import read_table_or
from geomarts.streaming.state import (
    add_changes,
    empty,
    merge_messages,
    newest,
    read_changes,
    read_event_stream,
    read_state,
    run_until_caught_up,
    write_state,
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("week", T.TimestampNTZType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("week_message", T.LongType()),
        T.StructField("week_reaction", T.LongType()),
        T.StructField("week_subscription", T.LongType()),
        T.StructField("week_user", T.LongType()),
    ]
)
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("user_left", T.LongType()),
        T.StructField("user_right", T.LongType()),
        T.StructField("messages", T.LongType()),
    ]
)
CURRENT_CITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("local_time", T.TimestampNTZType()),
        T.StructField("batch", T.LongType()),
    ]
)
SUBS_SCHEMA = T.StructType([T.StructField("channel_id", T.LongType()), T.StructField("user_id", T.LongType())])
POSITION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("city_timezone", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)
FRIEND_SCHEMA = T.StructType(
    [
        T.StructField("user_left", T.LongType()),
        T.StructField("user_right", T.LongType()),
        T.StructField("processed_dttm", T.TimestampNTZType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("local_time", T.TimestampNTZType()),
    ]
)


def _paths(state_dir: str, *names: str) -> list[str]:
    return [f"{state_dir.rstrip('/')}/{n}" for n in names]


def _counters() -> list[str]:
    return ["week_message", "week_reaction", "week_subscription", "week_user"]


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select("week", "zone_id", *[(F.col(c) * sign).alias(c) for c in _counters()])


def _totals(counts: DataFrame, total) -> DataFrame:
    return counts.groupBy("user_left", "user_right").agg(total("messages").cast("long").alias("messages"))


def stream_zone_week_counts(
    spark: SparkSession, source: str, cities: DataFrame, state_dir: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Weekly zone counts kept current as event files arrive; returns the output table."""
    messages_path, counts_path, checkpoint = _paths(state_dir, "messages", "zone_counts", "checkpoint")

    def process(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_events(batch)
        before, after = merge_messages(spark, messages_path, located_messages(flat, cities), batch_id)
        delta = (
            _signed(zone_week_counts(events_from_messages(after)), 1)
            .unionByName(_signed(zone_week_counts(events_from_messages(before)), -1))
            .unionByName(_signed(zone_week_counts(located_other_events(flat, cities)), 1))
        )
        old = read_state(spark, counts_path, ZONE_SCHEMA, batch_id)
        new = (
            old.unionByName(delta)
            .groupBy("week", "zone_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in _counters()])
            .where(sum((F.col(c) for c in _counters()), F.lit(0)) > 0)
        )
        write_state(new.select(*ZONE_MART_COLUMNS), counts_path, batch_id)

    run_until_caught_up(read_event_stream(spark, source, glob, files_per_batch), process, checkpoint)
    return read_table_or(spark, counts_path, empty(spark, ZONE_SCHEMA))


def stream_user_current_city(
    spark: SparkSession, source: str, cities: DataFrame, state_dir: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Each user's current city and local time kept current as messages stream in."""
    messages_path, out_path, checkpoint = _paths(state_dir, "messages", "current_city", "checkpoint")

    def process(batch: DataFrame, batch_id: int) -> None:
        _, after = merge_messages(spark, messages_path, located_messages(flatten_events(batch), cities), batch_id)
        latest = user_latest_city(after).withColumn("batch", F.lit(batch_id))
        add_changes(latest, out_path, CURRENT_CITY_SCHEMA, batch_id, newest)

    run_until_caught_up(read_event_stream(spark, source, glob, files_per_batch), process, checkpoint)
    return newest(read_changes(spark, out_path, CURRENT_CITY_SCHEMA)).drop("batch")


def stream_contact_pairs(
    spark: SparkSession, source: str, state_dir: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Contact pairs and their message counts accumulated as messages stream in.

    The counting is Spark's streaming aggregation, whose state store is saved in the
    checkpoint; update mode hands each batch the new totals of the pairs it changed. Totals
    only grow, so a pair's largest one is current.
    """
    out_path, checkpoint = _paths(state_dir, "contact_pairs", "checkpoint")
    totals = contact_pairs(flatten_events(read_event_stream(spark, source, glob, files_per_batch)))

    def process(changed: DataFrame, batch_id: int) -> None:
        add_changes(changed, out_path, PAIR_SCHEMA, batch_id, lambda pairs: _totals(pairs, F.max))

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return _totals(read_changes(spark, out_path, PAIR_SCHEMA), F.max)


def stream_friend_recommendations(
    spark: SparkSession,
    source: str,
    cities: DataFrame,
    state_dir: str,
    as_of,
    radius_km: float = 1.0,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Friend recommendations kept current as subscriptions, messages and positions arrive."""
    messages_path, subs_path, contacts_path, pos_path, out_path, checkpoint = _paths(
        state_dir, "messages", "subscriptions", "contacts", "positions", "recommendations", "checkpoint"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_events(batch)
        _, after = merge_messages(spark, messages_path, located_messages(flat, cities), batch_id)
        add_changes(distinct_subscriptions(flat), subs_path, SUBS_SCHEMA, batch_id, DataFrame.distinct)
        add_changes(contact_pairs(flat), contacts_path, PAIR_SCHEMA, batch_id, lambda pairs: _totals(pairs, F.sum))
        moved = latest_user_positions(after).withColumnRenamed("city", "zone_id").withColumn("batch", F.lit(batch_id))
        add_changes(moved, pos_path, POSITION_SCHEMA, batch_id, newest)
        now = batch_id + 1
        recs = friend_recommendations(
            read_changes(spark, subs_path, SUBS_SCHEMA, now).distinct(),
            read_changes(spark, contacts_path, PAIR_SCHEMA, now),
            newest(read_changes(spark, pos_path, POSITION_SCHEMA, now)),
            as_of,
            radius_km,
        )
        write_state(recs, out_path, batch_id)

    run_until_caught_up(read_event_stream(spark, source, glob, files_per_batch), process, checkpoint)
    return read_table_or(spark, out_path, empty(spark, FRIEND_SCHEMA))
