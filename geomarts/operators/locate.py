"""The located event tables every mart starts from: events with their nearest city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geomarts.functions.geo import haversine_km
from geomarts.functions.time import local_time, week_start
from geomarts.operators.city_index import nearest_city
from geomarts.sources.events import EVENT_KINDS, flatten_messages

MESSAGE_COLUMNS = ["user_id", "message_id", "datetime", "date", "lat", "lon", "city", "city_timezone", "distance_km"]


def _spread() -> Column:
    """0 for rows with a message id; a content hash for the others, so a sender's id-less
    messages spread over many tasks instead of one (user, null) group."""
    return F.when(F.col("message_id").isNull(), F.xxhash64("datetime", "lat", "lon", "date")).otherwise(
        F.lit(0).cast("long")
    )


_COPY_KEY = ["user_id", "message_id", "_spread"]


def _keep_closest_copy(located: DataFrame, *more: str) -> DataFrame:
    w = Window.partitionBy(*_COPY_KEY).orderBy(
        F.col("distance_km").asc(),
        F.col("datetime").asc_nulls_last(),
        F.col("city").asc(),
        F.col("lat").asc(),
        F.col("lon").asc(),
        *[F.col(c).asc_nulls_last() for c in more],
    )
    return (
        located.withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) | F.col("message_id").isNull())
        .drop("_rn", "_spread")
    )


def dedupe_located_messages(located: DataFrame) -> DataFrame:
    """Collapse copies of a message: rows sharing a non-null (user_id, message_id) keep the one
    with the smallest (distance_km, datetime with nulls last, city, lat, lon).

    One shuffle on (user_id, message_id), also if the rows are already together by user: one task
    would have to sort a heavy account's whole history. Rows without a message id are all kept.
    """
    return _keep_closest_copy(located.withColumn("_spread", _spread()).repartition(*_COPY_KEY))


def located_messages(flat_events: DataFrame, cities: DataFrame, *more: str) -> DataFrame:
    """Valid messages with their nearest city, one row per distinct message.

    Valid: ``event_type`` exactly ``'message'`` with a sender and both coordinates. Columns
    ``user_id, message_id, datetime, date, lat, lon, city, city_timezone, distance_km``, then
    the columns of the log named in ``more``; of copies that tie, their smallest values stay.

    The rows are shuffled on the message key first and located after the shuffle: the
    exchange carries only raw coordinates, the nearest-city work runs in every post-shuffle
    task, and the copy deduplication reuses that partitioning without a second exchange.
    """
    msgs = flatten_messages(flat_events, *more)
    keyed = msgs.withColumn("_spread", _spread()).repartition(*_COPY_KEY)
    return _keep_closest_copy(nearest_city(keyed, cities), *more).select(*MESSAGE_COLUMNS, *more)


EVENT_COLUMNS = [
    "event_type",
    "user_id",
    "message_id",
    "datetime",
    "date",
    "week",
    "lat",
    "lon",
    "city",
    "city_timezone",
    "distance_km",
]


def located_other_events(flat_events: DataFrame, cities: DataFrame, kinds=EVENT_KINDS) -> DataFrame:
    """Reactions, subscriptions and registrations with coordinates, each row counted, located."""
    other = [k for k in kinds if k != "message"]
    rows = flat_events.where(
        F.col("event_type").isin(other) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(
        "event_type",
        F.when(F.col("event_type") == "subscription", F.col("subscription_user")).alias("user_id"),
        F.when(F.col("event_type") == "reaction", F.col("message_id")).alias("message_id"),
        "datetime",
        "date",
        "lat",
        "lon",
    )
    return nearest_city(rows, cities).withColumn("week", week_start("date")).select(*EVENT_COLUMNS)


def events_from_messages(messages: DataFrame) -> DataFrame:
    """Located messages in the located-events layout."""
    return messages.select(
        F.lit("message").alias("event_type"),
        "user_id",
        "message_id",
        "datetime",
        "date",
        week_start("date").alias("week"),
        "lat",
        "lon",
        "city",
        "city_timezone",
        "distance_km",
    )


def located_events(flat_events: DataFrame, cities: DataFrame, kinds=EVENT_KINDS, messages: DataFrame | None = None) -> DataFrame:
    """Every counted event with its nearest city: the common input of the zone counts.

    Messages are taken as in :func:`located_messages` (deduplicated, which needs a shuffle on
    the message key); the other kinds count every row and are not shuffled. ``messages`` lets a
    caller pass located messages it has already computed.
    """
    parts = []
    if "message" in kinds:
        msgs = messages if messages is not None else located_messages(flat_events, cities)
        parts.append(events_from_messages(msgs))
    if any(k != "message" for k in kinds):
        parts.append(located_other_events(flat_events, cities, kinds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nearest_city_for_positions(positions: DataFrame, cities: DataFrame) -> DataFrame:
    """Each position with both coordinates, assigned to its nearest valid city."""
    return nearest_city(positions, cities).select("user_id", "city", "city_timezone", "distance_km")


def city_distance_matrix(cities: DataFrame, blocks: int = 16) -> DataFrame:
    """Great-circle distance between every ordered pair of distinct valid city rows.

    All n(n-1) pairs are the result. They are made block by block: a city meets the others in
    ``blocks`` groups, which spreads the pairs over as many tasks.
    """
    columns = ["city_id", "city", "city_lat", "city_lng"]
    start = cities.select(*[F.col(c).alias(f"from_{c}") for c in columns], F.explode(F.lit(list(range(blocks)))).alias("block"))
    end = cities.select(*[F.col(c).alias(f"to_{c}") for c in columns], F.pmod(F.hash("city_id"), F.lit(blocks)).alias("block"))
    return start.join(end, "block").where("from_city_id <> to_city_id").select(
        "from_city_id",
        "from_city",
        "to_city_id",
        "to_city",
        haversine_km("from_city_lat", "from_city_lng", "to_city_lat", "to_city_lng").alias("distance_km"),
    )


def event_local_time(events: DataFrame) -> DataFrame:
    """Located events with their time shown in the nearest city's zone."""
    lt = local_time("datetime", "city_timezone")
    return events.select(
        "event_type",
        "user_id",
        "message_id",
        "datetime",
        "city",
        "city_timezone",
        lt.alias("local_time"),
        F.to_date(lt).alias("local_date"),
    )
