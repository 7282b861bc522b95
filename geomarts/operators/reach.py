"""Reports on who is active where: retention, new users, reactions, channels and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.order import history_order_key
from geomarts.functions.time import week_start


def weekly_retention(rows: DataFrame, homes: DataFrame) -> DataFrame:
    """Users still active some weeks after their first, by home city and first week.

    ``rows`` are valid messages before copies are removed, with the user_id and date of each;
    ``homes`` has the home_city of every user.
    """
    active = rows.select("user_id", week_start("date").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    weeks = F.datediff(F.to_date("week"), F.to_date("cohort_week")) / 7
    counted = (
        active.withColumn("cohort_week", first)
        .withColumn("weeks_after", weeks.cast("long"))
        .join(homes.select("user_id", "home_city"), "user_id")
        .groupBy("home_city", "cohort_week", "weeks_after")
        .agg(F.count("*").alias("active_users"))
    )
    # All users of a cohort are active in its first week.
    cohort = F.max(F.when(F.col("weeks_after") == 0, F.col("active_users"))).over(Window.partitionBy("home_city", "cohort_week"))
    return counted.withColumn("cohort_users", cohort).select(
        "home_city", "cohort_week", "weeks_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def weekly_new_users(messages: DataFrame, registrations: DataFrame) -> DataFrame:
    """Users by the week and zone of their first located message, beside the registrations there."""
    first = messages.groupBy("user_id").agg(F.min(F.struct(history_order_key().alias("k"), "date")).alias("first"))
    new = first.select(week_start("first.date").alias("week"), F.col("first.k.c").alias("zone_id"), F.lit(1).alias("new"), F.lit(0).alias("registered"))
    other = registrations.select("week", F.col("city").alias("zone_id"), F.lit(0).alias("new"), F.lit(1).alias("registered"))
    return new.unionByName(other).groupBy("week", "zone_id").agg(F.sum("new").alias("new_users"), F.sum("registered").alias("registrations"))


def reaction_reach(messages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per city, its messages, the reactions to them, and from how far these came."""
    own = reactions.where("message_id is not null").select(
        "message_id", F.col("city").alias("from_city"), F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon")
    )
    matched = messages.join(own, "message_id").groupBy("city", "user_id", "message_id").agg(
        F.count("*").alias("reactions"),
        F.count_if(F.col("from_city") != F.col("city")).alias("away"),
        F.sum(haversine_km("lat", "lon", "from_lat", "from_lon")).alias("km"),
    )
    reached = matched.groupBy("city").agg(
        F.count("*").alias("reacted_messages"), F.sum("reactions").alias("reactions"), F.sum("away").alias("away_reactions"), F.sum("km").alias("km")
    )
    counts = ["reacted_messages", "reactions", "away_reactions"]
    return messages.groupBy("city").agg(F.count("*").alias("messages")).join(reached, "city", "left").select(
        "city", "messages", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], (F.col("km") / F.col("reactions")).alias("avg_distance_km")
    )


def channel_spread(subscriptions: DataFrame, current: DataFrame) -> DataFrame:
    """Per channel, its members, the cities they are in now and the share in the largest."""
    members = subscriptions.join(current.select("user_id", "act_city"), "user_id", "left")
    cities = members.groupBy("channel_id", "act_city").agg(F.count("*").alias("n"))
    located = F.when(F.col("act_city").isNotNull(), F.col("n"))
    return cities.groupBy("channel_id").agg(
        F.sum("n").alias("members"),
        F.coalesce(F.sum(located), F.lit(0)).alias("located_members"),
        F.count("act_city").alias("cities"),
        (F.max(located) / F.sum(located)).alias("top_city_share"),
    )


def distance_histogram(pairs: DataFrame, step_m: int = 250, last_m: int = 1000) -> DataFrame:
    """Per zone, recommended pairs by distance; a distance on a bound belongs below it."""
    starts = range(0, last_m, step_m)
    metres = F.col("distance_km") * 1000

    def inside(start: int):
        low = metres >= 0 if start == 0 else metres > start
        return F.count_if(low & (metres <= start + step_m))

    bins = F.array(*[F.struct(F.lit(s).cast("long").alias("from_m"), F.lit(s + step_m).cast("long").alias("to_m"), inside(s).alias("pairs")) for s in starts])
    return pairs.groupBy("zone_id").agg(bins.alias("bins")).select("zone_id", F.inline("bins"))


def recommendation_backtest(recommended: DataFrame, new_contacts: DataFrame, current: DataFrame) -> DataFrame:
    """Per zone, recommended pairs, new contacts, and the pairs that are both.

    ``recommended`` has the zone_id of each pair. A new contact belongs to the current city of
    its user_left and is left out if that is unknown.
    """
    zones = current.select(F.col("user_id").alias("user_left"), F.col("act_city").alias("zone_id"))
    pair = ["zone_id", "user_left", "user_right"]
    both = recommended.select(*pair, F.lit(1).alias("r"), F.lit(0).alias("n")).unionByName(
        new_contacts.join(zones, "user_left").select(*pair, F.lit(0).alias("r"), F.lit(1).alias("n"))
    )
    sums = both.groupBy(*pair).agg(F.max("r").alias("r"), F.max("n").alias("n")).groupBy("zone_id").agg(
        F.sum("r").cast("long").alias("recommended"), F.sum("n").cast("long").alias("new_contacts"), F.sum(F.col("r") * F.col("n")).cast("long").alias("contacted")
    )

    def share(of: str):
        return F.when(F.col(of) > 0, F.col("contacted") / F.col(of))

    return sums.select("*", share("recommended").alias("hit_rate"), share("new_contacts").alias("coverage"))
