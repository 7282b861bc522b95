"""Frequent places of users and a next-city predictor learned from travel histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geomarts.functions.geo import PLANAR_KM_PER_DEGREE
from geomarts.functions.order import history_order_key, latest_order_key
from geomarts.operators.history import with_previous
from geomarts.session import checkpoint_root


def _column(lon: Column, row: Column, step: float) -> Column:
    """Number of the cell of a latitude row that holds a longitude; cells stay roughly square."""
    return F.floor(lon * F.greatest(F.cos(F.radians((row + 0.5) * step)), F.lit(1e-6)) / step)


def _busiest_neighbours(cells: DataFrame, step: float) -> DataFrame:
    """For every cell the busiest of itself and the up to eight cells around it, as ``towards``."""
    rows = cells.select("user_id", "cell", "lon", F.explode(F.array(*[F.col("cell.row") + i for i in (-1, 0, 1)])).alias("row"))
    around = rows.select("user_id", "cell", F.explode(F.array(*[F.struct("row", (_column(F.col("lon"), F.col("row"), step) + i).alias("column")) for i in (-1, 0, 1)])).alias("near"))
    met = around.join(cells.select("user_id", F.col("cell").alias("near"), "visits"), ["user_id", "near"])
    return met.groupBy("user_id", "cell").agg(F.min_by("near", F.struct(-F.col("visits"), "near")).alias("towards"))


def frequent_places(messages: DataFrame, cell_km: float = 0.5, places: int = 3) -> DataFrame:
    """Each user's ``places`` most visited places and their share of the user's messages.

    Positions are counted in cells of about ``cell_km``. Each cell belongs with the busiest cell
    around it, and so on up to one that no neighbour exceeds. All cells that lead to the same
    peak are one place, so a place on the edge of two cells isn't counted as two. A place's
    position is the mean of its messages, and its city the most frequent one at its peak.

    Cells are counted before the shuffle, so a user who always writes from one spot costs one
    row per task, and everything after runs over cells, not messages.
    """
    step = cell_km / PLANAR_KM_PER_DEGREE
    row = F.floor(F.col("lat") / step)
    cell = F.struct(row.alias("row"), _column(F.col("lon"), row, step).alias("column"))
    checkpoint_root(messages.sparkSession)
    cells = messages.groupBy("user_id", cell.alias("cell")).agg(F.count("*").alias("visits"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.mode("city", True).alias("city")).checkpoint()
    paths = _busiest_neighbours(cells, step).checkpoint()
    while True:
        # Every round doubles the length of the paths that have been followed.
        onward = paths.select("user_id", F.col("cell").alias("towards"), F.col("towards").alias("peak"))
        followed = paths.join(onward, ["user_id", "towards"]).select("user_id", "cell", F.col("peak").alias("towards"), (F.col("peak") != F.col("towards")).alias("moved")).checkpoint()
        paths = followed.drop("moved")
        if followed.where("moved").isEmpty():
            break
    weighted = [(F.sum(F.col(c) * F.col("visits")) / F.sum("visits")).alias(c) for c in ("lat", "lon")]
    city = F.max(F.when(F.col("cell") == F.col("peak"), F.col("city"))).alias("city")
    found = cells.join(paths.withColumnRenamed("towards", "peak"), ["user_id", "cell"]).groupBy("user_id", "peak").agg(F.sum("visits").alias("visits"), *weighted, city)
    ranked = Window.partitionBy("user_id").orderBy(F.desc("visits"), "peak")
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy("user_id"))
    numbered = found.withColumn("place", F.row_number().over(ranked).cast("long")).withColumn("share", share)
    return numbered.where(F.col("place") <= places).select("user_id", "place", "lat", "lon", "city", "visits", "share")


def city_steps(messages: DataFrame) -> DataFrame:
    """Every message's ``city`` with those of the user's last two messages, ``at`` and ``before``.

    Messages are put in order day by day, so no task holds a heavy account's whole history.
    """
    rows = messages.select("user_id", "datetime", "message_id", "city")
    rows = with_previous(rows, history_order_key(), F.col("city"), "at")
    rows = with_previous(rows, history_order_key(), F.struct("city", "at"), "_last")
    return rows.withColumn("before", F.col("_last.at")).drop("_last")


def _situation(at: str, before: str) -> list[Column]:
    """What decides where a user goes next: whether they have just come here, and whether it is their usual city."""
    return [F.coalesce(F.col(at) != F.col(before), F.lit(False)).alias("arrived"), (F.col(at) == F.col("usual")).alias("is_usual")]


def predict_next_city(messages: DataFrame) -> DataFrame:
    """Most likely city of each user's next message: user_id, act_city, predicted_city and probability.

    A user can stay, go back to where they were before, or go to their usual city, from which
    they have sent most messages. How likely each is depends on whether they have just come to
    their current city and whether it is the usual one. These shares are counted over the moves of
    all users; ``probability`` is the share of the choice made.
    """
    steps = city_steps(messages)
    visits = messages.groupBy("user_id", "city").agg(F.count("*").alias("n"))
    usual = visits.groupBy("user_id").agg(F.min_by("city", F.struct(-F.col("n"), "city")).alias("usual"))
    moves = steps.where("at is not null").join(usual, "user_id")
    shares = moves.groupBy(*_situation("at", "before")).agg(
        F.avg((F.col("city") == F.col("at")).cast("double")).alias("stay"),
        F.avg(F.coalesce(F.col("city") == F.col("before"), F.lit(False)).cast("double")).alias("back"),
        F.avg((F.col("city") == F.col("usual")).cast("double")).alias("home"),
    )
    now = steps.groupBy("user_id").agg(F.max_by(F.struct("city", "at"), latest_order_key()).alias("last")).join(usual, "user_id")
    now = now.select("user_id", F.col("last.city").alias("act_city"), F.col("last.at").alias("before"), "usual")
    # At most four rows, one per situation.
    known = now.select("*", *_situation("act_city", "before")).join(F.broadcast(shares), ["arrived", "is_usual"], "left")
    choices = [("stay", "act_city"), ("back", "before"), ("home", "usual")]
    best = F.greatest(*[F.when(F.col(city).isNotNull(), F.struct(F.coalesce(share, F.lit(0.0)).alias("probability"), F.lit(-i).alias("order"), F.col(city).alias("city"))) for i, (share, city) in enumerate(choices)])
    return known.withColumn("best", best).select("user_id", "act_city", F.col("best.city").alias("predicted_city"), F.when(F.col("stay").isNotNull(), F.col("best.probability")).alias("probability"))
