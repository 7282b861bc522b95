"""Ranked friends: traits by brute force, and contacts that happened later on the given log."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from geomarts.operators.social import contact_pairs
from geomarts.plans import jobs
from geomarts.plans.tables import Tables
from sparkfixtures import data_root


def test_odd_rows_keep_every_pair(spark, odd):
    pairs = jobs.pairs_within_radius(spark, odd).count()
    found = jobs.rank_friend_recommendations(spark, odd)
    assert found.count() == 2 * pairs and found.where("score is null or isnan(score)").count() == 0


def test_later_contacts_are_ranked_higher(spark, scratch_dir):
    """Learned and ranked on the first weeks; compared with who messaged in the last four."""
    given = Tables(spark, os.path.join(data_root(), "sf0.1"))
    since = F.lit(given.arrival_days()[1] - dt.timedelta(days=27))
    given.events().where(F.col("date") < since).write.parquet(f"{scratch_dir}/geo_events.parquet")
    given.raw_cities().write.parquet(f"{scratch_dir}/city_list.parquet")
    given.zones().write.parquet(f"{scratch_dir}/city_zones.parquet")
    later = contact_pairs(given.flat().where(F.col("date") >= since)).select("user_left", "user_right", F.lit(True).alias("met"))
    ranked = jobs.rank_friend_recommendations(spark, scratch_dir).withColumn("user_left", F.least("user_id", "friend_id")).withColumn("user_right", F.greatest("user_id", "friend_id"))
    rows = ranked.join(later, ["user_left", "user_right"], "left").select("score", F.coalesce("met", F.lit(False)).alias("met")).toPandas()
    places, met = rows["score"].rank(), rows["met"]
    n = int(met.sum())
    won = (places[met].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    assert n >= 200 and won >= 0.75, (n, won)
