"""The stored user mart: what a merged day writes, and merges that stop partway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from geomarts.operators.locate import dedupe_located_messages, located_messages
from geomarts.operators.users import user_geo_mart
from geomarts.plans import refresh
from geomarts.plans.tables import Tables
from geomarts.sources.tables import change_folders
from geomarts.streaming.state import MESSAGE_STATE_SCHEMA


def test_a_merged_day_writes_only_the_users_it_touches(spark, sf0001, scratch_dir, monkeypatch):
    t = Tables(spark, sf0001)
    first, last = t.arrival_days()
    split = last - dt.timedelta(days=2)
    refresh.init_user_store(spark, scratch_dir, t.flat(), t.cities(), first, split)

    def stopped(*_):
        raise OSError("made up for the test")

    day = split + dt.timedelta(days=1)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(refresh, "ledger_record", stopped)
        refresh.merge_user_day(spark, scratch_dir, t.flat(), t.cities(), day)
    merged = refresh.merge_user_day(spark, scratch_dir, t.flat(), t.cities(), day)

    touched = located_messages(t.flat(day, day), t.cities()).select("user_id").distinct().count()
    newest_folder = change_folders(spark, f"{scratch_dir}/mart")[0]
    assert spark.read.parquet(newest_folder).count() == touched < merged.count()
    assert rows_of(merged) == rows_of(user_geo_mart(located_messages(t.flat(first, day), t.cities())))


def test_a_mart_written_whole_stays_the_same(spark, sf0001, scratch_dir, monkeypatch):
    monkeypatch.setattr("geomarts.streaming.state.WHOLE_EVERY", 2)
    t = Tables(spark, sf0001)
    first, last = t.arrival_days()
    days = [last - dt.timedelta(days=i) for i in range(3)]
    refresh.init_user_store(spark, scratch_dir, t.flat(), t.cities(), first, last - dt.timedelta(days=3))
    merged = refresh.merge_user_days(spark, scratch_dir, t.flat(), t.cities(), days)
    assert len(change_folders(spark, f"{scratch_dir}/mart")) <= 2
    assert rows_of(merged) == rows_of(user_geo_mart(located_messages(t.flat(), t.cities())))


def test_a_heavy_account_is_spread_over_tasks(spark):
    messages = spark.createDataFrame([(1, i, None, None, 0.0, 0.0, "a", None, 1.0) for i in range(200)], MESSAGE_STATE_SCHEMA)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        chosen = dedupe_located_messages(messages.repartition("user_id")).select(F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(chosen) == 200 and len({row.task for row in chosen}) > 1


def test_a_day_without_messages_changes_nothing(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    first, last = t.arrival_days()
    before = rows_of(refresh.init_user_store(spark, scratch_dir, t.flat(), t.cities(), first, last))
    assert rows_of(refresh.merge_user_day(spark, scratch_dir, t.flat(), t.cities(), last + dt.timedelta(days=1))) == before
