"""Plan shape (pushdown, pruning, no Python or Cartesian operators), file round trips, and
restartable writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from geomarts.plans import jobs
from geomarts.plans.maintenance import compact_events_by_date, dedupe_event_log
from geomarts.plans.refresh import refresh_marts
from geomarts.plans.tables import Tables
from geomarts.sources.cities import parse_cities, read_city_file
from geomarts.sources.events import read_events, read_events_day
from geomarts.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "name",
    ["user_geo_mart", "zone_geo_mart", "friend_recommendation_mart", "friend_recommendation_mart_planar", "pairs_within_radius"],
)
def test_marts_have_no_python_or_cartesian_operators(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.count()
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan of {name}"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.located_messages(spark, sf0001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,message)" in plan
    assert "message_to" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_date_range_prunes_partitions_of_a_partitioned_log(spark, sf0001, scratch_dir):
    src = Tables(spark, sf0001).path("geo_events")
    out = os.path.join(scratch_dir, "log")
    read_events(spark, src).write.partitionBy("date").parquet(out)
    day = dt.date(2025, 3, 10)
    df = read_events_day(spark, out, day)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-03-10" in plan
    assert df.where(F.col("date") != F.lit(day)).count() == 0
    assert df.count() == read_events(spark, src).where(F.col("date") == F.lit(day)).count()
    assert "date" in df.columns


def test_declared_schema_casts_stored_text(spark, scratch_dir):
    rows = [((1, 2, 3, "2025-03-03 10:00:00", None, None), "message", 1.0, 2.0, dt.date(2025, 3, 3)),
            ((4, 5, 6, "not a time", None, None), "message", 1.0, 2.0, dt.date(2025, 3, 3))]
    schema = (
        "event STRUCT<message_id: BIGINT, message_from: BIGINT, message_to: BIGINT, datetime: STRING, "
        "subscription_channel: BIGINT, subscription_user: BIGINT>, event_type STRING, lat DOUBLE, lon DOUBLE, date DATE"
    )
    path = os.path.join(scratch_dir, "text_times")
    spark.createDataFrame(rows, schema).write.parquet(path)
    got = read_events(spark, path)
    assert dict(got.dtypes)["event"].startswith("struct<message_id:bigint,message_from:bigint,message_to:bigint,datetime:timestamp_ntz")
    times = sorted((r[0] for r in got.select("event.datetime").collect()), key=lambda t: t is None)
    assert times == [dt.datetime(2025, 3, 3, 10, 0), None]


def test_city_csv_round_trip(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    raw = t.raw_cities()
    path = os.path.join(scratch_dir, "cities_csv")
    raw.coalesce(1).write.option("header", True).option("quoteAll", True).csv(path)
    from_csv = parse_cities(read_city_file(spark, path), t.zones())
    assert rows_of(from_csv) == rows_of(t.cities())
    semi = os.path.join(scratch_dir, "cities_semicolon")
    raw.coalesce(1).write.option("header", True).option("sep", ";").csv(semi)
    assert rows_of(parse_cities(read_city_file(spark, semi, sep=";"), t.zones())) == rows_of(t.cities())


def test_missing_city_file_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception):
        read_city_file(spark, os.path.join(scratch_dir, "nowhere.csv"))


def test_compaction_bounds_files_and_keeps_rows(spark, sf0001, scratch_dir):
    src = Tables(spark, sf0001).path("geo_events")
    out = os.path.join(scratch_dir, "compacted")
    got = compact_events_by_date(spark, src, out, files_per_day=2)
    assert rows_of(got) == rows_of(jobs.read_events(spark, sf0001))
    version = [d for d in os.listdir(out) if d.startswith("version=")][0]
    for day in os.listdir(os.path.join(out, version)):
        if day.startswith("date="):
            files = [f for f in os.listdir(os.path.join(out, version, day)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2


def test_dedupe_in_batches_any_order_and_rerun(spark, sf0001, scratch_dir):
    src = Tables(spark, sf0001).path("geo_events")
    days = sorted(r[0] for r in read_events(spark, src).select("date").distinct().collect())
    a = os.path.join(scratch_dir, "clean_a")
    b = os.path.join(scratch_dir, "clean_b")
    dedupe_event_log(spark, src, a, days[::2])
    once = rows_of(dedupe_event_log(spark, src, a, days))
    dedupe_event_log(spark, src, b, days[1::2][::-1])
    dedupe_event_log(spark, src, b, days[:3])
    other = rows_of(dedupe_event_log(spark, src, b))
    again = rows_of(dedupe_event_log(spark, src, a))
    want = rows_of(jobs.read_events(spark, sf0001).distinct())
    assert once == other == again == want


def test_refresh_twice_gives_the_same_marts(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    as_of = t.default_as_of()
    out = os.path.join(scratch_dir, "marts")
    first = rows_of(refresh_marts(spark, t.flat(), t.cities(), out, as_of))
    user1 = rows_of(read_table(spark, f"{out}/user_geo_mart"))
    second = rows_of(refresh_marts(spark, t.flat(), t.cities(), out, as_of))
    assert first == second
    assert user1 == rows_of(read_table(spark, f"{out}/user_geo_mart")) == rows_of(jobs.user_geo_mart(spark, sf0001))
    assert rows_of(read_table(spark, f"{out}/zone_geo_mart")) == rows_of(jobs.zone_geo_mart(spark, sf0001))


def test_incremental_user_mart_equals_rebuild_and_rerun_is_a_no_op(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "user_store")
    first = rows_of(jobs.merge_user_mart_increment(spark, sf0001, store=store, recent_days=4))
    assert first == rows_of(jobs.user_geo_mart(spark, sf0001))
    assert rows_of(jobs.merge_user_mart_increment(spark, sf0001, store=store, recent_days=4)) == first


def test_backfill_equals_rebuild_and_rerun_is_a_no_op(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "zone_store")
    first = rows_of(jobs.backfill_late_zone_weeks(spark, sf0001, store=store, recent_days=10))
    assert first == rows_of(jobs.zone_geo_mart(spark, sf0001))
    assert rows_of(jobs.backfill_late_zone_weeks(spark, sf0001, store=store, recent_days=10)) == first


def test_quarantine_splits_every_row_once(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "quarantine")
    bad = jobs.quarantine_invalid_events(spark, sf0001, out_dir=out)
    clean = read_table(spark, f"{out}/clean")
    assert bad.count() + clean.count() == jobs.read_events(spark, sf0001).count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"bad_type", "no_position", "no_time", "no_user"}


def test_fallback_positions_only_when_preferred_is_unusable(spark, sf0001, scratch_dir):
    from geomarts.sources.positions import PositionInputError, positions_with_fallback

    good = Tables(spark, sf0001).path("user_positions")
    fallback = spark.createDataFrame([(1, 0.0, 0.0)], "user_id BIGINT, lat DOUBLE, lon DOUBLE")
    assert positions_with_fallback(spark, good, fallback)[1] == "preferred"
    assert positions_with_fallback(spark, os.path.join(scratch_dir, "missing"), fallback)[1] == "fallback"
    no_lat = os.path.join(scratch_dir, "no_lat")
    spark.createDataFrame([(1, 2.0)], "user_id BIGINT, lon DOUBLE").write.parquet(no_lat)
    assert positions_with_fallback(spark, no_lat, fallback)[1] == "fallback"
    with pytest.raises(PositionInputError):
        positions_with_fallback(spark, no_lat, None)
