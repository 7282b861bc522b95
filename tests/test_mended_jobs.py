"""Marts that are written, jobs on empty logs, independent samples and long chains of contacts."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from geomarts.operators.graph import connected_components
from geomarts.operators.sampling import repeatable_sample
from geomarts.plans import jobs
from geomarts.plans.maintenance import compact_events_by_date, dedupe_event_log
from geomarts.plans.refresh import read_zone_store, write_zone_store
from geomarts.sources.events import EVENT_SCHEMA


def test_identical_rows_are_sampled_independently(spark):
    rows = spark.range(1000).select(F.lit("same").alias("a"))
    sizes = {repeatable_sample(rows.repartition(n), 0.5, 7).count() for n in (1, 5)}
    assert len(sizes) == 1
    assert 420 < sizes.pop() < 580


def test_a_long_path_and_a_star_are_whole_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    found = connected_components(spark.createDataFrame(links, "user_left long, user_right long"))
    assert {(r.component, r.component_size) for r in found.distinct().collect()} == {(0, 61), (100, 60)}


@pytest.mark.parametrize("job", [compact_events_by_date, dedupe_event_log])
def test_an_empty_log_gives_an_empty_copy(spark, scratch_dir, job):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{scratch_dir}/log")
    assert job(spark, f"{scratch_dir}/log", f"{scratch_dir}/copy").count() == 0


def test_a_week_without_rows_left_is_replaced(spark, scratch_dir, sf0001):
    counts = jobs.zone_geo_mart(spark, sf0001)
    store = f"{scratch_dir}/zones"
    write_zone_store(counts, store)
    week = counts.agg(F.min(F.to_date("week"))).first()[0]
    write_zone_store(counts.limit(0), store, [week])
    left = read_zone_store(spark, store)
    assert left.count() == counts.where(F.to_date("week") != F.lit(week)).count()
    assert isinstance(week, dt.date)


def test_a_mart_job_replaces_the_earlier_copy(spark, scratch_dir, sf0001):
    from geomarts.sources.tables import read_table

    first = jobs.user_geo_mart(spark, sf0001, out_dir=scratch_dir).count()
    jobs.user_geo_mart(spark, sf0001, out_dir=scratch_dir)
    assert read_table(spark, f"{scratch_dir}/user_geo_mart").count() == first


def test_the_city_list_may_be_a_csv_file(spark, scratch_dir, sf0001):
    for name in ("city_list", "city_zones"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    expected = {tuple(r) for r in jobs.read_cities(spark, scratch_dir).collect()}
    rows = spark.read.parquet(f"{scratch_dir}/city_list.parquet").select("id", "city", "lat", "lng")
    rows.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/city_list.csv")
    assert {tuple(r) for r in jobs.read_cities(spark, scratch_dir).collect()} == expected
