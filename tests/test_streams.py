"""Streaming jobs: a rerun with no new files changes nothing, and after late files arrive the
output equals the batch result."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from compare import rows_of
from geomarts.operators.locate import dedupe_located_messages
from geomarts.plans import jobs
from geomarts.plans.tables import Tables
from geomarts.sources.tables import batch_version_id, change_folders, write_table
from geomarts.streaming import jobs as streams
from geomarts.streaming import state


def _write_days(spark, tables_dir, out, days):
    """Copy the log's rows of the given arrival days into ``out`` as one new Parquet file."""
    ev = Tables(spark, tables_dir).events().where(F.col("date").isin([F.lit(d) for d in days]))
    ev.coalesce(1).write.mode("append").parquet(out)


def test_stream_restart_counts_nothing_twice(spark, sf0001, scratch_dir):
    days = sorted(r[0] for r in Tables(spark, sf0001).events().select("date").distinct().collect())
    src = os.path.join(scratch_dir, "incoming")
    state_z = os.path.join(scratch_dir, "zone_state")
    state_c = os.path.join(scratch_dir, "contact_state")
    cities = Tables(spark, sf0001).cities()
    half = len(days) // 2
    _write_days(spark, sf0001, src, days[:half])
    first_z = rows_of(streams.stream_zone_week_counts(spark, src, cities, state_z))
    first_c = rows_of(streams.stream_contact_pairs(spark, src, state_c))
    # A restart with no new files resumes from the saved progress and changes nothing.
    assert rows_of(streams.stream_zone_week_counts(spark, src, cities, state_z)) == first_z
    assert rows_of(streams.stream_contact_pairs(spark, src, state_c)) == first_c
    # The rest of the log arrives later, in two more files.
    _write_days(spark, sf0001, src, days[half::2])
    _write_days(spark, sf0001, src, days[half + 1 :: 2])
    assert rows_of(streams.stream_zone_week_counts(spark, src, cities, state_z)) == rows_of(
        jobs.zone_geo_mart(spark, sf0001)
    )
    assert rows_of(streams.stream_contact_pairs(spark, src, state_c)) == rows_of(jobs.contact_pairs(spark, sf0001))


def test_replayed_batch_replaces_its_first_attempt(spark, scratch_dir, monkeypatch):
    schema = state.MESSAGE_STATE_SCHEMA
    monkeypatch.setattr(state, "WHOLE_EVERY", 3)
    path = os.path.join(scratch_dir, "messages")

    def rows(*ids):
        return spark.createDataFrame([(i, i, None, None, 0.0, 0.0, "a", None, 1.0) for i in ids], schema)

    for batch, ids in [(0, [1, 2]), (1, [3]), (1, [3]), (2, [4]), (2, [4]), (3, [5])]:
        state.add_changes(rows(*ids), path, schema, batch, dedupe_located_messages)
    # An attempt that stopped partway leaves files without the mark of a complete write.
    broken = write_table(rows(9), path, version=batch_version_id(4))
    os.remove(os.path.join(broken, "_SUCCESS"))

    def users(before=None):
        return sorted(r.user_id for r in state.read_changes(spark, path, schema, before).collect())

    assert users() == [1, 2, 3, 4, 5]
    assert users(2) == [1, 2, 3]
    assert len(change_folders(spark, path)) == 2


def test_a_batch_reads_only_the_folders_of_its_users(spark, scratch_dir):
    path = os.path.join(scratch_dir, "messages")

    def messages(*users):
        return spark.createDataFrame([(u, i, None, None, 0.0, 0.0, "a", None, 1.0) for i, u in enumerate(users)], state.MESSAGE_STATE_SCHEMA)

    state.merge_messages(spark, path, messages(*range(200)), 0)
    before, after = state.merge_messages(spark, path, messages(7, 7), 1)
    assert [r.user_id for r in before.collect()] == [7] and sorted(r.message_id for r in after.collect()) == [0, 1, 7]
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", before._jdf.queryExecution().toString())
