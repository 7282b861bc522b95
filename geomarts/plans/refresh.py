"""Scheduled refreshes: all three marts, the incremental user mart and zone-week backfills."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.time import week_start
from geomarts.operators.locate import (
    MESSAGE_COLUMNS,
    dedupe_located_messages,
    events_from_messages,
    located_messages,
    located_other_events,
)
from geomarts.operators.users import USER_MART_COLUMNS, user_geo_mart
from geomarts.operators.zones import ZONE_MART_COLUMNS, zone_week_counts
from geomarts.plans.marts import build_friend_mart
from geomarts.sources.events import restrict_dates
from geomarts.sources.tables import ledger_entries, ledger_record, path_exists, read_table, write_table
from geomarts.streaming.state import add_changes, newest, read_changes

log = logging.getLogger(__name__)

MARTS = ("user_geo_mart", "zone_geo_mart", "friend_recommendation_mart")


def _with_one_retry(what: str, fn):
    try:
        return fn()
    except Exception:
        log.exception("%s failed; retrying once", what)
        return fn()


def refresh_marts(
    spark: SparkSession,
    flat_events: DataFrame,
    cities: DataFrame,
    out_dir: str,
    as_of,
    start=None,
    end=None,
) -> DataFrame:
    """Rebuild and replace the user, zone and friend marts under ``out_dir``, user mart first.

    Located messages are computed once, kept on memory and disk, and shared by the three
    marts. Each mart is written as a new complete version of its table (readers never see a
    mix of old and new rows), and each write is retried once. A rerun with the same
    parameters writes the same rows. Returns ``(mart, rows)`` as written.
    """
    flat = restrict_dates(flat_events, start, end)
    messages = located_messages(flat, cities).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        builders = {
            "user_geo_mart": lambda: user_geo_mart(messages),
            "zone_geo_mart": lambda: zone_week_counts(
                events_from_messages(messages).unionByName(located_other_events(flat, cities))
            ),
            "friend_recommendation_mart": lambda: build_friend_mart(flat, cities, as_of, messages=messages),
        }
        rows = []
        for name in MARTS:
            path = f"{out_dir.rstrip('/')}/{name}"
            _with_one_retry(f"writing {name}", lambda: write_table(builders[name](), path))
            rows.append((name, read_table(spark, path).count()))
    finally:
        messages.unpersist()
    return spark.createDataFrame(rows, "mart STRING, rows BIGINT")


# --- incremental user mart --------------------------------------------------------------

#: The stored mart: for every merge, the rows of the users it touched. ``batch`` numbers the merges.
_STORED_MART = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("travel_count", T.LongType()),
        T.StructField("travel_array", T.ArrayType(T.StringType())),
        T.StructField("local_time", T.TimestampNTZType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _store_paths(store: str) -> tuple[str, str, str]:
    s = store.rstrip("/")
    return f"{s}/history", f"{s}/mart", f"{s}/_merged"


def _write_history(located: DataFrame, history: str) -> None:
    (
        located.select(*MESSAGE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(history)
    )


def _read_history(located: DataFrame, history: str, day: str | None = None) -> DataFrame:
    """The stored messages, or those of one arrival day, with the columns of ``located``; no rows if no day had any.

    A day is read from its own folder, so that Spark knows how small it is and can leave the
    whole history in place when the two are joined.
    """
    spark = located.sparkSession
    reader = spark.read.schema(located.select(*MESSAGE_COLUMNS).schema).option("basePath", history)
    if day is None:
        return reader.parquet(history)
    folder = f"{history}/date={day}"
    return reader.parquet(folder) if path_exists(spark, folder) else reader.parquet(history).where(F.col("date") == day)


def read_user_store(spark: SparkSession, store: str) -> DataFrame:
    """The user mart as the merges so far have left it: every user's latest row."""
    return newest(read_changes(spark, _store_paths(store)[1], _STORED_MART)).select(*USER_MART_COLUMNS)


def _store_rows(rows: DataFrame, mart: str, batch: int) -> None:
    add_changes(rows.withColumn("batch", F.lit(batch).cast("long")), mart, _STORED_MART, batch, newest)


def init_user_store(spark: SparkSession, store: str, flat_events: DataFrame, cities: DataFrame, start, end) -> DataFrame:
    """Create a user-mart store from arrival days [start, end]: the located-message history
    (partitioned by arrival day), the mart itself and the ledger of merged days."""
    history, mart, ledger = _store_paths(store)
    flat = restrict_dates(flat_events, start, end)
    days = [r["date"] for r in flat.select("date").distinct().collect()]
    located = located_messages(flat, cities)
    _write_history(located, history)
    _store_rows(user_geo_mart(_read_history(located, history)), mart, 0)
    for d in days:
        ledger_record(spark, ledger, str(d))
    return read_user_store(spark, store)


def merge_user_day(spark: SparkSession, store: str, flat_events: DataFrame, cities: DataFrame, day) -> DataFrame:
    """Merge one arrival day into the user-mart store instead of rebuilding it.

    The day's located messages are added to the history (a rerun replaces the same
    partition). Only users with a message that day are recomputed, from their whole history,
    so a late message takes its place by datetime and a re-delivered copy of an earlier
    message collapses exactly as in a full rebuild. Only their rows are written; they take the
    place of the users' earlier rows when the mart is read, and now and then the mart is written
    whole, which bounds the rows to read. A day already in the ledger is skipped, so merging it
    twice changes nothing. A merge that stopped before the ledger was written is done again.
    """
    history, mart, ledger = _store_paths(store)
    day, merged = str(day), ledger_entries(spark, ledger)
    if day in merged:
        return read_user_store(spark, store)
    d = _dt.date.fromisoformat(day)
    new = located_messages(restrict_dates(flat_events, d, d), cities)
    _write_history(new, history)
    touched = _read_history(new, history, day).select("user_id").distinct()
    hist = _read_history(new, history).join(touched, "user_id", "left_semi")
    _store_rows(user_geo_mart(dedupe_located_messages(hist)), mart, len(merged) + 1)
    ledger_record(spark, ledger, day)
    return read_user_store(spark, store)


def merge_user_days(spark: SparkSession, store: str, flat_events: DataFrame, cities: DataFrame, days) -> DataFrame:
    """Merge arrival days one after another, in order; returns the mart after the last."""
    for d in sorted(str(x) for x in days):
        merge_user_day(spark, store, flat_events, cities, d)
    return read_user_store(spark, store)


# --- zone-week backfill -----------------------------------------------------------------


def _week_dates(days) -> list[_dt.date]:
    out = set()
    for d in days:
        d = d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))
        out.add(d - _dt.timedelta(days=d.weekday()))
    return sorted(out)


def write_zone_store(counts: DataFrame, store: str, weeks: list[_dt.date] | None = None) -> None:
    """Write zone-mart rows into the store, replacing only the weeks present in ``counts``.

    Each of ``weeks`` is replaced even if it has no rows left: an empty row takes its place.

    The store is partitioned by ``week_date`` (the Monday as a date), so dynamic partition
    overwrite replaces whole weeks and leaves the other weeks' files untouched.
    """
    rows = counts.withColumn("week_date", F.to_date("week")).withColumn("is_empty", F.lit(False))
    if weeks:
        marks = counts.sparkSession.createDataFrame([(w, True) for w in weeks], "week_date date, is_empty boolean")
        rows = rows.unionByName(marks, allowMissingColumns=True)
    (
        rows
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_date")
        .parquet(store)
    )


def read_zone_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).where(~F.col("is_empty")).select(*ZONE_MART_COLUMNS)


def _valid_messages(flat: DataFrame) -> DataFrame:
    return flat.where(
        (F.col("event_type") == "message")
        & F.col("message_from").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )


def backfill_zone_weeks(
    spark: SparkSession, store: str, flat_events: DataFrame, cities: DataFrame, start, end, first=None
) -> DataFrame:
    """Recompute and replace only the zone-mart weeks touched by arrival days [start, end].

    Touched weeks are the weeks of those days, plus any week holding another copy of a
    message that arrived in them (a new copy can displace the chosen one). Each touched week is
    recounted from all its rows up to ``end``; message copies are deduplicated against every
    copy from ``first`` to ``end``, so the result equals a full rebuild. Other weeks stay as
    stored. Rerunning the same range writes the same rows.
    """
    start = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(str(start))
    end = end if isinstance(end, _dt.date) else _dt.date.fromisoformat(str(end))
    span = restrict_dates(flat_events, first, end)
    new_keys = (
        _valid_messages(restrict_dates(span, start, end))
        .where(F.col("message_id").isNotNull())
        .select(F.col("message_from").alias("_u"), F.col("message_id").alias("_m"))
        .distinct()
    )
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    copies_days = [
        r["date"]
        for r in _valid_messages(span)
        .join(new_keys, (F.col("message_from") == F.col("_u")) & (F.col("message_id") == F.col("_m")), "left_semi")
        .select("date")
        .distinct()
        .collect()
    ]
    weeks = _week_dates(days + copies_days)
    in_weeks = F.to_date(week_start("date")).isin([F.lit(w) for w in weeks])
    rows = span.where(in_weeks)
    # Copies anywhere in the span of the messages counted in these weeks.
    keys = (
        _valid_messages(rows)
        .where(F.col("message_id").isNotNull())
        .select(F.col("message_from").alias("_u"), F.col("message_id").alias("_m"))
        .distinct()
    )
    keyed = _valid_messages(span).join(
        keys, (F.col("message_from") == F.col("_u")) & (F.col("message_id") == F.col("_m")), "left_semi"
    )
    unkeyed = _valid_messages(rows).where(F.col("message_id").isNull())
    msgs = located_messages(keyed.unionByName(unkeyed), cities)
    counted = events_from_messages(msgs).where(F.to_date("week").isin([F.lit(w) for w in weeks]))
    events = counted.unionByName(located_other_events(rows, cities))
    write_zone_store(zone_week_counts(events), store, weeks)
    return read_zone_store(spark, store)


def zone_store_exists(spark: SparkSession, store: str) -> bool:
    return path_exists(spark, store)
