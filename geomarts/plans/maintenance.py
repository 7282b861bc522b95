"""Maintenance of the event log: quarantine, compaction and a deduplicated clean copy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators.quality import split_quarantine
from geomarts.session import work_dir
from geomarts.sources.events import EVENT_SCHEMA, flatten_events, read_events
from geomarts.sources.tables import ledger_entries, ledger_record, path_exists, read_table, write_table

log = logging.getLogger(__name__)


def quarantine_events(spark: SparkSession, flat_events: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write clean rows (partitioned by date) and quarantined rows with their reason to two
    tables under ``out_dir``, log the count per reason, and return the quarantined rows."""
    out_dir = out_dir or work_dir(spark, "quarantine")
    clean, bad = split_quarantine(flat_events)
    write_table(clean, f"{out_dir}/clean", partition_by=["date"])
    write_table(bad, f"{out_dir}/quarantine")
    quarantined = read_table(spark, f"{out_dir}/quarantine")
    for row in quarantined.groupBy("reason").count().orderBy("reason").collect():
        log.info("quarantined %s rows: %s", row["reason"], row["count"])
    return quarantined


def compact_events_by_date(spark: SparkSession, events_path: str, out_path: str, files_per_day: int = 1) -> DataFrame:
    """Rewrite the log partitioned by arrival day with at most ``files_per_day`` files per day.

    The copy is a new version of the table at ``out_path`` and becomes current only once it is
    complete. Returns the written copy, read back and flattened.
    """
    if files_per_day < 1:
        raise ValueError("files_per_day must be at least 1")
    events = read_events(spark, events_path)
    folder = write_table(events, out_path, partition_by=["date"], files_per_partition=files_per_day)
    return flatten_events(spark.read.schema(EVENT_SCHEMA).parquet(folder))


def dedupe_event_log(spark: SparkSession, events_path: str, clean_path: str, days: list | None = None) -> DataFrame:
    """Load arrival days of the log into a clean copy without exact re-deliveries.

    Exact copies agree in every column, ``date`` included, so one arrival day is a batch that
    can be deduplicated on its own. Each load writes its days with dynamic partition overwrite
    (a rerun replaces the same partitions with the same rows) and then records the days in the
    ledger ``clean_path/_loaded``; days already recorded are skipped. Loading days in any order
    or in several runs gives the same table. ``days=None`` loads every day not yet loaded.
    Returns the clean copy, flattened.
    """
    ledger = f"{clean_path.rstrip('/')}/_loaded"
    done = ledger_entries(spark, ledger)
    events = read_events(spark, events_path)
    if days is None:
        days = [r["date"] for r in events.select("date").distinct().collect()]
    pending = sorted({str(d) for d in days} - done)
    if pending:
        batch = events.where(F.col("date").isin([F.lit(d).cast("date") for d in pending])).distinct()
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(clean_path)
        )
        for d in pending:
            ledger_record(spark, ledger, d)
        log.info("loaded %d day(s) into %s", len(pending), clean_path)
    if not path_exists(spark, clean_path):
        return flatten_events(events.limit(0))
    return flatten_events(spark.read.schema(EVENT_SCHEMA).parquet(clean_path))
