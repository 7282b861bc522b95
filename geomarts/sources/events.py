"""The event log: declared schema, reader and flattening.

The log is Parquet, usually partitioned in ``date=YYYY-MM-DD`` folders (the arrival day). A
single Parquet file with a ``date`` column reads the same way. Filters on ``date`` become
partition filters on a partitioned log and pushed row-group filters on a flat file, so a date
range reads only the days it needs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_FIELDS = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("subscription_channel", T.LongType()),
        T.StructField("subscription_user", T.LongType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", EVENT_FIELDS),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# The four kinds of event, spelled exactly; other spellings are not counted.
EVENT_KINDS = ("message", "reaction", "subscription", "registration")

FLAT_COLUMNS = [f.name for f in EVENT_FIELDS.fields] + ["event_type", "lat", "lon", "date"]

FLAT_SCHEMA = T.StructType(
    list(EVENT_FIELDS.fields)
    + [
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)


def _conform(stored: T.StructType) -> list[Column] | None:
    """Columns casting a stored layout to the declared one, or None if it already matches."""
    if stored == EVENT_SCHEMA:
        return None
    stored_top = {f.name: f.dataType for f in stored.fields}
    cols = []
    for field in EVENT_SCHEMA.fields:
        if field.name == "event":
            inner = stored_top.get("event")
            inner_types = {f.name: f.dataType for f in inner.fields} if isinstance(inner, T.StructType) else {}
            parts = []
            for sub in EVENT_FIELDS.fields:
                if sub.name not in inner_types:
                    parts.append(F.lit(None).cast(sub.dataType).alias(sub.name))
                elif inner_types[sub.name] == sub.dataType:
                    parts.append(F.col(f"event.{sub.name}").alias(sub.name))
                else:
                    parts.append(F.col(f"event.{sub.name}").try_cast(sub.dataType).alias(sub.name))
            cols.append(F.struct(*parts).alias("event"))
        elif field.name not in stored_top:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored_top[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return cols


def _first_data_file(spark: SparkSession, path: str) -> str | None:
    """One Parquet data file under ``path``, found with a lazy recursive iterator, so a log of
    many thousands of files is not listed just to learn its stored types."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    if fs.getFileStatus(p).isFile():
        return path
    root = fs.getFileStatus(p).getPath().toUri().getPath().rstrip("/")
    files = fs.listFiles(p, True)
    while files.hasNext():
        f = files.next().getPath()
        rel = f.toUri().getPath()[len(root) :].strip("/").split("/")
        # Spark skips files and folders named _x or .x (staging, ledgers, markers).
        hidden = any(part.startswith(("_", ".")) and "=" not in part for part in rel)
        if f.getName().endswith(".parquet") and not hidden:
            return f.toString()
    return None


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Stored types of the log: one file's footer, plus ``date`` from the folder names."""
    first = _first_data_file(spark, path)
    if first is None:
        return spark.read.parquet(path).schema
    stored = spark.read.parquet(first).schema
    if "date" not in stored.fieldNames():
        stored = T.StructType(stored.fields + [T.StructField("date", T.DateType())])
    return stored


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole event log with the declared nested schema.

    The stored types are taken from one file's footer. When they match the declaration the
    log is read with the declared schema directly, in one listing; ``date`` comes from the
    ``date=`` folder names of a partitioned log. Otherwise each differing field (for example
    a datetime kept as text) is cast to its declared type with ``try_cast``, so a value that
    cannot be cast becomes null. Nested column pruning still reaches the scan, because
    Catalyst folds field access through the rebuilt struct.
    """
    fix = _conform(_stored_schema(spark, path))
    if fix is None:
        return spark.read.schema(EVENT_SCHEMA).parquet(path)
    return spark.read.parquet(path).select(*fix)


def restrict_dates(df: DataFrame, start=None, end=None, date_col: str = "date") -> DataFrame:
    """Keep rows whose arrival day lies in the inclusive range [start, end]; None is open."""
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(_as_date(start)))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(_as_date(end)))
    return df


def _as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def read_events_day(spark: SparkSession, path: str, day) -> DataFrame:
    """One arrival day of the log, ``date`` kept. On a partitioned log the filter is a
    partition filter, so only that day's folder is listed and read."""
    return flatten_events(restrict_dates(read_events(spark, path), day, day))


def filter_event_types(flat: DataFrame, kinds) -> DataFrame:
    """Rows whose ``event_type`` is exactly one of ``kinds`` (case and spaces matter)."""
    return flat.where(F.col("event_type").isin(list(kinds)))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column in ``cols`` is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def flatten_messages(flat: DataFrame, *more: str) -> DataFrame:
    """Valid messages as ``user_id, message_id, datetime, date, lat, lon`` and the columns in
    ``more``: exact type ``'message'`` with a sender and both coordinates."""
    msgs = drop_incomplete(filter_event_types(flat, ["message"]), ["message_from", "lat", "lon"])
    return msgs.select(F.col("message_from").alias("user_id"), "message_id", "datetime", "date", "lat", "lon", *more)


def flatten_subscriptions(flat: DataFrame) -> DataFrame:
    """Subscriptions with both ids as ``channel_id, user_id``."""
    subs = drop_incomplete(filter_event_types(flat, ["subscription"]), ["subscription_user", "subscription_channel"])
    return subs.select(F.col("subscription_channel").alias("channel_id"), F.col("subscription_user").alias("user_id"))


def flatten_events(events: DataFrame) -> DataFrame:
    """The six event fields under their own names, then event_type, lat, lon, date."""
    return events.select(
        *[F.col(f"event.{f.name}").alias(f.name) for f in EVENT_FIELDS.fields],
        "event_type",
        "lat",
        "lon",
        "date",
    )
