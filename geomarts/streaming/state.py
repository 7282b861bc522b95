"""Exactly-once bookkeeping shared by the streaming jobs.

The jobs read the event log as a stream of Parquet files with the declared schema and do
their work in ``foreachBatch``. Every table a batch writes is a new version named after the
batch id (see :mod:`geomarts.sources.tables`), and every batch reads the state as of the
batches before it. A batch that is run again after a failure (Structured Streaming replays
any batch it has not committed) therefore recomputes exactly what its first attempt wrote,
so no row is ever counted twice. Tables that grow with the log are kept as the changes of each
batch, so a batch writes no more than it changed; now and then one is written whole. Progress through the input files is kept in the query's
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.operators.locate import MESSAGE_COLUMNS, dedupe_located_messages
from geomarts.session import checkpoint_root
from geomarts.sources.events import EVENT_SCHEMA
from geomarts.sources.tables import batch_version_id, change_folders, read_table_or, write_table

#: Batches after which a table kept as changes is written whole, which bounds the folders to read.
WHOLE_EVERY = 50
#: Folders by user that stored messages are dealt to, so a batch reads only those of its users.
USER_BUCKETS = 32

MESSAGE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("city_timezone", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)


def read_event_stream(spark: SparkSession, source: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The event log as a stream of Parquet files, read with the declared schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``process`` on every micro-batch of the files present now, then stop.

    ``availableNow`` processes everything that has arrived, in as many batches as the read
    options ask for, and the checkpoint records progress so the next run resumes after it.
    """
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_state(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The table at ``path`` as the batches before ``batch_id`` left it."""
    return read_table_or(spark, path, empty(spark, schema), before_batch=batch_id)


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    write_table(df, path, version=batch_version_id(batch_id))


def read_changes(spark: SparkSession, path: str, schema: T.StructType, before_batch: int | None = None) -> DataFrame:
    """All rows that the batches before ``before_batch`` (default: all) added to a table of changes."""
    folders = change_folders(spark, path, before_batch)
    return spark.read.schema(schema).parquet(*folders) if folders else empty(spark, schema)


def add_changes(
    df: DataFrame, path: str, schema: T.StructType, batch_id: int, fold: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None
) -> None:
    """Add a batch's rows to a table of changes. ``fold`` drops the rows that later ones replaced."""
    whole = batch_id % WHOLE_EVERY == WHOLE_EVERY - 1
    df = df.select(*schema.names)
    if whole:
        df = fold(read_changes(df.sparkSession, path, schema, batch_id).unionByName(df)).select(*schema.names)
    write_table(df, path, partition_by, files_per_partition=1, version=batch_version_id(batch_id, whole))


def newest(changes: DataFrame, key: str = "user_id") -> DataFrame:
    """For every key the row of its latest ``batch``."""
    return changes.groupBy(key).agg(F.max_by(F.struct(*[c for c in changes.columns if c != key]), "batch").alias("row")).select(key, "row.*")


def merge_messages(spark: SparkSession, path: str, new_located: DataFrame, batch_id: int):
    """Add a batch's located messages to the stored ones, whose copies are collapsed on reading.

    Returns ``(before, after)``: the chosen copies of all users with a message in the batch,
    without and with its messages, by the same rule as a full rebuild. Messages are stored in
    folders by user, of which only those of the batch's users are read.
    """
    checkpoint_root(spark)
    schema = T.StructType([*MESSAGE_STATE_SCHEMA, T.StructField("bucket", T.IntegerType())])
    new = new_located.select(*MESSAGE_COLUMNS, F.pmod(F.hash("user_id"), F.lit(USER_BUCKETS)).alias("bucket")).checkpoint()
    add_changes(new, path, schema, batch_id, dedupe_located_messages, ["bucket"])
    buckets = [row["bucket"] for row in new.select("bucket").distinct().collect()]
    stored = read_changes(spark, path, schema, batch_id).where(F.col("bucket").isin(buckets)).drop("bucket")
    new = new.drop("bucket")
    earlier = stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
    return dedupe_located_messages(earlier), dedupe_located_messages(earlier.unionByName(new))
