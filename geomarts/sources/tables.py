"""Parquet tables that are replaced whole, atomically, and small run ledgers.

A table at ``path`` is a set of versions ``path/version=<id>``. A write creates a new
version folder and is complete once Spark's job commit leaves ``_SUCCESS`` in it; readers
take the newest complete version. A write that stops partway therefore never shows: the
earlier version stays current, and a rerun simply writes another version. Earlier versions
are left in place for readers still using them; expiring them is a storage retention
setting, not part of a job.

A ledger is a folder of empty marker files, one per finished unit of work (a loaded batch,
a merged day), written only after that unit's data is committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def new_version_id() -> str:
    """Sortable, unique version name: zero-padded milliseconds, then a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def batch_version_id(batch_id: int, whole: bool = False) -> str:
    """Version name for the output of stream batch ``batch_id``: the zero-padded id, then a
    random suffix, so a retried batch writes beside an incomplete earlier attempt. ``whole``
    marks a copy that stands for all batches before it as well."""
    return f"b{int(batch_id):015d}-{'whole-' if whole else ''}{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str, before_batch: int | None = None) -> str | None:
    """Folder of the newest complete version of the table at ``path``, or None.

    With ``before_batch``, only versions written by stream batches with a smaller id count, so
    a replayed batch sees exactly the state its first attempt saw.
    """
    versions = sorted(n for n in _children(spark, path) if n.startswith(_VERSION_PREFIX))
    if before_batch is not None:
        limit = f"{_VERSION_PREFIX}b{int(before_batch):015d}"
        versions = [n for n in versions if n.startswith(f"{_VERSION_PREFIX}b") and n < limit]
    for name in reversed(versions):
        folder = f"{path.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def change_folders(spark: SparkSession, path: str, before_batch: int | None = None) -> list[str]:
    """Folders that make up a table kept as changes per stream batch: those back to the newest
    whole copy, one complete folder for each batch (with an id below ``before_batch``, if given).
    """
    prefix = f"{_VERSION_PREFIX}b"
    limit = "~" if before_batch is None else f"{prefix}{int(before_batch):015d}"
    folders, last = [], None
    for name in sorted((n for n in _children(spark, path) if n.startswith(prefix) and n < limit), reverse=True):
        batch = name.split("-")[0]
        if batch != last and path_exists(spark, f"{path.rstrip('/')}/{name}/_SUCCESS"):
            folders.append(f"{path.rstrip('/')}/{name}")
            last = batch
            if "-whole-" in name:
                break
    return folders


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    files_per_partition: int | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new complete version of the table at ``path``; return its folder.

    ``files_per_partition`` bounds the number of files per value of ``partition_by``: rows
    are hash-distributed on the partition columns plus a bucket in [0, n), so each partition
    value is written by at most n tasks, one file each.
    """
    folder = f"{path.rstrip('/')}/{_VERSION_PREFIX}{version or new_version_id()}"
    out = df
    if partition_by and files_per_partition:
        from pyspark.sql import functions as F

        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        out = (
            df.withColumn("_bucket", bucket)
            .repartition(*[F.col(c) for c in partition_by], F.col("_bucket"))
            .drop("_bucket")
        )
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def read_table(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """Read the newest complete version of a table written by :func:`write_table`."""
    folder = latest_version(spark, path, before_batch)
    if folder is None:
        raise FileNotFoundError(f"no complete version of table {path}")
    return spark.read.option("basePath", folder).parquet(folder)


def read_table_or(spark: SparkSession, path: str, empty: DataFrame, before_batch: int | None = None) -> DataFrame:
    """:func:`read_table`, or ``empty`` when the table has no complete version yet."""
    if latest_version(spark, path, before_batch):
        return read_table(spark, path, before_batch)
    return empty


def ledger_entries(spark: SparkSession, path: str) -> set[str]:
    """Names of the units recorded as done in the ledger at ``path``."""
    return {n for n in _children(spark, path) if not n.startswith((".", "_"))}


def ledger_record(spark: SparkSession, path: str, entry: str) -> None:
    """Mark ``entry`` done. Creating an empty file is atomic on the stores Spark writes to."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{entry}")
    out = fs.create(p, True)
    out.close()
