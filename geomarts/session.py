"""Session settings and the shared work folder.

Jobs that write (marts, compacted logs, stream state) and jobs that cut lineage with
``checkpoint()`` use the folder named by ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage, so it is read from the session and never invented; only a local
session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC session time zone, ANSI mode and adaptive execution
    (runtime coalescing of shuffle partitions and splitting of skewed join partitions)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder. A local session with
    neither gets a new folder, which is then also set as the checkpoint folder. A cluster
    session with neither is an error, since a machine-local folder would be lost with its host.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="geomarts-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for one job; a new unique one per run by default."""
    base = "/".join([checkpoint_root(spark), "geomarts", *parts])
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base
