"""Position tables ``(user_id, lat, lon)`` supplied by the caller."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

POSITION_COLUMNS = ("user_id", "lat", "lon")


class PositionInputError(ValueError):
    """A position input is missing or lacks ``user_id``, ``lat`` or ``lon``."""


def check_positions(df: DataFrame) -> DataFrame:
    """Select and type the three position columns, failing if any is absent."""
    missing = [c for c in POSITION_COLUMNS if c not in df.columns]
    if missing:
        raise PositionInputError(f"position input lacks column(s) {missing}; it has {df.columns}")
    return df.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    )


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet position table by path; fail if it is missing or lacks a column."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        raise PositionInputError(f"cannot read position table {path}: {exc}") from exc
    return check_positions(df)


def positions_with_fallback(
    spark: SparkSession, preferred_path: str, fallback: DataFrame | None
) -> tuple[DataFrame, str]:
    """The preferred position table if it is readable and complete, else ``fallback``.

    Returns the positions and the name of the source used (``'preferred'`` or ``'fallback'``),
    which is also logged. With no usable input at all the error is raised: no position rows
    are ever invented.
    """
    try:
        df = read_positions(spark, preferred_path)
        log.info("positions: using the preferred source %s", preferred_path)
        return df, "preferred"
    except PositionInputError as exc:
        if fallback is None:
            raise
        log.warning("positions: preferred source unusable (%s); using the fallback table", exc)
        return check_positions(fallback), "fallback"


def usable_positions(positions: DataFrame) -> DataFrame:
    """Positions with both coordinates present."""
    return positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
