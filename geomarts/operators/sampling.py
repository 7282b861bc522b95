"""Repeatable samples, ordered heads and placement of rows.

The sample keeps a row when a 64-bit hash of the seed, the row's values and its number among
identical rows falls below ``fraction``, so repeated rows are kept independently. Unlike ``DataFrame.sample`` the choice depends only on the row, not on how the
rows are partitioned or ordered, so the same seed gives the same rows everywhere.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_TWO_53 = float(2**53)


def hash_unit(seed: int, cols: list[str]) -> Column:
    """A number in [0, 1) determined by ``seed`` and the values of ``cols``."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def repeatable_sample(df: DataFrame, fraction: float, seed: int = 42, unique_by: list[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, independently of all others.

    Identical rows are numbered before hashing; which of them gets which number doesn't matter.
    That takes a shuffle, but only of rows that can repeat: no two rows may share values of the
    columns ``unique_by`` unless one of these is null. The sample is the same with and without it.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    if fraction >= 1.0:
        return df
    own = Window.partitionBy(*df.columns).orderBy(df.columns[0])
    can_repeat = functools.reduce(Column.__or__, [F.col(c).isNull() for c in unique_by or []], F.lit(not unique_by))
    numbered = df.where(can_repeat).withColumn("_copy", F.row_number().over(own))
    if unique_by:
        numbered = df.where(~can_repeat).withColumn("_copy", F.lit(1)).unionByName(numbered)
    return numbered.where(hash_unit(seed, numbered.columns) < F.lit(float(fraction))).drop("_copy")


def earliest_rows(df: DataFrame, n: int, order: list[Column], keep: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their ``rank`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its n best rows), so
    only n rows per task ever move; the final numbering runs over those n rows alone.
    """
    if n <= 0:
        return df.limit(0).select(F.lit(1).cast("long").alias("rank"), *keep)
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("long").alias("rank"), *keep)


def spread(df: DataFrame, n: int) -> DataFrame:
    """Place the rows into exactly ``n`` partitions without changing them (round robin)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.repartition(n)
