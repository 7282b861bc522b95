"""Ordering keys shared by the user mart, its parts and the friend mart.

A user's located messages are ordered by datetime ascending with null times last, then
message_id ascending with null ids last, then city. Spark orders nulls first in ascending
order and struct comparison does the same, so each key leads a nullable field with an
explicit null flag. The keys compare correctly with ``min``/``max``/``array_sort``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def history_order_key(datetime: str = "datetime", message_id: str = "message_id", city: str = "city") -> Column:
    """Struct whose ascending order is the history order (first message = smallest)."""
    return F.struct(
        F.col(datetime).isNull().alias("t_null"),
        F.col(datetime).alias("t"),
        F.col(message_id).isNull().alias("m_null"),
        F.col(message_id).alias("m"),
        F.col(city).alias("c"),
    )


def latest_order_key(datetime: str = "datetime", message_id: str = "message_id", city: str = "city") -> Column:
    """Struct whose maximum is the latest message: the greatest real time wins; a null time
    only when there is no other; ties go to the later message in history order (a null id
    after any id, else the greater id), then the greater city."""
    return F.struct(
        F.col(datetime).isNotNull().alias("t_real"),
        F.col(datetime).alias("t"),
        F.col(message_id).isNull().alias("m_null"),
        F.col(message_id).alias("m"),
        F.col(city).alias("c"),
    )


def canonical_pair(a, b) -> tuple[Column, Column]:
    """(smaller, larger) of two ids. Both must be non-null; callers filter nulls first,
    because ``least``/``greatest`` skip nulls."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.least(a, b), F.greatest(a, b)
