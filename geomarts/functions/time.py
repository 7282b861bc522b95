"""Time helpers. Event times are UTC wall-clock values stored as ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts, tz) -> Column:
    """Read ``ts`` as UTC and show it as wall-clock time in zone ``tz``.

    ``convert_timezone`` keeps the ``timestamp_ntz`` type and does not depend on the session
    time zone. A null time or zone gives null.
    """
    return F.convert_timezone(F.lit("UTC"), _col(tz), _col(ts).cast("timestamp_ntz"))


def week_start(d) -> Column:
    """Monday 00:00 of the week holding date (or timestamp) ``d``, as ``timestamp_ntz``.

    Computed on dates, so it does not depend on the session time zone.
    """
    day = F.to_date(_col(d))
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return monday.cast("timestamp_ntz")
