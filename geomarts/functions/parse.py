"""Parsing of coordinates written with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, at most one point, at least one digit.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def valid_decimal_text(c) -> Column:
    """True when ``c``, with every ',' read as '.', is a plain decimal number; false for null."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(c, ",", ".")
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal_comma(c) -> Column:
    """``'-33,865'`` -> ``-33.865``; anything that is not a plain decimal number -> null.

    ``try_cast`` keeps ANSI mode from raising on malformed text such as ``'-37,8,1'``.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(c, ",", ".")
    return F.when(valid_decimal_text(c), text.try_cast("double"))
