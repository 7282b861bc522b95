"""Fixtures for the text operators: the shared session, and a table of odd rows."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from sparkfixtures import spark

__all__ = ["odd_docs", "spark"]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"


@pytest.fixture()
def odd_docs(spark):
    """Made-up rows: nulls, empty texts, copies, a repeated row, a very long text, clashing columns."""
    prose = " ".join(f"word{i} of a longer line" for i in range(60))
    texts = [None, "", " \t\n", prose, prose, prose + " end", prose.replace(" ", "  "), "one", "x" * 200_000, "é ▁ 漢字\r\n"]
    rows = [(i, t, None if i % 3 else "en", "web", None, 1.0, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose, None, None, None, None, None)], SCHEMA)
