"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from geomarts.plans import jobs
from geomarts.plans.reference_sql import by_query

NAMES = sorted(by_query())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), by_query()[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), by_query()[name])
