"""Spark views against the DuckDB statements of the same results, on the delivered tables."""

from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from orderflow.plans import analytics, sales, streams
from orderflow.plans.sales_sql import STAMPED_VIEW_SQL, VIEW_SQL
from orderflow.sources import feeds


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (Decimal, int)) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in feeds.FEEDS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(VIEW_SQL))
def test_view_matches_sql(spark, sf001, duck, name):
    job = getattr(sales, name, None) or getattr(analytics, name, None) or getattr(streams, name)
    got = job(spark, sf001)
    expected_rel = duck.sql(VIEW_SQL[name])
    assert [c.upper() for c in expected_rel.columns] == got.columns
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rel.fetchall()), key=_key)
    actual = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=_key)
    assert len(actual) == len(expected)
    assert actual == expected


@pytest.mark.parametrize("name", sorted(STAMPED_VIEW_SQL))
def test_stamped_view_matches_sql(spark, sf001, duck, name):
    got = getattr(sales, name)(spark, sf001).drop("INSERT_DTS")
    expected_rel = duck.sql(STAMPED_VIEW_SQL[name])
    assert [c.upper() for c in expected_rel.columns] == got.columns
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rel.fetchall()), key=_key)
    actual = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=_key)
    assert len(actual) == len(expected)
    assert actual == expected
