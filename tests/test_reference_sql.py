"""Every query with reference SQL returns the same rows as DuckDB running that SQL over the
same tables, on the smallest scale and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect
import os

import pytest

from lodgepole.plans import catalog
from tests.conftest import duck, rows_of, sql_rows

# Jobs that write several tables or run twice; checked on the smallest tables only.
HEAVY = {"resume_multi_city_load", "reload_city_append", "multi_city_load", "stream_calendar_load", "stream_listings_clean"}


def run(spark, folder, name):
    """The named query; those that count days end on the date that the SQL names."""
    query = catalog.QUERIES[name]
    dated = {"as_of": "2026-06-20"} if "as_of" in inspect.signature(query).parameters else {}
    return query(spark, folder, **dated)


@pytest.mark.parametrize("name", sorted(catalog.REFERENCE_SQL))
def test_small_scale(spark, small_dir, name):
    got = rows_of(run(spark, small_dir, name))
    assert got == sql_rows(duck(small_dir), catalog.REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(set(catalog.REFERENCE_SQL) - HEAVY))
def test_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    got = rows_of(run(spark, odd, name))
    assert got == sql_rows(duck(odd), catalog.REFERENCE_SQL[name])


def test_ordered_reports_keep_their_order(spark, small_dir):
    df = catalog.occupancy_rate_by_room_type(spark, small_dir)
    rates = [r["occupancy_rate_pct"] for r in df.collect()]
    assert rates == sorted(rates, reverse=True)
    top = catalog.avg_price_by_neighbourhood(spark, small_dir).collect()
    assert len(top) <= 10
    prices = [r["avg_price"] for r in top if r["avg_price"] is not None]
    assert prices == sorted(prices, reverse=True)
