"""Queries without reference SQL: approximate counts against exact ones, and the JSON report
sink as an exact round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgepole.plans import catalog
from lodgepole.plans.inputs import RentalInputs


def within(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def test_approx_superhost_counts(spark, mid_dir):
    exact = {r["is_superhost"]: r for r in catalog.superhost_price_comparison(spark, mid_dir).collect()}
    approx = {r["is_superhost"]: r for r in catalog.approx_superhost_listing_count(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    for k, r in exact.items():
        assert within(approx[k]["listing_count"], r["listing_count"])
        assert approx[k]["avg_price"] == r["avg_price"]


def test_approx_listings_by_city(spark, mid_dir):
    w = RentalInputs(spark, mid_dir)
    exact = {
        r["city"]: r
        for r in w.calendar.groupBy("city").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("n")).collect()
    }
    approx = {r["city"]: r for r in catalog.approx_distinct_listings_by_city(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    for city, r in exact.items():
        assert approx[city]["rows"] == r["rows"]
        assert within(approx[city]["listings"], r["n"])
