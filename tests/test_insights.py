"""Free stays, amenity prices and recovered prices on rows made up for these tests."""

from __future__ import annotations

from datetime import date

from lodgepole.plans import catalog
from lodgepole.plans.inputs import RentalInputs


def test_recovered_prices_keep_every_listing(spark, small_dir):
    w = RentalInputs(spark, small_dir)
    got = catalog.recover_missing_prices(spark, small_dir)
    assert got.count() == w.listings.count()
    assert got.where("price_source = 'listing'").count() == w.clean.count()


def test_reports_over_a_stored_warehouse(spark, small_dir):
    got = {r["report"] for r in catalog.warehouse_reports(spark, small_dir).collect()}
    assert got == {"avg_price_by_neighbourhood", "superhost_price_comparison", "occupancy_rate_by_room_type"}


def test_small_approximate_counts_are_exact(spark):
    from pyspark.sql import functions as F

    ids = spark.range(5000).select((F.col("id") % 99 + 1).alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") % 99)).alias("k"), "id")
    got = ids.groupBy("id").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("k") * 5000 + F.col("id"), 14)).alias("n"), F.max("size").alias("size"))
    assert got.where("n <> size").count() == 0
