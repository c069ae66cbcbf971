"""Cleaning, enrichment and layout rules: hand-made rows and laws over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgepole.operators import cleaning, normalisation
from lodgepole.plans.inputs import RentalInputs
from lodgepole.schemas import RAW_LISTINGS_SCHEMA


def raw_rows(spark, rows):
    """Listings rows from dicts; unspecified columns are null."""
    names = RAW_LISTINGS_SCHEMA.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, RAW_LISTINGS_SCHEMA)


def test_clean_listings_rows(spark):
    df = raw_rows(spark, [
        dict(id=1, price="$100.00", room_type="\tENTIRE HOME/APT ", bedrooms=0.0, source_file="f", line_no=1, layout=90, city="A"),
        dict(id=2, price="$0.00", room_type="Private room", source_file="f", line_no=2, layout=90, city="A"),
        dict(id=3, price="-$5.00", source_file="f", line_no=3, layout=90, city="A"),
        dict(id=4, price=None, source_file="f", line_no=4, layout=90, city="A"),
        dict(id=5, price="$0.01", room_type="Tent", reviews_per_month=None, last_review="2025-02-30",
             host_since="2010-03-23", source_file="f", line_no=5, layout=90, city="A"),
    ])
    out = {r["id"]: r for r in cleaning.clean_listings(df).collect()}
    assert sorted(out) == [1, 5]
    assert out[1]["room_type"] == "Entire home" and out[1]["is_valid"] is True
    assert out[5]["room_type"] is None and out[5]["is_valid"] is False
    assert out[5]["reviews_per_month"] == 0.0
    assert out[5]["last_review"] is None and out[5]["host_since"] == dt.date(2010, 3, 23)


def test_cleaning_is_idempotent(spark, small_dir):
    w = RentalInputs(spark, small_dir)
    once = w.clean
    again = cleaning.clean_listings(
        once.withColumn("price", F.col("price").cast("string"))
        .withColumn("host_since", F.col("host_since").cast("string"))
        .withColumn("last_review", F.col("last_review").cast("string"))
    )
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_kept_plus_rejected_is_everything(spark, mid_dir):
    w = RentalInputs(spark, mid_dir)
    rejects = cleaning.price_rejects(w.raw_listings)
    keys = ["source_file", "line_no"]
    assert w.clean.count() + rejects.count() == w.raw_listings.count()
    assert w.clean.select(*keys).join(rejects.select(*keys), keys).count() == 0


def test_layout_decides_bathrooms_and_neighbourhood(spark):
    df = raw_rows(spark, [
        dict(layout=74, bathrooms_text="1.5 shared baths", neighbourhood="Raw", neighbourhood_cleansed=None),
        dict(layout=74, bathrooms_text="Half-bath", neighbourhood=None),
        dict(layout=74, bathrooms_text=".", neighbourhood="Raw"),
        dict(layout=74, bathrooms_text="1.2.3 baths"),
        dict(layout=79, bathrooms=None, bathrooms_text="2 baths", neighbourhood="Raw", neighbourhood_cleansed=None),
        dict(layout=90, bathrooms=0.0, bathrooms_text="0 baths", neighbourhood_cleansed="Clean"),
    ])
    out = df.select(normalisation.extract_bathrooms(df).alias("b"), normalisation.resolve_neighbourhood(df).alias("n")).collect()
    assert [r["b"] for r in out] == [1.5, None, None, None, None, 0.0]
    assert [r["n"] for r in out] == ["Raw", None, "Raw", None, None, "Clean"]


def test_audit_counts_add_up(spark, mid_dir):
    w = RentalInputs(spark, mid_dir)
    audit = cleaning.cleaning_audit(w.listings, w.city_sources).collect()
    assert len(audit) == w.city_sources.count()
    assert sum(r["rows_in"] for r in audit) == w.listings.count()
    assert sum(r["rows_out"] for r in audit) == w.clean.count()
    assert all(r["rows_in"] == r["dropped_price"] + r["rows_out"] for r in audit)
