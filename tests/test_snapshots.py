"""Snapshot files given as paths and bytes: landing by header, and loading with per-city outcomes."""

from __future__ import annotations

import gzip
import os

import pytest

from lodgepole.plans import catalog
from lodgepole.plans.pipeline import LoadPaths
from lodgepole.plans.snapshot_load import load_snapshot_files
from lodgepole.sources import snapshots, tables
from pyspark.sql import functions as F

HOST = "last_review,reviews_per_month,host_id,host_name,host_since,host_is_superhost,host_response_rate"
HOST_VALUES = "2026-01-02,1.5,{},Ann,2020-01-01,t,90%"
# Made-up files for the test. A lacks bathrooms and has a column of its own, B lacks the price,
# C has no calendar, D shares listing 1 with A and listing 5 with B.
LISTINGS = {
    "A b+ç": f'pets,id,name,price,room_type,bedrooms,bathrooms_text,neighbourhood,host_listings_count,{HOST}\r\n'
    f'yes,1,"Loft, ""big"" \\\r\nview\\",$50.00,Private room,2,1.5 baths,Centrum,2.0,{HOST_VALUES.format(10)}\r\n'
    f'no,2000000000000000003,NA,N/A,Tent,NA,,,,{HOST_VALUES.format(11)}\r\n',
    "B": f"id,name,room_type,bedrooms,{HOST}\n5,Five,Private room,1,{HOST_VALUES.format(12)}\n",
    "C": f"id,name,price,room_type,bedrooms,{HOST}\n",
    "D": f"id,name,price,room_type,bedrooms,bathrooms,bathrooms_text,{HOST}\n"
    f"1,Again,$9.00,Private room,1,,3 baths,{HOST_VALUES.format(10)}\n5,Five,$9.00,Private room,1,,3 baths,{HOST_VALUES.format(12)}\n",
}
CALENDARS = {
    "A b+ç": "date,available,listing_id,price\n2026-01-01,t,1,$5.00\n",
    "B": "listing_id,date,available,price\n5,2026-01-01,t,$5.00\n",
    "D": "listing_id,date,available,price\n1,2026-01-01,t,$5.00\n5,2026-01-01,t,$5.00\n5,2026-01-01,t,$5.00\n",
}


@pytest.fixture(scope="module")
def files(spark):
    rows = []
    for order, city in enumerate(LISTINGS, start=1):
        rows.append((f"raw/{city}/listings.csv.gz", order, bytearray(gzip.compress(LISTINGS[city].encode()))))
        rows.append((f"raw/{city}/neighbourhoods.csv", order, bytearray(b"neighbourhood_group,neighbourhood\n,Centrum\n,\n")))
        if city in CALENDARS:
            rows.append((f"raw/{city}/calendar.csv.gz", order, bytearray(gzip.compress(CALENDARS[city].encode()))))
    return spark.createDataFrame(rows, "path string, run_order bigint, content binary")


def test_landed_by_header(spark, files, scratch):
    snapshots.land_files(files, scratch)
    rows = {(r["city"], r["id"]): r for r in tables.read_table(spark, scratch, tables.LISTINGS_TABLE).collect()}
    assert sorted(rows) == [("A b+ç", 1), ("A b+ç", 2000000000000000003), ("B", 5), ("D", 1), ("D", 5)]
    first = rows["A b+ç", 1]
    assert first["name"] == 'Loft, "big" \\\r\nview\\' and first["host_listings_count"] == 2 and first["layout"] == 16
    assert first["line_no"] < rows["A b+ç", 2000000000000000003]["line_no"]
    assert first["source_file"] == "raw/A b+ç/listings.csv.gz" and first["bathrooms"] is None
    assert rows["A b+ç", 2000000000000000003]["name"] is None
    assert tables.read_table(spark, scratch, tables.NEIGHBOURHOODS_TABLE).count() == 8
    nights = tables.read_table(spark, scratch, tables.CALENDAR_TABLE).where(F.col("city") == "A b+ç").collect()
    assert [(r["listing_id"], r["date"], r["available"], r["price"]) for r in nights] == [(1, "2026-01-01", "t", "$5.00")]
    found = {(r["source_file"], r["line_no"]): r["bathrooms"] for r in catalog.extract_bathrooms(spark, scratch).collect()}
    assert found["raw/A b+ç/listings.csv.gz", 0] == 1.5 and found["raw/D/listings.csv.gz", 0] is None
    assert {r["city"]: r["missing_required"] for r in catalog.validate_required_columns(spark, scratch).collect()}["B"] == ["price"]
