"""Raw CSV files of different widths are read, aligned by name and landed."""

from __future__ import annotations

import gzip
import os

from lodgepole.plans import catalog
from lodgepole.sources import csv_files

# Made-up listing rows for the test: one file lacks the bathrooms column, the other has it
# in a different position; text fields hold quotes, commas, CRLF and a non-ASCII sign.
NARROW = (
    'id,name,host_id,price,room_type,bedrooms,bathrooms_text\r\n'
    '1,"Loft, ""big"" one\r\nwith view",10,"$1,234.00",Private room,2,1 bath\r\n'
    '2,Plain ✔,11,N/A,Tent,NA,\r\n'
)
WIDE = (
    'id,bathrooms,name,host_id,price,room_type,bedrooms,bathrooms_text,neighbourhood_cleansed\r\n'
    '3,2.5,Wide,12,$80.00,Hotel room,1,2.5 baths,Centrum\r\n'
)


def write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_listings_align_by_name(spark, scratch):
    narrow, wide = os.path.join(scratch, "a", "listings.csv.gz"), os.path.join(scratch, "b", "listings.csv")
    write(narrow, NARROW, gz=True)
    write(wide, WIDE)
    df = csv_files.read_listings_csv(spark, [("A", narrow), ("B", wide)])
    rows = {r["id"]: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["name"] == 'Loft, "big" one\r\nwith view'
    assert rows[1]["price"] == "$1,234.00" and rows[1]["bedrooms"] == 2.0 and rows[1]["bathrooms"] is None
    assert rows[2]["price"] is None and rows[2]["bedrooms"] is None and rows[2]["name"] == "Plain ✔"
    assert rows[3]["bathrooms"] == 2.5 and rows[3]["neighbourhood_cleansed"] == "Centrum" and rows[3]["host_id"] == 12
    assert rows[1]["layout"] == 7 and rows[3]["layout"] == 9
    assert rows[1]["line_no"] < rows[2]["line_no"]
    assert {r["city"] for r in rows.values()} == {"A", "B"}


def test_landing_feeds_the_queries(spark, scratch):
    city_sources = spark.createDataFrame(
        [("A", 1, "2026-01-01", 7, "a/listings.csv.gz", "a/calendar.csv", "a/neighbourhoods.csv", "a/reviews.csv.gz")],
        "city string, run_order int, snapshot_date string, layout int, listings_file string, calendar_file string, "
        "neighbourhoods_file string, reviews_file string",
    ).selectExpr("city", "run_order", "to_date(snapshot_date) AS snapshot_date", "layout", "listings_file",
                 "calendar_file", "neighbourhoods_file", "reviews_file")
    write(os.path.join(scratch, "raw", "a", "listings.csv.gz"), NARROW, gz=True)
    write(os.path.join(scratch, "raw", "a", "calendar.csv"),
          "listing_id,date,available,price\n1,2026-01-02,f,$100.00\n1,2026-01-03,t,$120.00\n9,,t,\n")
    write(os.path.join(scratch, "raw", "a", "neighbourhoods.csv"), "neighbourhood_group,neighbourhood\n,Centrum\n,\n")
    out = os.path.join(scratch, "landed")
    counts = csv_files.land_city_files(spark, city_sources, os.path.join(scratch, "raw"), out)
    assert counts == {"rental_listings": 2, "rental_calendar": 3, "rental_neighbourhoods": 2, "city_sources": 1}
    report = catalog.avg_price_by_neighbourhood(spark, out).collect()
    assert [(r["listing_count"], r["avg_price"]) for r in report] == [(2, 110.0)]
