"""Cities found in a folder of raw snapshot files, made up for these tests."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from lodgepole.plans.city_folder import process_city_folder
from lodgepole.sources import snapshots

HEADER = "id,name,price,room_type,bedrooms,last_review,reviews_per_month,host_id,host_name,host_since,host_is_superhost,host_response_rate"
ROW = '{id},"Flat, {id}",{price},Private room,2,2026-06-10,1.5,7,Ana,2020-01-01,t,90%'


def write_city(root, city, rows, header=HEADER, name="listings.csv.gz"):
    os.makedirs(f"{root}/raw/{city}", exist_ok=True)
    with gzip.open(f"{root}/raw/{city}/{name}", "wt", encoding="utf-8", newline="") as out:
        out.write("\n".join([header, *rows]) + "\n")


@pytest.fixture
def folder(scratch):
    write_city(scratch, "San José", [ROW.format(id=1, price="$10.00"), ROW.format(id=2, price="$30.00"), ROW.format(id=2, price="$30.00")])
    write_city(scratch, "Stratford+Avon", [ROW.format(id=3, price="ask")])
    write_city(scratch, "50% Bay", ["1,x"], header="id,name")
    write_city(scratch, "San José", ["1,2026-01-01,t,$5.00"], header="listing_id,date,available,price", name="calendar.csv.gz")
    return scratch


def test_a_folder_lands_without_a_list_of_files(spark, folder):
    found = snapshots.find_files(spark, folder).select("path", "run_order").collect()
    assert sorted(map(tuple, found)) == [
        ("raw/50% Bay/listings.csv.gz", 1), ("raw/San José/calendar.csv.gz", 2), ("raw/San José/listings.csv.gz", 2), ("raw/Stratford+Avon/listings.csv.gz", 3)]
    snapshots.land_files(snapshots.find_files(spark, folder), f"{folder}/landed")
    landed = spark.read.parquet(f"{folder}/landed/rental_listings.parquet")
    assert sorted((r.city, r.id) for r in landed.collect()) == [("50% Bay", 1), ("San José", 1), ("San José", 2), ("San José", 2), ("Stratford+Avon", 3)]
