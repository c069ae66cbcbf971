"""Streaming jobs: several micro-batches, a restart in the middle, and a rerun, lose and
double nothing."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from lodgepole.operators.cleaning import clean_listings, price_rejects
from lodgepole.operators.warehouse import fact_availability
from lodgepole.plans.inputs import RentalInputs
from lodgepole.streaming import calendar, listings
from tests.conftest import rows_of


def split_into_files(df, folder, parts):
    """Write `df` as `parts` separate Parquet folders, returning their paths."""
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_files(src_folder, dst_folder):
    """Make the part files of `src_folder` arrive in the watched folder (copied)."""
    os.makedirs(dst_folder, exist_ok=True)
    for name in os.listdir(src_folder):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(src_folder, name), os.path.join(dst_folder, f"{os.path.basename(src_folder)}-{name}"))


def test_calendar_stream_restarts(spark, small_dir, scratch):
    w = RentalInputs(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "rental_calendar.parquet"))
    parts = split_into_files(raw, os.path.join(scratch, "parts"), 3)
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt")
    for p in parts[:2]:
        move_files(p, landing)
    calendar.stream_calendar_load(spark, landing, table, ckpt, max_files_per_trigger=1)
    move_files(parts[2], landing)
    calendar.stream_calendar_load(spark, landing, table, ckpt, max_files_per_trigger=1)
    calendar.stream_calendar_load(spark, landing, table, ckpt)
    assert rows_of(calendar.read_fact(spark, table)) == rows_of(fact_availability(w.calendar))


def test_listings_stream_replays_without_doubling(spark, small_dir, scratch):
    w = RentalInputs(spark, small_dir)
    raw = w.raw_listings
    parts = split_into_files(raw, os.path.join(scratch, "parts"), 2)
    landing = os.path.join(scratch, "landing")
    out = {k: os.path.join(scratch, k) for k in ("clean", "rejects", "ckpt")}
    move_files(parts[0], landing)
    listings.stream_listings_clean(spark, landing, out["clean"], out["rejects"], out["ckpt"])
    # A replayed micro-batch: the same batch id written again must replace, not add.
    replay = listings._write_batch(out["clean"], out["rejects"])
    replay(spark.read.parquet(landing), 0)
    move_files(parts[1], landing)
    listings.stream_listings_clean(spark, landing, out["clean"], out["rejects"], out["ckpt"])
    assert rows_of(listings.read_clean(spark, out["clean"])) == rows_of(clean_listings(w.listings))
    assert rows_of(listings.read_rejects(spark, out["rejects"])) == rows_of(price_rejects(raw))
