"""Per-city staging outputs and profiling edge cases."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lodgepole.operators import profiling
from lodgepole.plans import pipeline
from lodgepole.plans.profile_store import ProfileStore
from lodgepole.plans.inputs import RentalInputs
from lodgepole.schemas import CLEAN_LISTINGS_SCHEMA
from lodgepole.sources import staging
from tests.conftest import rows_of


def test_staging_round_trip_and_empty_city(spark, small_dir, scratch):
    w = RentalInputs(spark, small_dir)
    out = pipeline.clean_all_cities(w, scratch)
    assert out.exceptAll(w.clean).count() == 0 and w.clean.exceptAll(out).count() == 0
    assert out.schema == CLEAN_LISTINGS_SCHEMA
    audit = pipeline.read_cleaning_audit(spark, scratch).collect()
    assert sum(r["rows_out"] for r in audit) == out.count() and len(audit) == w.city_sources.count()
    # Rerun with one city's rows gone: its folder must become empty, not keep old rows.
    first = w.clean.select("city").first()["city"]
    cities = [r["city"] for r in w.city_sources.collect()]
    staging.write_city_partitions(w.clean.where(F.col("city") != first), scratch, CLEAN_LISTINGS_SCHEMA, cities)
    back = staging.read_city_partitions(spark, scratch, CLEAN_LISTINGS_SCHEMA)
    assert back.where(F.col("city") == first).count() == 0
    assert back.count() == w.clean.where(F.col("city") != first).count()
    assert os.path.isdir(os.path.join(scratch, staging.partition_folder("city", first)))


def test_csv_staging_round_trip(spark, scratch):
    # Made-up rows: text with surrounding spaces, quotes, a line break, and nulls. (Empty text
    # reads back as null, as the null-token rule already makes it in scanned data.)
    schema = "city string, name string, n bigint, d date"
    rows = [("A", "  spaced  ", 1, None), ("A", 'say "hi"\r\nbye', None, None), ("B", "ok", 3, None), ("B", None, 4, None)]
    df = spark.createDataFrame(rows, schema).withColumn("d", F.to_date(F.lit("2026-01-02")))
    from pyspark.sql import types as T

    st = T.StructType([df.schema[c] for c in ("name", "n", "d", "city")])
    staging.write_city_partitions(df, scratch, st, ["A", "B", "C"], fmt="csv")
    back = staging.read_city_partitions(spark, scratch, st, fmt="csv")
    assert sorted(back.collect(), key=str) == sorted(df.select("name", "n", "d", "city").collect(), key=str)


def test_partition_folder_escapes():
    assert staging.partition_folder("city", "São Crisanto") == "city=São Crisanto"
    assert staging.partition_folder("city", "a/b=c") == "city=a%2Fb%3Dc"


def profile_of(spark, rows, ddl, order="pos"):
    df = spark.createDataFrame(rows, ddl)
    cols = [c for c in df.columns if c not in ("dataset", order)]
    layout = profiling.dataset_columns_frame(spark, [("d", cols), ("empty", cols)])
    return {(r["dataset"], r["column_name"]): r for r in profiling.profile(df, layout, [order]).collect()}


def test_duplicates_samples_and_kinds(spark):
    rows = [("d", 1, 1, None, "b"), ("d", 2, 1, None, None), ("d", 3, 2, "a", "a"), ("d", 4, 1, None, "b"), ("d", 5, 9, None, "c")]
    p = profile_of(spark, rows, "dataset string, pos int, n int, t string, s string")
    assert p[("d", "s")]["samples"] == ["b", "a", "c"]
    assert p[("d", "s")]["kind"] == "string" and p[("d", "n")]["kind"] == "numeric"
    assert p[("d", "t")]["null_rate_pct"] == 80.0
    assert p[("d", "n")]["duplicate_count"] == 1  # rows 1 and 4 are equal
    dup = profile_of(spark, [("d", 1, 1, None), ("d", 2, 1, None), ("d", 3, 2, "a")], "dataset string, pos int, n int, t string")
    # (1, null) twice counts once; the position column is the order, not data.
    assert dup[("d", "n")]["duplicate_count"] == 1


def test_all_null_and_empty_datasets(spark):
    rows = [("d", 1, None, "1.5"), ("d", 2, None, " 2 ")]
    p = profile_of(spark, rows, "dataset string, pos int, x string, y string")
    assert p[("d", "x")]["kind"] == "numeric" and p[("d", "x")]["null_rate_pct"] == 100.0
    assert p[("d", "x")]["mean_value"] is None
    assert p[("d", "y")]["kind"] == "numeric" and p[("d", "y")]["mean_value"] == 1.75
    e = p[("empty", "y")]
    assert e["row_count"] == 0 and e["null_rate_pct"] is None and e["samples"] is None and e["column_count"] == 2


def test_large_ids_stay_exact(spark):
    big = 1506287353709120640
    p = profile_of(spark, [("d", 1, big), ("d", 2, big + 1)], "dataset string, pos int, id bigint")
    assert p[("d", "id")]["min_int"] == big and p[("d", "id")]["max_int"] == big + 1


def test_hash_collisions_do_not_count_as_duplicates(spark):
    # (1, null) and (null, 1) hash alike because the row hash skips nulls; they are not equal.
    df = spark.createDataFrame([("d", 1, None), ("d", None, 1), ("d", 2, 2), ("d", 2, 2)], "dataset string, a int, b int")
    got = {r["dataset"]: r["duplicate_count"] for r in profiling.duplicate_counts(df, ["a", "b"]).collect()}
    assert got == {"d": 1}


def test_stored_profiles_merge_to_the_profile_of_all_rows(spark, scratch):
    columns = {"n": "int", "x": "double", "t": "string"}
    ddl = "city string, line_no long, n long, x double, t string"
    one = [("A", i, i % 3, i / 2, f"v{i % 7}") for i in range(20)] + [("A", 30, None, None, None)]
    two = [("B", i, i % 3, i / 2, f"v{9 - i}") for i in range(10)]
    newer = [("A", 5, 1, 0.5, "v1"), ("A", 2, 1, 0.5, "w")]
    order = spark.createDataFrame([("A", 2), ("B", 1), ("C", 3)], "part string, place int")
    store = ProfileStore(spark, scratch)

    def merged():
        return rows_of(store.profile("all", order, columns).drop("ordinal"))

    def plain(rows):
        df = spark.createDataFrame([("all", {"A": 2, "B": 1}[r[0]], *r[1:]) for r in rows], "dataset string, place int, " + ddl.removeprefix("city string, "))
        wanted = profiling.dataset_columns_frame(spark, [("all", list(columns))])
        return rows_of(profiling.profile(df, wanted, order=["place", "line_no"]).drop("ordinal"))

    store.add(spark.createDataFrame(one, ddl), list(columns), ["A", "C"])
    assert merged() == plain(one)
    store.add(spark.createDataFrame(two, ddl), list(columns), ["B"])
    assert merged() == plain(one + two)
    store.add(spark.createDataFrame(newer, ddl), list(columns), ["A"])
    assert merged() == plain(newer + two)
