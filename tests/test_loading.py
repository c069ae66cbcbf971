"""Warehouse loads: replace, keyed append and append-all, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgepole.operators.loading import UnknownLoadMode, Warehouse


def fact(spark, keys, city="A"):
    rows = [(k, dt.date(2026, 1, 1) if k is not None else None, True, 1.0, city) for k in keys]
    return spark.createDataFrame(rows, "listing_id bigint, date date, available boolean, price double, load_city string")


def stored_keys(wh):
    return sorted((r[0] for r in wh.table("fact_availability").collect()), key=lambda k: (k is None, k))


def test_keyed_append_example(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("fact_availability", fact(spark, [1, 1, None]))
    added = wh.append_new_keys("fact_availability", fact(spark, [1, 2, 2, None], "B"))
    assert added == 3
    assert stored_keys(wh) == [1, 1, 2, 2, None, None]


def test_second_keyed_append_adds_only_null_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    batch = fact(spark, [1, 2, None])
    wh.append_new_keys("fact_availability", batch)
    assert wh.append_new_keys("fact_availability", batch) == 1
    assert stored_keys(wh) == [1, 2, None, None]


def test_replace_drops_old_rows_and_append_all_keeps_duplicates(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("fact_availability", fact(spark, [5, 6]))
    wh.replace("fact_availability", fact(spark, [1]))
    assert stored_keys(wh) == [1]
    wh.append_all("fact_availability", fact(spark, [1, 1]))
    assert stored_keys(wh) == [1, 1, 1]


def test_columns_bind_by_name_and_empty_batch_keeps_types(spark, scratch):
    wh = Warehouse(spark, scratch)
    ddl = ("city string, neighbourhood string, bathrooms double, bedrooms double, property_type string, "
           "room_type string, host_id bigint, name string, id bigint, load_city string")
    wh.replace("dim_listing", spark.createDataFrame([], ddl))
    assert dict(wh.table("dim_listing").dtypes)["name"] == "string"
    row = ("A", "N", 1.0, 2.0, "P", "Private room", 9, "x", 7, "A")
    wh.append_all("dim_listing", spark.createDataFrame([row], ddl))
    table = wh.table("dim_listing")
    assert dict(table.dtypes)["id"] == "bigint"
    assert [(r["id"], r["name"], r["host_id"]) for r in table.collect()] == [(7, "x", 9)]


def test_unknown_mode_raises(spark, scratch):
    with pytest.raises(UnknownLoadMode):
        Warehouse(spark, scratch).load("fact_availability", fact(spark, [1]), "upsert")


def test_missing_table_is_created_by_keyed_append(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert not wh.exists("fact_availability")
    assert wh.append_new_keys("fact_availability", fact(spark, [1, None])) == 2
    assert wh.row_count("fact_availability") == 2
    assert wh.stored("fact_availability").where(F.col("load_city") == "A").count() == 2


def test_tables_can_be_registered_in_the_catalog(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("fact_availability", fact(spark, [1, 2]))
    wh.register("lodgepole_test_wh")
    wh.append_all("fact_availability", fact(spark, [3], "B"))
    wh.register("lodgepole_test_wh")
    got = spark.sql("SELECT count(*) AS n, count(DISTINCT load_city) AS c FROM lodgepole_test_wh.fact_availability").first()
    assert (got["n"], got["c"]) == (3, 2)


def test_a_failed_replace_leaves_the_old_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    names = spark.createDataFrame([("N", "A", "A")], "neighbourhood string, city string, load_city string")
    wh.replace_all({"fact_availability": fact(spark, [1, 2]), "dim_neighbourhood": names})
    reader = Warehouse(spark, scratch)
    assert reader.row_count("fact_availability") == 2
    fails = F.when(F.col("listing_id") == 9, F.raise_error(F.lit("made up for this test"))).otherwise(F.col("price"))
    broken = fact(spark, range(3, 10)).repartition(4).withColumn("price", fails.cast("double"))
    for _ in range(2):
        with pytest.raises(Exception, match="made up for this test"):
            wh.replace_all({"fact_availability": broken, "dim_neighbourhood": names.union(names)})
        assert stored_keys(Warehouse(spark, scratch)) == [1, 2]
        assert Warehouse(spark, scratch).row_count("dim_neighbourhood") == 1
    wh.replace_all({"fact_availability": fact(spark, [7]), "dim_neighbourhood": names.union(names)})
    assert stored_keys(wh) == [7] and wh.row_count("dim_neighbourhood") == 2
    assert stored_keys(reader) == [1, 2]  # still the tables it started with
    reader.refresh()
    assert stored_keys(reader) == [7]


def test_publishing_again_does_not_bring_back_old_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = wh.staged("first")
    first.replace("fact_availability", fact(spark, [1]))
    assert not wh.exists("fact_availability")
    wh.publish(first, ["fact_availability"])
    wh.replace("fact_availability", fact(spark, [2]))
    wh.publish(first, ["fact_availability"])
    assert stored_keys(wh) == [2]


@pytest.mark.parametrize("buckets", [None, 3])
def test_null_safe_append_is_repeatable(spark, scratch, buckets):
    wh = Warehouse(spark, scratch, buckets=buckets)
    batch = fact(spark, [1, 2, 2, None])
    assert wh.append_new_keys("fact_availability", batch, null_safe=True) == 4
    assert wh.append_new_keys("fact_availability", batch, null_safe=True) == 0
    assert wh.append_new_keys("fact_availability", fact(spark, [2, 3, None], "B"), null_safe=True) == 1
    assert stored_keys(wh) == [1, 2, 2, 3, None]


def test_bucketed_tables_append_without_shuffling_stored_rows(spark, scratch):
    wh = Warehouse(spark, scratch, buckets=8)
    wh.replace("fact_availability", fact(spark, [1, 1, None, 5]))
    assert wh.append_new_keys("fact_availability", fact(spark, [1, 2, 2, None], "B")) == 3
    assert stored_keys(wh) == [1, 1, 2, 2, 5, None, None]
    wh.replace_batches("fact_availability", fact(spark, [8], "B"))
    assert stored_keys(wh) == [1, 1, 5, 8, None]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with wh.bucketed("fact_availability") as view:
            rows = wh.new_key_rows("fact_availability", fact(spark, [1, 9]), stored=spark.table(view))
            plan = rows._jdf.queryExecution().executedPlan().toString()
            stored_side = plan[plan.index("HashAggregate"):]
            assert plan.count("Exchange hashpartitioning") == 1 and "Exchange" not in stored_side, plan
            assert [r.listing_id for r in rows.collect()] == [9]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stored_keys_are_not_sent_through_the_driver(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("fact_availability", fact(spark, [1, 1, None, 5]))
    rows = wh.new_key_rows("fact_availability", fact(spark, [1, 9, None], "B"))
    assert "BroadcastExchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.listing_id for r in rows.collect()), key=str) == [9, None]


def test_append_compares_only_stored_nights_of_the_same_listings(spark, scratch, monkeypatch):
    wh, compared = Warehouse(spark, scratch), []
    wh.replace("fact_availability", fact(spark, [1, 1, 2, 3, None]))
    new_key_rows = wh.new_key_rows

    def spy(*args, stored=None, **kwargs):
        compared.append((wh.stored("fact_availability") if stored is None else stored).count())
        return new_key_rows(*args, stored=stored, **kwargs)

    monkeypatch.setattr(wh, "new_key_rows", spy)
    assert wh.append_new_keys("fact_availability", fact(spark, [1, 9, None], "B")) == 2
    assert compared == [2]
