"""Multi-city load: equal to loading city after city, resumable at any stop point."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgepole.operators.loading import Warehouse
from lodgepole.plans import pipeline
from lodgepole.plans.inputs import RentalInputs
from lodgepole.schemas import WAREHOUSE_TABLES
from tests.conftest import rows_of


def paths_in(base):
    return pipeline.LoadPaths(warehouse=f"{base}/wh", enriched=f"{base}/enriched", reports=f"{base}/reports")


def sequential_load(w, location):
    """The straightforward way: replace with the first city, keyed-append each later one."""
    wh = Warehouse(w.spark, location)
    orders = [r["run_order"] for r in w.city_sources.orderBy("run_order").collect()]
    for i, order in enumerate(orders):
        batches = pipeline.city_batches(w, per_city=True, run_orders=[order])
        for name in WAREHOUSE_TABLES:
            (wh.replace if i == 0 else wh.append_new_keys)(name, batches[name])
    return wh


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    w = RentalInputs(spark, small_dir)
    base = str(tmp_path_factory.mktemp("multi"))
    outcome = rows_of(pipeline.multi_city_load(w, paths_in(base), run_id="r1", as_of="2026-06-20"))
    return w, base, outcome


def test_equals_city_by_city_loading(spark, loaded, tmp_path_factory):
    w, base, _ = loaded
    one_plan = Warehouse(spark, paths_in(base).warehouse)
    seq = sequential_load(w, str(tmp_path_factory.mktemp("seq")))
    for name in WAREHOUSE_TABLES:
        assert rows_of(one_plan.stored(name)) == rows_of(seq.stored(name)), name


def test_outcome_counts_match_tables(spark, loaded):
    w, base, outcome = loaded
    wh = Warehouse(spark, paths_in(base).warehouse)
    assert len(outcome) == w.city_sources.count()
    cols = pipeline.OUTCOME_COLUMNS
    for name, col in pipeline.GAIN_COLUMNS.items():
        assert sum(r[cols.index(col)] for r in outcome) == wh.row_count(name)


@pytest.mark.parametrize("stop", [(1, "dim_listing"), (2, "fact_availability"), (3, "dim_neighbourhood")])
def test_restart_equals_uninterrupted(spark, loaded, tmp_path_factory, stop):
    w, base, outcome = loaded
    paths = paths_in(str(tmp_path_factory.mktemp("resume")))
    with pytest.raises(pipeline.LoadInterrupted):
        pipeline.multi_city_load(w, paths, "r1", "2026-06-20", cities_per_step=5, stop_after=stop)
    resumed = rows_of(pipeline.multi_city_load(w, paths, "r1", "2026-06-20", cities_per_step=5))
    assert resumed == outcome
    full = Warehouse(spark, paths_in(base).warehouse)
    again = Warehouse(spark, paths.warehouse)
    for name in WAREHOUSE_TABLES:
        assert rows_of(again.table(name)) == rows_of(full.table(name)), name


def test_finished_run_is_not_loaded_twice(spark, loaded):
    w, base, outcome = loaded
    wh = Warehouse(spark, paths_in(base).warehouse)
    before = {n: wh.row_count(n) for n in WAREHOUSE_TABLES}
    assert rows_of(pipeline.multi_city_load(w, paths_in(base), "r1", "2026-06-20")) == outcome
    assert {n: wh.row_count(n) for n in WAREHOUSE_TABLES} == before


def test_reload_adds_only_null_keys(spark, loaded, tmp_path_factory):
    w, base, _ = loaded
    paths = paths_in(str(tmp_path_factory.mktemp("reload")))
    pipeline.multi_city_load(w, paths, "r1", "2026-06-20")
    gains = {r["table_name"]: r["rows_added"] for r in pipeline.reload_city(w, Warehouse(spark, paths.warehouse), 2).collect()}
    assert gains["dim_listing"] == 0 and gains["dim_host"] == 0


def test_only_nights_of_shared_listings_decide_ownership(spark):
    rows = [(1, "d1", 1), (1, "d1", 1), (1, "d1", 2), (1, "d2", 2), (2, "d1", 2), (None, "d1", 2), (3, None, 1), (3, None, 2)]
    batch = spark.createDataFrame(rows, "listing_id long, date string, run_order int")
    kept, shared = pipeline.owned_rows(batch, ["listing_id", "date"])
    try:
        assert rows_of(shared) == [(1, "d1", 1)]
        assert rows_of(kept.select("listing_id", "date", "run_order")) == rows_of(spark.createDataFrame([r for r in rows if r != (1, "d1", 2)], batch.schema))
    finally:
        shared.unpersist()


def test_the_batch_is_not_shuffled_to_find_shared_keys(spark):
    batch = spark.createDataFrame([(1, "d1", 1), (1, "d1", 2), (2, "d1", 2)], "listing_id long, date string, run_order int")
    _, shared = pipeline.owned_rows(batch, ["listing_id", "date"])
    try:
        assert "SortMergeJoin" not in shared._jdf.queryExecution().executedPlan().toString()
    finally:
        shared.unpersist()


def test_text_of_other_cities_is_not_parsed(spark, small_dir):
    w = RentalInputs(spark, small_dir)
    (city,) = [r.city for r in w.city_sources.where("run_order = 2").collect()]
    fails = F.when(F.col("city") != city, F.raise_error(F.lit("parsed"))).otherwise(F.col("price"))
    nights = pipeline.city_batches(_inputs(w, calendar=w.calendar.withColumn("price", fails)), True, [2])["fact_availability"].collect()
    assert nights and {r.load_city for r in nights} == {city}


def _inputs(w, **tables):
    """The inputs with some of their tables exchanged."""
    for name, df in tables.items():
        w.__dict__[name] = df
    return w


def test_rows_of_a_city_missing_from_the_configuration_are_stored(spark, small_dir, scratch):
    full = RentalInputs(spark, small_dir)
    want = {n: b.count() for n, b in pipeline.city_batches(full, per_city=False).items()}
    w = _inputs(RentalInputs(spark, small_dir), city_sources=full.city_sources.where("run_order <> 3"))
    stored = {r["table_name"]: r["row_count"] for r in pipeline.star_schema(w, Warehouse(spark, scratch)).collect()}
    assert stored == want


def test_a_warehouse_without_rows_is_registered_with_its_types(spark, small_dir, scratch):
    w = RentalInputs(spark, small_dir)
    wh = Warehouse(spark, scratch)
    for name, batch in pipeline.city_batches(w, per_city=False).items():
        wh.replace(name, batch.limit(0))
    wh.register("no_rows")
    for name in WAREHOUSE_TABLES:
        table = spark.table(f"no_rows.{name}")
        assert table.count() == 0 and [f.dataType for f in table.schema][:-1] == [f.dataType for f in wh.schemas[name]]
    spark.sql("DROP DATABASE no_rows CASCADE")
