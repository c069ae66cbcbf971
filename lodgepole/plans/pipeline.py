"""Multi-stage jobs: stage outputs, star-schema loads, and the resumable multi-city load.

Multi-city load
---------------
Cities are loaded in run order; the first city replaces the warehouse and each later one
appends by key, so a key loaded by an earlier city stays with that city. Loading city after
city would read the growing tables once per city. Instead one plan computes, for every table,
which rows each city adds: a row is added when its key has a null part or when no city of lower
run order has the same key. That is a per-key minimum of the run order (an aggregation that is
combined on the map side) joined back to the rows, which gives exactly the rows of a
city-by-city keyed load, with each city's rows written to its own ``load_city`` partition.

The load is resumable. A ledger table records each city once all four tables hold its rows.
A restarted run with the same run id skips the cities in the ledger and redoes the others:
their partitions are overwritten, so rows of a half-loaded city are replaced, never doubled.
The tables of a run are built beside the current ones and replace them together at its end.
Because a city's rows depend only on the inputs and the run order, redone cities get exactly
the rows an uninterrupted run would have given them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.operators import cleaning, enrichment, validation, warehouse
from lodgepole.operators.loading import BATCH_COLUMN, Warehouse, cached
from lodgepole.plans import profiles, reports
from lodgepole.plans.inputs import RentalInputs
from lodgepole.schemas import (
    CLEAN_LISTINGS_SCHEMA,
    ENRICHED_LISTINGS_SCHEMA,
    WAREHOUSE_KEYS,
    WAREHOUSE_TABLES,
)
from lodgepole.sources import profile_json, staging

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("run_order", T.IntegerType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("listing_rows", T.LongType()),
        T.StructField("host_rows", T.LongType()),
        T.StructField("neighbourhood_rows", T.LongType()),
        T.StructField("night_rows", T.LongType()),
    ]
)
OUTCOME_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields if f.name != "run_id"]
GAIN_COLUMNS = {
    "dim_listing": "listing_rows",
    "dim_host": "host_rows",
    "dim_neighbourhood": "neighbourhood_rows",
    "fact_availability": "night_rows",
}


class LoadInterrupted(RuntimeError):
    """Raised by the stop hook of a multi-city load (used to exercise restarts)."""


# --------------------------------------------------------------------------- batches


def city_batches(w: RentalInputs, per_city: bool, run_orders: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """The four warehouse batches, each row labelled with its load_city and run_order.

    With `per_city`, dim_host keeps each host's first row within each city (every city is its
    own batch); otherwise the first row over all the cities in file order (one batch).
    `run_orders` restricts the batch to those cities before anything is built from them;
    otherwise rows of cities that the configuration lacks are kept, ordered last.
    """
    order = w.city_sources.select(F.col("city").alias(BATCH_COLUMN), "run_order")
    clean, neighbourhoods, calendar = w.clean_ordered, w.neighbourhoods, w.calendar
    if run_orders is not None:
        order = order.where(F.col("run_order").isin(*run_orders))
        # By name, so that rows of other cities are dropped before their text is parsed.
        inside = F.col("city").isin([r[0] for r in order.select(BATCH_COLUMN).collect()])
        clean = clean.where(inside & F.col("run_order").isin(*run_orders))
        neighbourhoods, calendar = neighbourhoods.where(inside), calendar.where(inside)
    listing = warehouse.dim_listing(clean).withColumn(BATCH_COLUMN, F.col("city"))
    host_src = clean.withColumn(BATCH_COLUMN, F.col("city"))
    if per_city:
        host = _first_host_rows_per_city(host_src)
    else:
        host = _first_host_rows(host_src)
    nb = neighbourhoods.select("neighbourhood", "city").distinct().withColumn(BATCH_COLUMN, F.col("city"))
    fact = calendar.select(*warehouse.fact_availability_columns(), F.col("city").alias(BATCH_COLUMN))
    out = {}
    for name, df in (("dim_listing", listing), ("dim_host", host), ("dim_neighbourhood", nb), ("fact_availability", fact)):
        cols = [f.name for f in warehouse_schema(name).fields]
        batch = df.select(*cols, BATCH_COLUMN).join(order, BATCH_COLUMN, "left" if run_orders is None else "inner")
        out[name] = batch.withColumn("run_order", F.coalesce("run_order", F.lit(warehouse.UNLISTED_RUN_ORDER)))
    return out


def warehouse_schema(name: str) -> T.StructType:
    from lodgepole.schemas import WAREHOUSE_SCHEMAS

    return WAREHOUSE_SCHEMAS[name]


def _host_fields() -> Column:
    from lodgepole.functions.parsing import parse_date, parse_flag, parse_percent

    return F.struct(
        F.col("host_name").alias("host_name"),
        parse_date("host_since").alias("host_since"),
        parse_flag("host_is_superhost").alias("is_superhost"),
        parse_percent("host_response_rate").alias("host_response_rate"),
        F.col(BATCH_COLUMN).alias(BATCH_COLUMN),
    )


def _first_host_rows(clean: DataFrame) -> DataFrame:
    order = F.struct("run_order", "line_no", "source_file")
    return clean.groupBy("host_id").agg(F.min_by(_host_fields(), order).alias("h")).select("host_id", "h.*")


def _first_host_rows_per_city(clean: DataFrame) -> DataFrame:
    order = F.struct("line_no", "source_file")
    return (
        clean.groupBy("host_id", F.col(BATCH_COLUMN).alias("_city"))
        .agg(F.min_by(_host_fields(), order).alias("h"))
        .select("host_id", "h.*")
    )


def owned_rows(batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows a city-by-city keyed load in run order would insert: rows with a null key part, rows
    whose key only one city has, and rows of the lowest-run-order city holding a shared key
    (all of that city's repeats).

    Only keys shared by several cities can drop rows, and they are usually few. They are looked
    for among the rows whose first key part (the listing, host or neighbourhood) several cities
    have, so a nearly unique key such as the listing night is never grouped as a whole. Both are
    cached, so Spark knows their size when it chooses how to join them and need not shuffle the
    batch. Returns the rows and the cached shared keys, which the caller unpersists after writing.
    """
    keys = list(keys)
    # Null unless every key part is there. As a filter this would be tried on every row, before the joins.
    order = F.when(reduce(and_, (F.col(k).isNotNull() for k in keys)), F.col("run_order"))
    several = F.col("_owner_order") < F.col("_last_order")
    candidates, first = batch, None
    if len(keys) > 1:
        spread = [f("run_order").alias(c) for f, c in ((F.min, "_owner_order"), (F.max, "_last_order"))]
        first = cached(batch.groupBy(keys[0]).agg(*spread).where(several).select(keys[0]))
        candidates = batch.join(first, keys[0], "left_semi")
    spread = [F.min(order).alias("_owner_order"), F.max(order).alias("_last_order")]
    shared = cached(candidates.groupBy(*keys).agg(*spread).where(several).select(*keys, "_owner_order"))
    if first is not None:
        first.unpersist()
    kept = (
        batch.join(shared, keys, "left")
        .where(F.col("_owner_order").isNull() | (F.col("run_order") == F.col("_owner_order")))
        .drop("_owner_order")
    )
    return kept, shared


# --------------------------------------------------------------------------- star schema


def update_night_totals(wh: Warehouse, cities: Sequence[str] | None = None) -> None:
    """Bring the stored night totals of `cities` (all by default) up to date with the availability fact.

    Reports then need not scan the fact. Every load calls this for the cities that it changed.
    """
    fact = wh.stored("fact_availability")
    if cities is None:
        wh.replace("night_totals", reports.nightly_totals(fact, BATCH_COLUMN))
    else:
        changed = fact.where(F.col(BATCH_COLUMN).isin(list(cities)))
        wh.replace_batches("night_totals", reports.nightly_totals(changed, BATCH_COLUMN), cities)


def _loaded_cities(batch: DataFrame) -> list[str]:
    return [r[0] for r in batch.select(BATCH_COLUMN).distinct().collect()]


def star_schema(w: RentalInputs, wh: Warehouse, run_orders: Sequence[int] | None = None) -> DataFrame:
    """Build the four tables from the cities (all by default) as one batch and replace the stored ones together."""
    validation.require_valid_layouts(w.city_sources)
    building = wh.staged(uuid.uuid4().hex)
    counts = building.replace_all(city_batches(w, per_city=False, run_orders=run_orders))
    update_night_totals(building)
    wh.publish(building)
    return w.spark.createDataFrame([(name, counts[name]) for name in WAREHOUSE_TABLES], "table_name string, row_count bigint")


def append_batch(w: RentalInputs, wh: Warehouse, batches: dict[str, DataFrame]) -> DataFrame:
    """Keyed append of one batch to each stored table: rows_before, rows_added, rows_after."""
    validation.require_valid_layouts(w.city_sources)
    rows = []
    for name in WAREHOUSE_TABLES:
        before = wh.row_count(name)
        added = wh.append_new_keys(name, batches[name])
        rows.append((name, before, added, wh.row_count(name)))
    update_night_totals(wh, _loaded_cities(batches["fact_availability"]))
    return w.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


# --------------------------------------------------------------------------- staging stages


AUDIT_FOLDER = "_cleaning_audit"


def clean_all_cities(w: RentalInputs, stage_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean every city's listings and replace each city's staged output.

    The per-city cleaning audit (rows read, dropped for price, unknown room types, filled
    review rates) is written beside the outputs in ``_cleaning_audit``, a folder Spark's
    readers skip; read it with `read_cleaning_audit`.
    """
    validation.require_valid_layouts(w.city_sources)
    cities = [r["city"] for r in w.city_sources.select("city").collect()]
    staging.write_city_partitions(w.clean, stage_dir, CLEAN_LISTINGS_SCHEMA, cities, fmt=fmt)
    audit = cleaning.cleaning_audit(w.listings, w.city_sources)
    audit.coalesce(1).write.mode("overwrite").parquet(f"{stage_dir.rstrip('/')}/{AUDIT_FOLDER}")
    return staging.read_city_partitions(w.spark, stage_dir, CLEAN_LISTINGS_SCHEMA, fmt=fmt)


def read_cleaning_audit(spark: SparkSession, stage_dir: str) -> DataFrame:
    return spark.read.parquet(f"{stage_dir.rstrip('/')}/{AUDIT_FOLDER}")


def enrich_all_cities(spark: SparkSession, clean_dir: str, enrich_dir: str, cities: Sequence[str], as_of=None) -> DataFrame:
    """Read the staged cleaned listings, enrich them and replace each city's enriched output."""
    clean = staging.read_city_partitions(spark, clean_dir, CLEAN_LISTINGS_SCHEMA)
    staging.write_city_partitions(
        enrichment.enrich_listings(clean, as_of), enrich_dir, ENRICHED_LISTINGS_SCHEMA, cities
    )
    return staging.read_city_partitions(spark, enrich_dir, ENRICHED_LISTINGS_SCHEMA)


# --------------------------------------------------------------------------- multi-city load


@dataclass
class LoadPaths:
    """Where a multi-city load writes: the warehouse, enriched stage and profile reports."""

    warehouse: str
    enriched: str
    reports: str

    @property
    def ledger(self) -> str:
        return f"{self.warehouse.rstrip('/')}/_load_ledger"

    @property
    def outcomes(self) -> str:
        return f"{self.warehouse.rstrip('/')}/_city_outcomes"


def ensure_ledger(spark: SparkSession, paths: LoadPaths) -> None:
    """Create the ledger folder if it is missing (an empty append leaves an existing one as is)."""
    spark.createDataFrame([], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(paths.ledger)


def read_ledger(spark: SparkSession, paths: LoadPaths, run_id: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(paths.ledger).where(F.col("run_id") == run_id)


def multi_city_load(
    w: RentalInputs,
    paths: LoadPaths,
    run_id: str,
    as_of=None,
    cities_per_step: int | None = None,
    stop_after: tuple[int, str] | None = None,
) -> DataFrame:
    """Profile, clean, enrich, stage and load every configured city in run order.

    Returns one row per city: its raw, clean and valid rows and the rows each table gained.
    `cities_per_step` groups the pending cities into steps (all in one step by default); a
    step's cities enter the ledger once all four tables hold their rows. `stop_after`
    (step number, table name) raises LoadInterrupted right after that write, to exercise
    restarts. Rerunning with the same `run_id` resumes.
    """
    spark = w.spark
    validation.require_valid_layouts(w.city_sources)
    wh = Warehouse(spark, paths.warehouse)
    building = wh.staged(f"run-{run_id}")
    ensure_ledger(spark, paths)
    config = [(r["city"], r["run_order"]) for r in w.city_sources.select("city", "run_order").orderBy("run_order").collect()]
    done = {r["city"] for r in read_ledger(spark, paths, run_id).select("city").collect()}
    pending = [(c, o) for c, o in config if c not in done]
    fresh = not done
    if pending:
        batches, shared = {}, []
        try:
            for n, b in city_batches(w, per_city=True).items():
                batches[n], shared_keys = owned_rows(b, WAREHOUSE_KEYS[n])
                shared.append(shared_keys)
            _load_steps(w, building, paths, run_id, pending, fresh, batches, as_of, cities_per_step, stop_after)
        finally:
            for df in shared:
                df.unpersist()
    if pending:
        update_night_totals(building)
    if config:
        wh.publish(building)
    return read_ledger(spark, paths, run_id).select(*OUTCOME_COLUMNS)


def _load_steps(w, wh, paths, run_id, pending, fresh, batches, as_of, cities_per_step, stop_after) -> None:
    """Stage and load the pending cities step by step, recording each finished step.

    Within a step the stage outputs and the four table loads are independent Spark jobs; they
    are submitted together from driver threads so small dimension loads overlap the large fact
    load. A step enters the ledger only after all of them succeeded. With a stop hook the writes
    run one after another, so the stop point is exact.
    """
    counts = _city_counts(w)
    size = cities_per_step or len(pending)
    for step, start in enumerate(range(0, len(pending), size), start=1):
        step_cities = pending[start:start + size]
        names = [c for c, _ in step_cities]
        orders = [o for _, o in step_cities]

        def load(name, names=names, orders=orders, step=step):
            # The names drop other cities' rows before their text is parsed.
            rows = batches[name].where(F.col(BATCH_COLUMN).isin(*names) & F.col("run_order").isin(*orders))
            if fresh and step == 1:
                wh.replace(name, rows)
            else:
                wh.replace_batches(name, rows)

        if stop_after is None:
            with ThreadPoolExecutor(max_workers=1 + len(WAREHOUSE_TABLES)) as pool:
                futures = [pool.submit(_stage_step, w, paths, names, as_of)]
                futures += [pool.submit(load, name) for name in WAREHOUSE_TABLES]
                for f in futures:
                    f.result()
        else:
            _stage_step(w, paths, names, as_of)
            for name in WAREHOUSE_TABLES:
                load(name)
                if stop_after == (step, name):
                    raise LoadInterrupted(f"stopped after {name} in step {step}")
        _record(w.spark, wh, paths, run_id, names, counts)


def _city_counts(w: RentalInputs) -> DataFrame:
    """Per configured city: raw, clean and valid listing rows (one aggregation)."""
    from lodgepole.functions.parsing import normalize_room_type, parse_price

    kept = F.coalesce(parse_price("price") > 0, F.lit(False))
    valid = kept & normalize_room_type("room_type").isNotNull()
    agg = w.listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(kept).alias("clean_rows"), F.count_if(valid).alias("valid_rows")
    )
    zero = F.lit(0).cast("bigint")
    return w.city_sources.select("city", "run_order").join(agg, "city", "left").select(
        "city", "run_order", *[F.coalesce(c, zero).alias(c) for c in ("raw_rows", "clean_rows", "valid_rows")]
    )


def _stage_step(w: RentalInputs, paths: LoadPaths, cities: Sequence[str], as_of) -> None:
    """Write the raw profile reports and the enriched listings of the step's cities."""
    in_step = F.col("city").isin(*cities)
    listings = w.listings.where(in_step)
    config = w.city_sources.where(in_step)
    report = profiles.raw_city_profile(listings, config)
    profile_json.write_profile_reports_for(report, paths.reports)
    enriched = enrichment.enrich_listings(cleaning.clean_listings(listings), as_of)
    staging.write_city_partitions(enriched, paths.enriched, ENRICHED_LISTINGS_SCHEMA, cities)


def _record(spark, wh: Warehouse, paths: LoadPaths, run_id: str, cities: Sequence[str], counts: DataFrame) -> None:
    """Append the step's cities to the ledger with their counts and table gains."""
    gains = None
    for name, col in GAIN_COLUMNS.items():
        g = (
            wh.stored(name)
            .where(F.col(BATCH_COLUMN).isin(*cities))
            .groupBy(F.col(BATCH_COLUMN).alias("city"))
            .agg(F.count(F.lit(1)).alias(col))
        )
        gains = g if gains is None else gains.join(g, "city", "full")
    zero = F.lit(0).cast("bigint")
    rows = counts.where(F.col("city").isin(*cities)).join(gains, "city", "left").select(
        F.lit(run_id).alias("run_id"),
        "city",
        F.col("run_order").cast("int").alias("run_order"),
        "raw_rows", "clean_rows", "valid_rows",
        *[F.coalesce(c, zero).alias(c) for c in GAIN_COLUMNS.values()],
    )
    rows.coalesce(1).write.mode("append").parquet(paths.ledger)


def reload_city(w: RentalInputs, wh: Warehouse, run_order: int) -> DataFrame:
    """Load one city again by keyed append onto a loaded warehouse; rows each table gains."""
    batches = city_batches(w, per_city=True, run_orders=[run_order])
    rows = [(name, wh.append_new_keys(name, batches[name])) for name in WAREHOUSE_TABLES]
    update_night_totals(wh, _loaded_cities(batches["fact_availability"]))
    return w.spark.createDataFrame(rows, "table_name string, rows_added bigint")


# Reference SQL (DuckDB) of the load jobs, over views named after the landed tables. The
# multi-city gains are written as "no earlier city has the key", the city-by-city rule itself.
def _load_sql():
    from lodgepole.functions import sql_rules as R
    from lodgepole.operators.warehouse import STAR_SCHEMA_CTES_SQL

    w = f"WITH {STAR_SCHEMA_CTES_SQL}"
    city_tables = f"""{w},
ordered AS (SELECT l.*, s.run_order FROM clean_listings l JOIN city_sources s USING (city)),
listing_b AS (SELECT d.id, d.city, s.run_order FROM dim_listing d JOIN city_sources s USING (city)),
host_b AS (SELECT host_id, city, run_order FROM (
   SELECT host_id, city, run_order, row_number() OVER (PARTITION BY host_id, city ORDER BY line_no, source_file) AS rn
   FROM ordered) WHERE rn = 1),
nb_b AS (SELECT d.neighbourhood, d.city, s.run_order FROM dim_neighbourhood d JOIN city_sources s USING (city)),
fact_b AS (SELECT c.listing_id, {R.date('c.date')} AS date, c.city, s.run_order
           FROM scanned_calendar c JOIN city_sources s USING (city)),
gains AS (
  SELECT city, 'listing' AS t FROM listing_b b WHERE b.id IS NULL OR NOT EXISTS (
    SELECT 1 FROM listing_b e WHERE e.id = b.id AND e.run_order < b.run_order)
  UNION ALL SELECT city, 'host' FROM host_b b WHERE b.host_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM host_b e WHERE e.host_id = b.host_id AND e.run_order < b.run_order)
  UNION ALL SELECT city, 'nb' FROM nb_b b WHERE b.neighbourhood IS NULL OR NOT EXISTS (
    SELECT 1 FROM nb_b e WHERE e.neighbourhood = b.neighbourhood AND e.city = b.city AND e.run_order < b.run_order)
  UNION ALL SELECT city, 'night' FROM fact_b b WHERE b.listing_id IS NULL OR b.date IS NULL OR NOT EXISTS (
    SELECT 1 FROM fact_b e WHERE e.listing_id = b.listing_id AND e.date = b.date AND e.run_order < b.run_order)),
raw AS (SELECT city, count(*) AS raw_rows FROM scanned_listings GROUP BY city),
cl AS (SELECT city, count(*) AS clean_rows, count(*) FILTER (WHERE is_valid) AS valid_rows FROM clean_listings GROUP BY city)"""
    multi = f"""{city_tables}
SELECT s.city, s.run_order, coalesce(raw.raw_rows, 0) AS raw_rows, coalesce(cl.clean_rows, 0) AS clean_rows,
  coalesce(cl.valid_rows, 0) AS valid_rows,
  (SELECT count(*) FROM gains g WHERE g.city = s.city AND g.t = 'listing') AS listing_rows,
  (SELECT count(*) FROM gains g WHERE g.city = s.city AND g.t = 'host') AS host_rows,
  (SELECT count(*) FROM gains g WHERE g.city = s.city AND g.t = 'nb') AS neighbourhood_rows,
  (SELECT count(*) FROM gains g WHERE g.city = s.city AND g.t = 'night') AS night_rows
FROM city_sources s LEFT JOIN raw USING (city) LEFT JOIN cl USING (city)"""
    second = f"""{city_tables}
SELECT 'dim_listing' AS table_name, 0 AS rows_added
UNION ALL SELECT 'dim_host', 0
UNION ALL SELECT 'dim_neighbourhood', count(*) FROM nb_b WHERE run_order = 2 AND neighbourhood IS NULL
UNION ALL SELECT 'fact_availability', count(*) FROM fact_b WHERE run_order = 2 AND (date IS NULL OR listing_id IS NULL)"""
    counts = f"""{w}
SELECT 'dim_listing' AS table_name, (SELECT count(*) FROM dim_listing) AS row_count
UNION ALL SELECT 'dim_host', (SELECT count(*) FROM dim_host)
UNION ALL SELECT 'dim_neighbourhood', (SELECT count(*) FROM dim_neighbourhood)
UNION ALL SELECT 'fact_availability', (SELECT count(*) FROM fact_availability)"""
    keyed = f"""{w},
typed AS (SELECT f.*, s.run_order FROM (
  SELECT listing_id, {R.date('date')} AS date, {R.flag('available')} AS available, {R.price('price')} AS price, city
  FROM scanned_calendar) f JOIN city_sources s USING (city)),
stored AS (SELECT * FROM typed WHERE run_order <= 6),
incoming AS (SELECT * FROM typed WHERE run_order >= 7)
SELECT listing_id, date, available, price FROM stored
UNION ALL
SELECT listing_id, date, available, price FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.listing_id = i.listing_id AND s.date = i.date)"""
    append = f"""{city_tables},
host_one AS (SELECT host_id, run_order FROM (
   SELECT host_id, run_order, row_number() OVER (PARTITION BY host_id, run_order <= 6 ORDER BY run_order, line_no, source_file) AS rn
   FROM ordered) WHERE rn = 1),
t AS (
  SELECT 'dim_listing' AS table_name,
    (SELECT count(*) FROM listing_b WHERE run_order <= 6) AS rows_before,
    (SELECT count(*) FROM listing_b b WHERE run_order >= 7 AND (b.id IS NULL OR NOT EXISTS (
       SELECT 1 FROM listing_b e WHERE e.run_order <= 6 AND e.id = b.id))) AS rows_added
  UNION ALL SELECT 'dim_host',
    (SELECT count(*) FROM host_one WHERE run_order <= 6),
    (SELECT count(*) FROM host_one b WHERE run_order >= 7 AND (b.host_id IS NULL OR NOT EXISTS (
       SELECT 1 FROM host_one e WHERE e.run_order <= 6 AND e.host_id = b.host_id)))
  UNION ALL SELECT 'dim_neighbourhood',
    (SELECT count(*) FROM nb_b WHERE run_order <= 6),
    (SELECT count(*) FROM nb_b b WHERE run_order >= 7 AND (b.neighbourhood IS NULL OR NOT EXISTS (
       SELECT 1 FROM nb_b e WHERE e.run_order <= 6 AND e.neighbourhood = b.neighbourhood AND e.city = b.city)))
  UNION ALL SELECT 'fact_availability',
    (SELECT count(*) FROM fact_b WHERE run_order <= 6),
    (SELECT count(*) FROM fact_b b WHERE run_order >= 7 AND (b.listing_id IS NULL OR b.date IS NULL OR NOT EXISTS (
       SELECT 1 FROM fact_b e WHERE e.run_order <= 6 AND e.listing_id = b.listing_id AND e.date = b.date))))
SELECT table_name, rows_before, rows_added, rows_before + rows_added AS rows_after FROM t"""
    return multi, second, counts, keyed, append


(
    MULTI_CITY_LOAD_SQL,
    RELOAD_CITY_APPEND_SQL,
    STAR_SCHEMA_SQL,
    LOAD_APPEND_NEW_KEYS_SQL,
    STAR_SCHEMA_APPEND_SQL,
) = _load_sql()
