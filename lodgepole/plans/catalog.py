"""Named queries: each takes (spark, data folder) and returns a DataFrame over that folder's tables.

``QUERIES`` maps every name to its function; ``REFERENCE_SQL`` holds DuckDB SQL of the same
result, over views named after the landed tables, for the queries whose result SQL can state.
Queries that write do so under a fresh folder of the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.operators import cleaning, enrichment, validation, warehouse
from lodgepole.operators.loading import Warehouse
from lodgepole.plans import audits, comparables, insights, night_prices, pipeline, profile_store, profiles, reports, rules, snapshot_load
from lodgepole.plans.inputs import RentalInputs
from lodgepole.schemas import RAW_LISTING_COLUMNS
from lodgepole.sources import profile_json, snapshots, tables, workspace
from lodgepole.streaming import calendar as calendar_stream
from lodgepole.streaming import listings as listings_stream


def avg_price_by_neighbourhood(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.avg_price_by_neighbourhood(w.dim_listing, w.fact_availability, limit)


def superhost_price_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.superhost_price_comparison(w.dim_listing, w.dim_host, w.fact_availability)


def superhost_price_comparison_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.superhost_price_comparison_literal(w.dim_listing, w.dim_host, w.fact_availability)


def occupancy_rate_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.occupancy_rate_by_room_type(w.dim_listing, w.fact_availability)


def avg_price_by_city_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.avg_price_by_city_neighbourhood(w.dim_listing, w.fact_availability)


def occupancy_rate_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.occupancy_rate_by_city(w.dim_listing, w.fact_availability)


def monthly_occupancy_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.monthly_occupancy_by_city(w.dim_listing, w.fact_availability)


def avg_price_by_city_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.avg_price_by_city_room_type(w.dim_listing, w.fact_availability)


def occupancy_rate_by_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.occupancy_rate_by_neighbourhood(w.dim_listing, w.fact_availability)


def superhost_occupancy_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.superhost_occupancy_rate(w.dim_listing, w.dim_host, w.fact_availability)


def host_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.host_portfolio(w.dim_listing, w.dim_host, w.fact_availability)



# Queries that count days take the date they count to as as_of, the run date by default.
def _raw(spark, base_dir):
    return RentalInputs(spark, base_dir).raw_listings


def clean_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.price_rule(_raw(spark, base_dir))


def filter_valid_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.valid_price_rows(_raw(spark, base_dir))


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.date_rule(_raw(spark, base_dir))


def normalize_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.room_type_rule(_raw(spark, base_dir))


def fill_reviews_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.reviews_fill_rule(_raw(spark, base_dir))


def flag_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.validity_rule(_raw(spark, base_dir))


def extract_bathrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return rules.bathrooms_rule(w.with_headers(w.raw_listings))


def parse_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.flag_rule(_raw(spark, base_dir))


def parse_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.percent_rule(_raw(spark, base_dir))


def resolve_optional_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return rules.neighbourhood_rule(w.with_headers(w.listings))


def price_per_bedroom(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.price_per_bedroom_rule(RentalInputs(spark, base_dir).clean)


def days_since_last_review(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return rules.days_since_review_rule(RentalInputs(spark, base_dir).clean, as_of)


def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return RentalInputs(spark, base_dir).clean


def enrich_listings(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return enrichment.enrich_listings(RentalInputs(spark, base_dir).clean, as_of)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return cleaning.cleaning_audit(w.listings, w.city_sources)


def validate_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_required_columns(RentalInputs(spark, base_dir).city_sources)


def scan_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return RentalInputs(spark, base_dir).listings


def scan_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return RentalInputs(spark, base_dir).calendar


def scan_neighbourhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return RentalInputs(spark, base_dir).neighbourhoods


def scan_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return tables.attach_city_config(w.raw_listings.select("source_file", "line_no", "id"), w.city_sources).select(
        "source_file", "line_no", "id", F.col("_cfg_city").alias("city"), "run_order", "snapshot_date",
        F.col("_cfg_layout").alias("layout"),
    )


def dim_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build dim_listing from every city, write it (replacing the table) and return what is stored."""
    return _write_table(spark, base_dir, "dim_listing")


def dim_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build dim_host from every city, write it (replacing the table) and return what is stored."""
    return _write_table(spark, base_dir, "dim_host")


def dim_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build dim_neighbourhood from every city, write it (replacing the table) and return what is stored."""
    return _write_table(spark, base_dir, "dim_neighbourhood")


def fact_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build fact_availability from every city, write it (replacing the table) and return what is stored."""
    return _write_table(spark, base_dir, "fact_availability")


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_listing of the first city in run order alone, conformed to the declared types."""
    w = RentalInputs(spark, base_dir)
    first = w.city_sources.orderBy("run_order").limit(1).select("city")
    return warehouse.dim_listing(w.clean.join(first, "city", "left_semi"))


def price_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the listing rows that cleaning drops for price to a quarantine table; return what is stored."""
    path = workspace.new_run_dir(spark, "price_rejects")
    rejects = cleaning.price_rejects(_raw(spark, base_dir))
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def orphan_calendar_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return audits.orphan_calendar_nights(w.calendar, w.clean, w.city_sources)


def calendar_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.calendar_key_duplicates(RentalInputs(spark, base_dir).calendar)


def cross_city_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.cross_city_key_conflicts(RentalInputs(spark, base_dir).clean_ordered)


def neighbourhood_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return audits.neighbourhood_coverage(w.clean, w.neighbourhoods, w.city_sources)


def approx_superhost_listing_count(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.approx_superhost_listing_count(w.dim_listing, w.dim_host, w.fact_availability)


def approx_distinct_listings_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return audits.approx_distinct_listings_by_city(w.calendar, w.city_sources)


def calendar_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return audits.calendar_quality_audit(w.calendar, w.city_sources)


def host_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.host_attribute_conflicts(RentalInputs(spark, base_dir).clean)


def price_per_bedroom_by_neighbourhood(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return reports.price_per_bedroom_by_neighbourhood(
        enrichment.enrich_listings(RentalInputs(spark, base_dir).clean, as_of)
    )


def profile_column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return profiles.city_kinds(w.listings, w.city_sources)


def profile_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return profiles.city_shape(w.listings, w.city_sources)


def profile_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return profiles.city_duplicates(w.listings, w.city_sources)


def profile_null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return profiles.city_null_rates(w.listings, w.city_sources)


def profile_numeric_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return profiles.city_numeric_stats(w.listings, w.city_sources)


def profile_string_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return profiles.city_string_samples(w.listings, w.city_sources)


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return profiles.report_columns(profiles.all_raw_profile(w.listings, w.city_sources))


def _stored_profile(profile: DataFrame, name: str) -> DataFrame:
    """The profile written once and read back, as its reports and its result both need it."""
    path = workspace.new_run_dir(profile.sparkSession, name)
    profile.coalesce(1).write.parquet(path)
    return profile.sparkSession.read.schema(profile.schema).parquet(path)


def profile_report_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile of all raw listings, merged from stored profiles of cities that arrive in two loads."""
    w = RentalInputs(spark, base_dir)
    store = profile_store.ProfileStore(spark, workspace.new_run_dir(spark, "profile_store"))
    order = w.city_sources.select(F.col("city").alias("part"), F.col("run_order").alias("place"))
    cities = [r["part"] for r in order.orderBy("place").collect()]
    for part in (cities[: len(cities) // 2], cities[len(cities) // 2 :]):
        store.add(w.listings, RAW_LISTING_COLUMNS, part)
    return profiles.report_columns(store.profile(profiles.ALL_RAW_DATASET, order, profiles.raw_classes(w.listings)))


def profile_raw_cities(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Profile each city's raw listings, write one JSON report per city, return the profile."""
    w = RentalInputs(spark, base_dir)
    p = _stored_profile(profiles.raw_city_profile(w.listings, w.city_sources), "raw_profile")
    profile_json.write_profile_reports(p, report_dir or workspace.new_run_dir(spark, "raw_profiles"))
    return profiles.report_columns(p)


def profile_clean_cities(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Profile each city's cleaned listings, write one JSON report per city, return the profile."""
    w = RentalInputs(spark, base_dir)
    p = _stored_profile(profiles.clean_city_profile(w.clean, w.city_sources), "clean_profile")
    profile_json.write_profile_reports(p, report_dir or workspace.new_run_dir(spark, "clean_profiles"))
    return profiles.report_columns(p)


def sink_profile_json(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Write each city's raw profile as one JSON document and read the documents back."""
    w = RentalInputs(spark, base_dir)
    path = report_dir or workspace.new_run_dir(spark, "raw_profiles")
    profile_json.write_profile_reports(profiles.raw_city_profile(w.listings, w.city_sources), path)
    return profile_json.read_profile_reports(spark, path)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, workspace.new_run_dir(spark, name))


def _catalog_database(wh: Warehouse) -> str:
    """A catalog database name unique to the warehouse folder (its run suffix)."""
    return "lodgepole_" + wh.location.rsplit("-", 1)[-1]


def _write_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    wh = _warehouse(spark, name)
    wh.replace(name, pipeline.city_batches(w, per_city=False)[name])
    db = _catalog_database(wh)
    wh.register(db)
    return spark.table(f"{db}.{name}").select(*wh.schemas[name].fieldNames())


def _load_paths(spark: SparkSession, name: str) -> pipeline.LoadPaths:
    base = workspace.new_run_dir(spark, name)
    return pipeline.LoadPaths(warehouse=f"{base}/warehouse", enriched=f"{base}/enriched", reports=f"{base}/reports")


# The stored part and the incoming part of the append demonstrations, by city run order.
FIRST_HALF = (1, 2, 3, 4, 5, 6)
SECOND_HALF = (7, 8, 9, 10, 11, 12)
BUCKET_ROWS = 2_000_000  # a bucket is sorted by one task, so large tables need more of them


def star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and replace the four warehouse tables from every city, register them in the
    catalog; rows written per table."""
    wh = _warehouse(spark, "star_schema")
    out = pipeline.star_schema(RentalInputs(spark, base_dir), wh)
    wh.register(_catalog_database(wh))
    return out


def star_schema_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse of the first six cities, then a keyed append of the other six as one batch."""
    w = RentalInputs(spark, base_dir)
    wh = _warehouse(spark, "star_schema_append")
    pipeline.star_schema(w, wh, FIRST_HALF)
    return pipeline.append_batch(w, wh, pipeline.city_batches(w, per_city=False, run_orders=SECOND_HALF))


def load_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a dim_listing that already holds rows by the batch of every city."""
    w = RentalInputs(spark, base_dir)
    wh = _warehouse(spark, "load_replace")
    batch = pipeline.city_batches(w, per_city=False)["dim_listing"]
    wh.append_all("dim_listing", batch)
    db = _catalog_database(wh)
    wh.register(db)
    wh.replace("dim_listing", batch)
    wh.register(db)
    return spark.table(f"{db}.dim_listing").select(*wh.schemas["dim_listing"].fieldNames())


def load_append_new_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact of the first six cities, then a keyed append of the other six; all rows after."""
    w = RentalInputs(spark, base_dir)
    buckets = max(16, w.calendar.count() // BUCKET_ROWS)
    wh = Warehouse(spark, workspace.new_run_dir(spark, "load_append_new_keys"), buckets=buckets)
    wh.replace("fact_availability", pipeline.city_batches(w, False, FIRST_HALF)["fact_availability"])
    wh.append_new_keys("fact_availability", pipeline.city_batches(w, False, SECOND_HALF)["fact_availability"])
    return wh.table("fact_availability")


def load_append_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact of the first six cities, then every row of the other six appended; all rows after."""
    w = RentalInputs(spark, base_dir)
    wh = _warehouse(spark, "load_append_all")
    wh.replace("fact_availability", pipeline.city_batches(w, False, FIRST_HALF)["fact_availability"])
    wh.append_all("fact_availability", pipeline.city_batches(w, False, SECOND_HALF)["fact_availability"])
    return wh.table("fact_availability")


def multi_city_load(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Load every configured city in run order; per-city outcome and row counts."""
    w = RentalInputs(spark, base_dir)
    return pipeline.multi_city_load(w, _load_paths(spark, "multi_city_load"), run_id="run", as_of=as_of)


def resume_multi_city_load(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """A multi-city load stopped inside its second step, then restarted twice with the same run id."""
    w = RentalInputs(spark, base_dir)
    paths = _load_paths(spark, "resume_multi_city_load")
    try:
        pipeline.multi_city_load(w, paths, run_id="run", as_of=as_of, cities_per_step=4, stop_after=(2, "dim_host"))
    except pipeline.LoadInterrupted:
        pass
    pipeline.multi_city_load(w, paths, run_id="run", as_of=as_of, cities_per_step=4)
    return pipeline.multi_city_load(w, paths, run_id="run", as_of=as_of, cities_per_step=4)


def reload_city_append(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """After a full multi-city load, load the run-order-2 city again by keyed append."""
    w = RentalInputs(spark, base_dir)
    paths = _load_paths(spark, "reload_city_append")
    pipeline.multi_city_load(w, paths, run_id="run", as_of=as_of)
    return pipeline.reload_city(w, Warehouse(spark, paths.warehouse), 2)


def land_city_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every raw snapshot file in the table city_files; the landed listings."""
    landed = workspace.new_run_dir(spark, "landed")
    snapshots.land_files(tables.read_table(spark, base_dir, "city_files"), landed)
    return tables.read_table(spark, landed, tables.LISTINGS_TABLE)


def load_city_files(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Land the raw snapshot files in city_files and load their cities; each city's outcome."""
    files = tables.read_table(spark, base_dir, "city_files")
    landed = workspace.new_run_dir(spark, "landed")
    return snapshot_load.load_snapshot_files(files, landed, _load_paths(spark, "load_city_files"), "run", as_of)


def warehouse_reports(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Load every city into a warehouse, then run the standard reports on its stored tables alone."""
    w = RentalInputs(spark, base_dir)
    paths = _load_paths(spark, "warehouse_reports")
    pipeline.multi_city_load(w, paths, run_id="run", as_of=as_of)
    return insights.warehouse_reports(Warehouse(spark, paths.warehouse))


def free_night_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.free_night_runs(RentalInputs(spark, base_dir).calendar)


def amenity_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.amenity_prices(RentalInputs(spark, base_dir).clean)


def recover_missing_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return insights.recover_missing_prices(w.listings, w.calendar)


def operator_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.operator_groups(RentalInputs(spark, base_dir).listings)


def comparable_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparables.comparable_prices(RentalInputs(spark, base_dir).clean)


def estimate_night_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return night_prices.estimate_night_prices(w.calendar, w.clean)


def clean_all_cities(spark: SparkSession, base_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Cleaning stage: staged cleaned listings per city, read back."""
    w = RentalInputs(spark, base_dir)
    return pipeline.clean_all_cities(w, stage_dir or workspace.new_run_dir(spark, "clean_stage"))


def staged_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned listings written to per-city staging and read back with the declared types."""
    return clean_all_cities(spark, base_dir)


def enrich_all_cities(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Enrichment stage over the cleaning stage's output, written per city and read back."""
    w = RentalInputs(spark, base_dir)
    base = workspace.new_run_dir(spark, "stages")
    pipeline.clean_all_cities(w, f"{base}/clean")
    cities = [r["city"] for r in w.city_sources.select("city").collect()]
    return pipeline.enrich_all_cities(spark, f"{base}/clean", f"{base}/enriched", cities, as_of)


def stream_calendar_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar table read as a stream into the fact table, then restarted from its
    checkpoint (which finds nothing new); the committed fact rows."""
    base = workspace.new_run_dir(spark, "stream_calendar")
    source = tables.table_glob(base_dir, tables.CALENDAR_TABLE)
    for _ in range(2):
        calendar_stream.stream_calendar_load(spark, source, f"{base}/fact", f"{base}/checkpoint")
    return calendar_stream.read_fact(spark, f"{base}/fact")


def stream_listings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listings table read as a stream, cleaned and quarantined, then restarted from its
    checkpoint; the committed clean rows."""
    base = workspace.new_run_dir(spark, "stream_listings")
    source = tables.table_glob(base_dir, tables.LISTINGS_TABLE)
    for _ in range(2):
        listings_stream.stream_listings_clean(
            spark, source, f"{base}/clean", f"{base}/rejects", f"{base}/checkpoint"
        )
    return listings_stream.read_clean(spark, f"{base}/clean")


def booked_revenue_by_city_month(spark: SparkSession, base_dir: str) -> DataFrame:
    w = RentalInputs(spark, base_dir)
    return reports.booked_revenue_by_city_month(w.dim_listing, w.fact_availability)


def host_concentration_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.host_concentration_by_city(RentalInputs(spark, base_dir).dim_listing)


def review_recency_by_city(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return reports.review_recency_by_city(enrichment.enrich_listings(RentalInputs(spark, base_dir).clean, as_of))


QUERIES = {
    "avg_price_by_neighbourhood": avg_price_by_neighbourhood,
    "superhost_price_comparison": superhost_price_comparison,
    "superhost_price_comparison_literal": superhost_price_comparison_literal,
    "occupancy_rate_by_room_type": occupancy_rate_by_room_type,
    "avg_price_by_city_neighbourhood": avg_price_by_city_neighbourhood,
    "occupancy_rate_by_city": occupancy_rate_by_city,
    "monthly_occupancy_by_city": monthly_occupancy_by_city,
    "avg_price_by_city_room_type": avg_price_by_city_room_type,
    "occupancy_rate_by_neighbourhood": occupancy_rate_by_neighbourhood,
    "superhost_occupancy_rate": superhost_occupancy_rate,
    "host_portfolio": host_portfolio,
    "clean_price": clean_price,
    "filter_valid_price": filter_valid_price,
    "parse_dates": parse_dates,
    "normalize_room_type": normalize_room_type,
    "fill_reviews_per_month": fill_reviews_per_month,
    "flag_valid": flag_valid,
    "extract_bathrooms": extract_bathrooms,
    "parse_flags": parse_flags,
    "parse_percent": parse_percent,
    "resolve_optional_columns": resolve_optional_columns,
    "price_per_bedroom": price_per_bedroom,
    "days_since_last_review": days_since_last_review,
    "clean_listings": clean_listings,
    "enrich_listings": enrich_listings,
    "cleaning_audit": cleaning_audit,
    "validate_required_columns": validate_required_columns,
    "scan_listings": scan_listings,
    "scan_calendar": scan_calendar,
    "scan_neighbourhoods": scan_neighbourhoods,
    "scan_cities": scan_cities,
    "dim_listing": dim_listing,
    "dim_host": dim_host,
    "dim_neighbourhood": dim_neighbourhood,
    "fact_availability": fact_availability,
    "conform_schema": conform_schema,
    "price_rejects": price_rejects,
    "orphan_calendar_nights": orphan_calendar_nights,
    "calendar_key_duplicates": calendar_key_duplicates,
    "cross_city_key_conflicts": cross_city_key_conflicts,
    "neighbourhood_coverage": neighbourhood_coverage,
    "approx_superhost_listing_count": approx_superhost_listing_count,
    "approx_distinct_listings_by_city": approx_distinct_listings_by_city,
    "calendar_quality_audit": calendar_quality_audit,
    "host_attribute_conflicts": host_attribute_conflicts,
    "price_per_bedroom_by_neighbourhood": price_per_bedroom_by_neighbourhood,
    "profile_column_kinds": profile_column_kinds,
    "profile_shape": profile_shape,
    "profile_duplicates": profile_duplicates,
    "profile_null_rates": profile_null_rates,
    "profile_numeric_stats": profile_numeric_stats,
    "profile_string_samples": profile_string_samples,
    "profile_report": profile_report,
    "profile_report_merged": profile_report_merged,
    "profile_raw_cities": profile_raw_cities,
    "profile_clean_cities": profile_clean_cities,
    "sink_profile_json": sink_profile_json,
    "star_schema": star_schema,
    "star_schema_append": star_schema_append,
    "load_replace": load_replace,
    "load_append_new_keys": load_append_new_keys,
    "load_append_all": load_append_all,
    "multi_city_load": multi_city_load,
    "resume_multi_city_load": resume_multi_city_load,
    "reload_city_append": reload_city_append,
    "clean_all_cities": clean_all_cities,
    "staged_roundtrip": staged_roundtrip,
    "enrich_all_cities": enrich_all_cities,
    "stream_calendar_load": stream_calendar_load,
    "stream_listings_clean": stream_listings_clean,
    "booked_revenue_by_city_month": booked_revenue_by_city_month,
    "host_concentration_by_city": host_concentration_by_city,
    "review_recency_by_city": review_recency_by_city,
}

REFERENCE_SQL = {
    "avg_price_by_neighbourhood": reports.AVG_PRICE_BY_NEIGHBOURHOOD_SQL,
    "superhost_price_comparison": reports.SUPERHOST_PRICE_COMPARISON_SQL,
    "superhost_price_comparison_literal": reports.SUPERHOST_PRICE_COMPARISON_LITERAL_SQL,
    "occupancy_rate_by_room_type": reports.OCCUPANCY_RATE_BY_ROOM_TYPE_SQL,
    "avg_price_by_city_neighbourhood": reports.AVG_PRICE_BY_CITY_NEIGHBOURHOOD_SQL,
    "occupancy_rate_by_city": reports.OCCUPANCY_RATE_BY_CITY_SQL,
    "monthly_occupancy_by_city": reports.MONTHLY_OCCUPANCY_BY_CITY_SQL,
    "avg_price_by_city_room_type": reports.AVG_PRICE_BY_CITY_ROOM_TYPE_SQL,
    "occupancy_rate_by_neighbourhood": reports.OCCUPANCY_RATE_BY_NEIGHBOURHOOD_SQL,
    "superhost_occupancy_rate": reports.SUPERHOST_OCCUPANCY_RATE_SQL,
    "host_portfolio": reports.HOST_PORTFOLIO_SQL,
    "clean_price": rules.CLEAN_PRICE_SQL,
    "filter_valid_price": rules.FILTER_VALID_PRICE_SQL,
    "parse_dates": rules.PARSE_DATES_SQL,
    "normalize_room_type": rules.NORMALIZE_ROOM_TYPE_SQL,
    "fill_reviews_per_month": rules.FILL_REVIEWS_PER_MONTH_SQL,
    "flag_valid": rules.FLAG_VALID_SQL,
    "extract_bathrooms": rules.EXTRACT_BATHROOMS_SQL,
    "parse_flags": rules.PARSE_FLAGS_SQL,
    "parse_percent": rules.PARSE_PERCENT_SQL,
    "resolve_optional_columns": rules.RESOLVE_OPTIONAL_COLUMNS_SQL,
    "price_per_bedroom": rules.PRICE_PER_BEDROOM_SQL,
    "days_since_last_review": rules.DAYS_SINCE_LAST_REVIEW_SQL,
    "orphan_calendar_nights": audits.ORPHAN_CALENDAR_NIGHTS_SQL,
    "calendar_key_duplicates": audits.CALENDAR_KEY_DUPLICATES_SQL,
    "cross_city_key_conflicts": audits.CROSS_CITY_KEY_CONFLICTS_SQL,
    "neighbourhood_coverage": audits.NEIGHBOURHOOD_COVERAGE_SQL,
    "calendar_quality_audit": audits.CALENDAR_QUALITY_AUDIT_SQL,
    "host_attribute_conflicts": audits.HOST_ATTRIBUTE_CONFLICTS_SQL,
    "clean_listings": rules.CLEAN_LISTINGS_SQL,
    "enrich_listings": rules.ENRICH_LISTINGS_SQL,
    "cleaning_audit": rules.CLEANING_AUDIT_SQL,
    "price_rejects": rules.PRICE_REJECTS_SQL,
    "validate_required_columns": rules.VALIDATE_REQUIRED_COLUMNS_SQL,
    "scan_listings": rules.SCAN_LISTINGS_SQL,
    "scan_calendar": rules.SCAN_CALENDAR_SQL,
    "scan_neighbourhoods": rules.SCAN_NEIGHBOURHOODS_SQL,
    "scan_cities": rules.SCAN_CITIES_SQL,
    "dim_listing": rules.DIM_LISTING_SQL,
    "dim_host": rules.DIM_HOST_SQL,
    "dim_neighbourhood": rules.DIM_NEIGHBOURHOOD_SQL,
    "fact_availability": rules.FACT_AVAILABILITY_SQL,
    "conform_schema": rules.CONFORM_SCHEMA_SQL,
    "price_per_bedroom_by_neighbourhood": rules.PRICE_PER_BEDROOM_BY_NEIGHBOURHOOD_SQL,
    "stream_calendar_load": rules.FACT_AVAILABILITY_SQL,
    "stream_listings_clean": rules.CLEAN_LISTINGS_SQL,
    "clean_all_cities": rules.CLEAN_LISTINGS_SQL,
    "staged_roundtrip": rules.CLEAN_LISTINGS_SQL,
    "enrich_all_cities": rules.ENRICH_LISTINGS_SQL,
    "load_replace": rules.DIM_LISTING_SQL,
    "profile_raw_cities": profiles.PROFILE_RAW_CITIES_SQL,
    "profile_report": profiles.PROFILE_REPORT_SQL,
    "profile_report_merged": profiles.PROFILE_REPORT_SQL,
    "profile_clean_cities": profiles.PROFILE_CLEAN_CITIES_SQL,
    "star_schema_append": pipeline.STAR_SCHEMA_APPEND_SQL,
    "booked_revenue_by_city_month": reports.BOOKED_REVENUE_BY_CITY_MONTH_SQL,
    "host_concentration_by_city": reports.HOST_CONCENTRATION_BY_CITY_SQL,
    "review_recency_by_city": reports.REVIEW_RECENCY_BY_CITY_SQL,
    "load_append_all": rules.FACT_AVAILABILITY_SQL,
    "load_append_new_keys": pipeline.LOAD_APPEND_NEW_KEYS_SQL,
    "star_schema": pipeline.STAR_SCHEMA_SQL,
    "multi_city_load": pipeline.MULTI_CITY_LOAD_SQL,
    "resume_multi_city_load": pipeline.MULTI_CITY_LOAD_SQL,
    "reload_city_append": pipeline.RELOAD_CITY_APPEND_SQL,
    "profile_column_kinds": profiles.PROFILE_COLUMN_KINDS_SQL,
    "profile_null_rates": profiles.PROFILE_NULL_RATES_SQL,
    "profile_numeric_stats": profiles.PROFILE_NUMERIC_STATS_SQL,
    "profile_string_samples": profiles.PROFILE_STRING_SAMPLES_SQL,
    "profile_shape": profiles.PROFILE_SHAPE_SQL,
    "profile_duplicates": profiles.PROFILE_DUPLICATES_SQL,
}
