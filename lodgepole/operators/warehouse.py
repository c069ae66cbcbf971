"""Builders of the four warehouse tables and the schema conformance step.

    dim_listing        one row per cleaned listing row (no deduplication), key id
    dim_host           one row per host_id, taken whole from the host's first cleaned row
    dim_neighbourhood  distinct (neighbourhood, city) pairs of the neighbourhood lists
    fact_availability  every calendar row, typed; (listing_id, date) is not unique

Each builder returns a DataFrame conformed to its declared schema, so an empty batch still has
the right column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.functions.parsing import parse_date, parse_flag, parse_percent, parse_price
from lodgepole.operators.normalisation import extract_bathrooms, resolve_neighbourhood
from lodgepole.schemas import (
    DIM_HOST_SCHEMA,
    DIM_LISTING_SCHEMA,
    DIM_NEIGHBOURHOOD_SCHEMA,
    FACT_AVAILABILITY_SCHEMA,
)


# The run order of cities without one: after every configured city.
UNLISTED_RUN_ORDER = 2**31 - 1


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dim_listing(clean: DataFrame) -> DataFrame:
    """Listing dimension from cleaned listings; the file's columns decide bathrooms and neighbourhood."""
    return conform_schema(
        clean.select(
            "id",
            "name",
            "room_type",
            "property_type",
            "bedrooms",
            extract_bathrooms(clean).alias("bathrooms"),
            resolve_neighbourhood(clean).alias("neighbourhood"),
            "host_id",
            "city",
        ),
        DIM_LISTING_SCHEMA,
    )


def dim_host(clean: DataFrame, order_cols=("run_order", "line_no", "source_file")) -> DataFrame:
    """Host dimension: per host_id, every field from the host's first cleaned row in file order.

    `clean` must carry the ordering columns (run_order comes from the city configuration). The
    first row is picked with ``min_by`` over a struct, which keeps nulls of that row and is
    partially aggregated on the map side, so a host owning a large share of all rows still
    reaches the shuffle as one row per task.
    """
    fields = F.struct(
        F.col("host_name").alias("host_name"),
        parse_date("host_since").alias("host_since"),
        parse_flag("host_is_superhost").alias("is_superhost"),
        parse_percent("host_response_rate").alias("host_response_rate"),
    )
    order = F.struct(*[F.col(c) for c in order_cols])
    first = clean.groupBy("host_id").agg(F.min_by(fields, order).alias("h"))
    return conform_schema(first.select("host_id", "h.*"), DIM_HOST_SCHEMA)


def dim_neighbourhood(neighbourhoods: DataFrame) -> DataFrame:
    """Distinct (neighbourhood, city) pairs; a null name forms one row per city."""
    return conform_schema(neighbourhoods.select("neighbourhood", "city").distinct(), DIM_NEIGHBOURHOOD_SCHEMA)


def fact_availability_columns():
    """The typed fact columns over a scanned calendar (date, flag and price rules)."""
    return [
        F.col("listing_id").cast("bigint").alias("listing_id"),
        parse_date("date").alias("date"),
        parse_flag("available").alias("available"),
        parse_price("price").alias("price"),
    ]


def fact_availability(calendar: DataFrame) -> DataFrame:
    """Every calendar row typed as listing, date, availability flag and price. Narrow: no shuffle."""
    return conform_schema(calendar.select(*fact_availability_columns()), FACT_AVAILABILITY_SCHEMA)


def with_run_order(clean: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Attach each row's city run order from the configuration (a join with one row per city).

    Rows of cities that the configuration lacks stay and come after all others.
    """
    ordered = clean.join(city_sources.select("city", "run_order"), "city", "left")
    return ordered.withColumn("run_order", F.coalesce("run_order", F.lit(UNLISTED_RUN_ORDER)))


def _star_schema_ctes_sql() -> str:
    from lodgepole.functions import sql_rules as R
    from lodgepole.operators.cleaning import CLEAN_LISTINGS_CTES_SQL

    text_count = R.number("regexp_extract(bathrooms_text, '[0-9.]+', 0)")
    bathrooms = f"CASE WHEN {R.layout_lacks('bathrooms')} THEN {text_count} ELSE bathrooms END"
    neighbourhood = (
        f"CASE WHEN {R.layout_lacks('neighbourhood_cleansed')} THEN neighbourhood "
        f"ELSE neighbourhood_cleansed END"
    )
    scanned_calendar = (
        f"SELECT listing_id, {R.null_if_token('date')} AS date, {R.null_if_token('available')} AS available, "
        f"{R.null_if_token('price')} AS price, {R.null_if_token('city')} AS city FROM rental_calendar"
    )
    return f"""{CLEAN_LISTINGS_CTES_SQL},
dim_listing AS (
  SELECT id, name, room_type, property_type, bedrooms, {bathrooms} AS bathrooms,
         {neighbourhood} AS neighbourhood, host_id, city
  FROM clean_listings),
dim_host AS (
  SELECT host_id, host_name, host_since, {R.flag('host_is_superhost')} AS is_superhost,
         {R.percent('host_response_rate')} AS host_response_rate
  FROM (SELECT l.*, row_number() OVER (PARTITION BY host_id ORDER BY s.run_order, l.line_no, l.source_file) AS rn
        FROM clean_listings l JOIN city_sources s USING (city))
  WHERE rn = 1),
scanned_calendar AS ({scanned_calendar}),
fact_availability AS (
  SELECT listing_id, {R.date('date')} AS date, {R.flag('available')} AS available, {R.price('price')} AS price
  FROM scanned_calendar),
scanned_neighbourhoods AS (
  SELECT {R.null_if_token('neighbourhood_group')} AS neighbourhood_group,
         {R.null_if_token('neighbourhood')} AS neighbourhood, city FROM rental_neighbourhoods),
dim_neighbourhood AS (SELECT DISTINCT neighbourhood, city FROM scanned_neighbourhoods)"""


# Common table expressions (DuckDB) building the four warehouse tables from the landed tables.
STAR_SCHEMA_CTES_SQL = _star_schema_ctes_sql()
