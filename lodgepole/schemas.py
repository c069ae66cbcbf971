"""Declared schemas, column lists and listings-file layouts.

Raw listings files drift between cities: their header width (the "layout") decides which
columns exist. Every rule that depends on whether a column exists looks it up here, never in
the row's values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw listings columns in file order, with the type they have in the landed table.
RAW_LISTING_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("listing_url", "string"),
    ("scrape_id", "bigint"),
    ("last_scraped", "string"),
    ("source", "string"),
    ("name", "string"),
    ("description", "string"),
    ("neighborhood_overview", "string"),
    ("picture_url", "string"),
    ("host_id", "bigint"),
    ("host_url", "string"),
    ("host_name", "string"),
    ("host_since", "string"),
    ("host_location", "string"),
    ("host_about", "string"),
    ("host_response_time", "string"),
    ("host_response_rate", "string"),
    ("host_acceptance_rate", "string"),
    ("host_is_superhost", "string"),
    ("host_listings_count", "bigint"),
    ("host_verifications", "string"),
    ("neighbourhood", "string"),
    ("neighbourhood_cleansed", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("property_type", "string"),
    ("room_type", "string"),
    ("accommodates", "bigint"),
    ("bathrooms", "double"),
    ("bathrooms_text", "string"),
    ("bedrooms", "double"),
    ("beds", "double"),
    ("amenities", "string"),
    ("price", "string"),
    ("price_quote_total_price", "string"),
    ("price_quote_raw", "string"),
    ("minimum_nights", "bigint"),
    ("maximum_nights", "bigint"),
    ("has_availability", "string"),
    ("availability_365", "bigint"),
    ("number_of_reviews", "bigint"),
    ("first_review", "string"),
    ("last_review", "string"),
    ("review_scores_rating", "double"),
    ("license", "string"),
    ("instant_bookable", "string"),
    ("reviews_per_month", "double"),
)
RAW_LISTING_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RAW_LISTING_FIELDS)

# Columns added when a file is landed: its city (from the directory), the file, the row's
# position in the file, and the file's header width.
LANDING_FIELDS: tuple[tuple[str, str], ...] = (
    ("city", "string"),
    ("source_file", "string"),
    ("line_no", "bigint"),
    ("layout", "int"),
)
LANDING_COLUMNS: tuple[str, ...] = tuple(name for name, _ in LANDING_FIELDS)

# Columns each listings layout (header width) lacks; a layout not named here has them all.
LAYOUT_MISSING_COLUMNS: dict[int, tuple[str, ...]] = {
    74: ("bathrooms", "neighbourhood_cleansed", "license", "price_quote_total_price", "price_quote_raw"),
    79: ("price_quote_total_price", "price_quote_raw"),
    85: ("price_quote_total_price", "price_quote_raw"),
    90: (),
}

# Configuration column naming the raw columns a city's file lacks, when its header was read.
MISSING_COLUMNS = "missing_columns"

# Columns the cleaning and warehouse steps need, in the order they are reported when absent.
REQUIRED_LISTING_COLUMNS: tuple[str, ...] = (
    "id", "name", "price", "room_type", "bedrooms", "last_review", "reviews_per_month",
    "host_id", "host_name", "host_since", "host_is_superhost", "host_response_rate",
)
# Columns used when present, with a fallback otherwise.
OPTIONAL_LISTING_COLUMNS: tuple[str, ...] = (
    "property_type", "bathrooms", "bathrooms_text", "neighbourhood_cleansed", "neighbourhood",
)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _struct(fields) -> T.StructType:
    """A nullable StructType from (name, type name) pairs; needs no running Spark."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


def _ddl(ddl: str) -> T.StructType:
    return _struct([tuple(part.strip().split(" ", 1)) for part in ddl.split(",")])


RAW_LISTINGS_SCHEMA = _struct(RAW_LISTING_FIELDS + LANDING_FIELDS)

# Cleaned listings: dates become dates, price a double, plus the validity flag.
_CLEAN_TYPES = {"price": "double", "host_since": "date", "last_review": "date"}
CLEAN_LISTING_FIELDS: tuple[tuple[str, str], ...] = tuple(
    (n, _CLEAN_TYPES.get(n, t)) for n, t in RAW_LISTING_FIELDS + LANDING_FIELDS
) + (("is_valid", "boolean"),)
CLEAN_LISTINGS_SCHEMA = _struct(CLEAN_LISTING_FIELDS)
CLEAN_LISTING_COLUMNS: tuple[str, ...] = tuple(n for n, _ in CLEAN_LISTING_FIELDS)

ENRICHED_LISTING_FIELDS = CLEAN_LISTING_FIELDS + (
    ("price_per_bedroom", "double"),
    ("days_since_last_review", "bigint"),
)
ENRICHED_LISTINGS_SCHEMA = _struct(ENRICHED_LISTING_FIELDS)
ENRICHED_LISTING_COLUMNS: tuple[str, ...] = tuple(n for n, _ in ENRICHED_LISTING_FIELDS)

RAW_CALENDAR_SCHEMA = _ddl(
    "listing_id bigint, date string, available string, price string, adjusted_price string, "
    "minimum_nights bigint, maximum_nights bigint, city string, source_file string"
)
RAW_NEIGHBOURHOODS_SCHEMA = _ddl(
    "neighbourhood_group string, neighbourhood string, city string"
)
CITY_SOURCES_SCHEMA = _ddl(
    "city string, run_order int, snapshot_date date, layout int, listings_file string, "
    "calendar_file string, neighbourhoods_file string, reviews_file string"
)

# Warehouse tables, with their load keys.
DIM_LISTING_SCHEMA = _ddl(
    "id bigint, name string, room_type string, property_type string, bedrooms double, "
    "bathrooms double, neighbourhood string, host_id bigint, city string"
)
DIM_HOST_SCHEMA = _ddl(
    "host_id bigint, host_name string, host_since date, is_superhost boolean, host_response_rate double"
)
DIM_NEIGHBOURHOOD_SCHEMA = _ddl("neighbourhood string, city string")
FACT_AVAILABILITY_SCHEMA = _ddl(
    "listing_id bigint, date date, available boolean, price double"
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_listing": DIM_LISTING_SCHEMA,
    "dim_host": DIM_HOST_SCHEMA,
    "dim_neighbourhood": DIM_NEIGHBOURHOOD_SCHEMA,
    "fact_availability": FACT_AVAILABILITY_SCHEMA,
}
WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_listing": ("id",),
    "dim_host": ("host_id",),
    "dim_neighbourhood": ("neighbourhood", "city"),
    "fact_availability": ("listing_id", "date"),
}
WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)

# Derived from the availability fact by every load: one row per listing and loaded city.
NIGHT_TOTALS_SCHEMA = _ddl("id bigint, nights bigint, booked bigint, priced bigint, price_sum double")
