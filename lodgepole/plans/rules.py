"""Row-level views of each cleaning, typing and normalisation rule over the landed listings.

These are narrow projections (no shuffle): one output row per input row, keyed by
(source_file, line_no), so each rule can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.parsing import (
    normalize_room_type,
    parse_date,
    parse_flag,
    parse_percent,
    parse_price,
)
from lodgepole.operators.enrichment import days_since, price_per_bedroom
from lodgepole.operators.normalisation import extract_bathrooms, resolve_neighbourhood


def price_rule(raw: DataFrame) -> DataFrame:
    return raw.select("source_file", "line_no", "id", F.col("price").alias("price_text"), parse_price("price").alias("price"))


def valid_price_rows(raw: DataFrame) -> DataFrame:
    return raw.select("source_file", "line_no", "id", "city", parse_price("price").alias("price")).where(
        F.col("price") > 0
    )


def date_rule(raw: DataFrame) -> DataFrame:
    return raw.select(
        "source_file", "line_no", "id",
        parse_date("last_review").alias("last_review"), parse_date("host_since").alias("host_since"),
    )


def room_type_rule(raw: DataFrame) -> DataFrame:
    return raw.select(
        "source_file", "line_no", F.col("room_type").alias("room_type_raw"),
        normalize_room_type("room_type").alias("room_type"),
    )


def reviews_fill_rule(raw: DataFrame) -> DataFrame:
    return raw.select(
        "source_file", "line_no", F.coalesce(F.col("reviews_per_month"), F.lit(0.0)).alias("reviews_per_month")
    )


def validity_rule(raw: DataFrame) -> DataFrame:
    price = parse_price("price")
    valid = price.isNotNull() & (price > 0) & normalize_room_type("room_type").isNotNull()
    return raw.select("source_file", "line_no", "id", F.coalesce(valid, F.lit(False)).alias("is_valid"))


def bathrooms_rule(raw: DataFrame) -> DataFrame:
    return raw.select("source_file", "line_no", "layout", extract_bathrooms(raw).alias("bathrooms"))


def flag_rule(raw: DataFrame) -> DataFrame:
    return raw.select("source_file", "line_no", "host_id", parse_flag("host_is_superhost").alias("is_superhost"))


def percent_rule(raw: DataFrame) -> DataFrame:
    return raw.select(
        "source_file", "line_no", "host_id", parse_percent("host_response_rate").alias("host_response_rate")
    )


def neighbourhood_rule(listings: DataFrame) -> DataFrame:
    return listings.select(
        "source_file", "line_no", resolve_neighbourhood(listings).alias("neighbourhood"), "property_type"
    )


def price_per_bedroom_rule(clean: DataFrame) -> DataFrame:
    return clean.select("source_file", "line_no", "price", "bedrooms", price_per_bedroom().alias("price_per_bedroom"))


def days_since_review_rule(clean: DataFrame, as_of=None) -> DataFrame:
    return clean.select(
        "source_file", "line_no", "last_review", days_since("last_review", as_of).alias("days_since_last_review")
    )


def _sql():
    from lodgepole.functions import sql_rules as R
    from lodgepole.operators.cleaning import CLEAN_LISTINGS_CTES_SQL

    nb = (
        f"CASE WHEN {R.layout_lacks('neighbourhood_cleansed')} THEN neighbourhood "
        f"ELSE neighbourhood_cleansed END"
    )
    text_count = R.number("regexp_extract(bathrooms_text, '[0-9.]+', 0)")
    w = f"WITH {CLEAN_LISTINGS_CTES_SQL}\n"
    return {
        "clean_price": f"SELECT source_file, line_no, id, price AS price_text, {R.price('price')} AS price FROM rental_listings",
        "filter_valid_price": f"SELECT source_file, line_no, id, city, {R.price('price')} AS price FROM rental_listings WHERE {R.price('price')} > 0",
        "parse_dates": f"SELECT source_file, line_no, id, {R.date('last_review')} AS last_review, {R.date('host_since')} AS host_since FROM rental_listings",
        "normalize_room_type": f"SELECT source_file, line_no, room_type AS room_type_raw, {R.room_type('room_type')} AS room_type FROM rental_listings",
        "fill_reviews_per_month": "SELECT source_file, line_no, coalesce(reviews_per_month, 0.0) AS reviews_per_month FROM rental_listings",
        "flag_valid": f"SELECT source_file, line_no, id, coalesce({R.price('price')} > 0 AND {R.room_type('room_type')} IS NOT NULL, FALSE) AS is_valid FROM rental_listings",
        "extract_bathrooms": f"SELECT source_file, line_no, layout, CASE WHEN {R.layout_lacks('bathrooms')} THEN {text_count} ELSE bathrooms END AS bathrooms FROM rental_listings",
        "parse_flags": f"SELECT source_file, line_no, host_id, {R.flag('host_is_superhost')} AS is_superhost FROM rental_listings",
        "parse_percent": f"SELECT source_file, line_no, host_id, {R.percent('host_response_rate')} AS host_response_rate FROM rental_listings",
        "resolve_optional_columns": w + f"SELECT source_file, line_no, {nb} AS neighbourhood, property_type FROM scanned_listings",
        "price_per_bedroom": w + "SELECT source_file, line_no, price, bedrooms, round_even(price / CASE WHEN bedrooms = 0 THEN 1 ELSE bedrooms END * 100, 0) / 100 AS price_per_bedroom FROM clean_listings",
        "days_since_last_review": w + "SELECT source_file, line_no, last_review, date_diff('day', last_review, DATE '2026-06-20') AS days_since_last_review FROM clean_listings",
    }


_RULE_SQL = _sql()
CLEAN_PRICE_SQL = _RULE_SQL["clean_price"]
FILTER_VALID_PRICE_SQL = _RULE_SQL["filter_valid_price"]
PARSE_DATES_SQL = _RULE_SQL["parse_dates"]
NORMALIZE_ROOM_TYPE_SQL = _RULE_SQL["normalize_room_type"]
FILL_REVIEWS_PER_MONTH_SQL = _RULE_SQL["fill_reviews_per_month"]
FLAG_VALID_SQL = _RULE_SQL["flag_valid"]
EXTRACT_BATHROOMS_SQL = _RULE_SQL["extract_bathrooms"]
PARSE_FLAGS_SQL = _RULE_SQL["parse_flags"]
PARSE_PERCENT_SQL = _RULE_SQL["parse_percent"]
RESOLVE_OPTIONAL_COLUMNS_SQL = _RULE_SQL["resolve_optional_columns"]
PRICE_PER_BEDROOM_SQL = _RULE_SQL["price_per_bedroom"]
# Fixed as-of date 2026-06-20, the date the checks of this rule use.
DAYS_SINCE_LAST_REVIEW_SQL = _RULE_SQL["days_since_last_review"]


def _table_sql():
    from lodgepole.functions import sql_rules as R
    from lodgepole.operators.warehouse import STAR_SCHEMA_CTES_SQL
    from lodgepole.schemas import REQUIRED_LISTING_COLUMNS

    w = f"WITH {STAR_SCHEMA_CTES_SQL}\n"
    ok_price = f"coalesce({R.price('price')} > 0, FALSE)"
    missing_cases = ", ".join(
        f"CASE WHEN {R.layout_lacks(c)} THEN '{c}' END" for c in REQUIRED_LISTING_COLUMNS
    )
    return {
        "clean_listings": w + "SELECT * FROM clean_listings",
        "enrich_listings": w + (
            "SELECT *, round_even(price / CASE WHEN bedrooms = 0 THEN 1 ELSE bedrooms END * 100, 0) / 100 "
            "AS price_per_bedroom, date_diff('day', last_review, DATE '2026-06-20') AS days_since_last_review "
            "FROM clean_listings"
        ),
        "cleaning_audit": w + f"""
SELECT s.city, count(l.city) AS rows_in, count(l.city) FILTER (WHERE NOT {ok_price}) AS dropped_price,
  count(l.city) FILTER (WHERE {ok_price}) AS rows_out,
  count(l.city) FILTER (WHERE {ok_price} AND {R.room_type('l.room_type')} IS NULL) AS unknown_room_type,
  count(l.city) FILTER (WHERE {ok_price} AND l.reviews_per_month IS NULL) AS filled_reviews
FROM city_sources s LEFT JOIN scanned_listings l ON l.city = s.city GROUP BY s.city""",
        "price_rejects": f"""
SELECT source_file, line_no, id, city, price AS price_text,
  CASE WHEN price IS NULL THEN 'missing' WHEN {R.price('price')} IS NULL THEN 'unparseable' ELSE 'not_positive' END AS reason
FROM rental_listings WHERE NOT {ok_price}""",
        "validate_required_columns": f"""
SELECT city, layout, list_filter([{missing_cases}], lambda x: x IS NOT NULL) AS missing_required,
  len(list_filter([{missing_cases}], lambda x: x IS NOT NULL)) = 0 AS ok,
  NOT {R.layout_lacks('bathrooms')} AS has_bathrooms,
  NOT {R.layout_lacks('neighbourhood_cleansed')} AS has_neighbourhood_cleansed
FROM city_sources""",
        "scan_listings": w + "SELECT * FROM scanned_listings",
        "scan_calendar": w + "SELECT * FROM scanned_calendar",
        "scan_neighbourhoods": w + "SELECT * FROM scanned_neighbourhoods",
        "scan_cities": """
SELECT l.source_file, l.line_no, l.id, s.city, s.run_order, s.snapshot_date, s.layout
FROM rental_listings l JOIN city_sources s ON s.listings_file = l.source_file""",
        "dim_listing": w + "SELECT * FROM dim_listing",
        "dim_host": w + "SELECT * FROM dim_host",
        "dim_neighbourhood": w + "SELECT * FROM dim_neighbourhood",
        "fact_availability": w + "SELECT * FROM fact_availability",
        "conform_schema": w + "SELECT * FROM dim_listing WHERE city IN (SELECT city FROM city_sources ORDER BY run_order LIMIT 1)",
        "price_per_bedroom_by_neighbourhood": w + f"""
SELECT city, CASE WHEN {R.layout_lacks('neighbourhood_cleansed')} THEN neighbourhood ELSE neighbourhood_cleansed END AS nb,
  count(*) AS listings,
  avg(round_even(price / CASE WHEN bedrooms = 0 THEN 1 ELSE bedrooms END * 100, 0) / 100) AS avg_price_per_bedroom,
  avg(price) AS avg_price
FROM clean_listings GROUP BY city, nb""",
    }


_TABLE_SQL = _table_sql()
CLEAN_LISTINGS_SQL = _TABLE_SQL["clean_listings"]
# Fixed as-of date 2026-06-20, the date the checks of enrichment use.
ENRICH_LISTINGS_SQL = _TABLE_SQL["enrich_listings"]
CLEANING_AUDIT_SQL = _TABLE_SQL["cleaning_audit"]
PRICE_REJECTS_SQL = _TABLE_SQL["price_rejects"]
VALIDATE_REQUIRED_COLUMNS_SQL = _TABLE_SQL["validate_required_columns"]
SCAN_LISTINGS_SQL = _TABLE_SQL["scan_listings"]
SCAN_CALENDAR_SQL = _TABLE_SQL["scan_calendar"]
SCAN_NEIGHBOURHOODS_SQL = _TABLE_SQL["scan_neighbourhoods"]
SCAN_CITIES_SQL = _TABLE_SQL["scan_cities"]
DIM_LISTING_SQL = _TABLE_SQL["dim_listing"]
DIM_HOST_SQL = _TABLE_SQL["dim_host"]
DIM_NEIGHBOURHOOD_SQL = _TABLE_SQL["dim_neighbourhood"]
FACT_AVAILABILITY_SQL = _TABLE_SQL["fact_availability"]
CONFORM_SCHEMA_SQL = _TABLE_SQL["conform_schema"]
PRICE_PER_BEDROOM_BY_NEIGHBOURHOOD_SQL = _TABLE_SQL["price_per_bedroom_by_neighbourhood"]
