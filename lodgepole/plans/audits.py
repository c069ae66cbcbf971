"""Data-quality audits over the landed tables, the cleaned listings and the warehouse.

Each audit is one or two aggregations. Counts per city are joined back onto the city
configuration so that a city without rows still reports zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.parsing import parse_date, parse_flag, parse_price
from lodgepole.operators.joins import deal
from lodgepole.operators.normalisation import resolve_neighbourhood



def _per_city(city_sources: DataFrame, counts: DataFrame, columns) -> DataFrame:
    """Left-join per-city counts onto the configured cities, zero-filling the gaps."""
    return city_sources.select("city").join(counts, "city", "left").select(
        "city", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in columns]
    )


def orphan_calendar_nights(calendar: DataFrame, clean: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Per city: calendar rows whose listing id has no cleaned listing row in any city.

    Nights are counted per listing before the anti join, so a listing that holds a large share
    of the calendar reaches it as one row per city.
    """
    ids = clean.select(F.col("id").alias("listing_id")).distinct()
    nights = calendar.groupBy("city", "listing_id").agg(F.count(F.lit(1)).alias("nights"))
    counts = nights.join(ids, "listing_id", "left_anti").groupBy("city").agg(
        F.sum("nights").alias("orphan_nights"),
        F.count("listing_id").alias("orphan_listings"),
    )
    return _per_city(city_sources, counts, ["orphan_nights", "orphan_listings"])


def calendar_key_duplicates(calendar: DataFrame) -> DataFrame:
    """Listing nights (listing_id, date) that occur in more than one fact row, with the number
    of rows and of distinct cities whose calendars carry them. Rows without a date are skipped.
    """
    typed = calendar.select("listing_id", parse_date("date").alias("date"), "city").where(
        F.col("date").isNotNull()
    )
    # Both steps of the distinct count group within the partitions of this one shuffle.
    return (
        deal(typed, calendar.count(), "listing_id", "date").groupBy("listing_id", "date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("city").alias("cities"))
        .where(F.col("row_count") > 1)
    )


def cross_city_key_conflicts(clean_ordered: DataFrame) -> DataFrame:
    """Listing ids present in the cleaned listings of two or more cities, with the city of
    lowest run order (whose rows a city-by-city keyed load keeps) and the rows carrying the id.
    """
    return (
        clean_ordered.groupBy("id")
        .agg(
            F.count_distinct("city").alias("city_count"),
            F.min_by("city", F.struct("run_order", "city")).alias("owner_city"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("city_count") >= 2)
    )


def neighbourhood_coverage(clean: DataFrame, neighbourhoods: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Per city: cleaned listings whose (layout-resolved) neighbourhood is null or absent from
    that city's neighbourhood list, compared exactly.
    """
    known = (
        neighbourhoods.where(F.col("neighbourhood").isNotNull())
        .select("city", "neighbourhood")
        .distinct()
    )
    listed = clean.select("city", resolve_neighbourhood(clean).alias("neighbourhood"))
    unmatched = listed.join(known, ["city", "neighbourhood"], "left_anti")
    counts = unmatched.groupBy("city").agg(
        F.count(F.lit(1)).alias("unmatched_rows"),
        F.count_distinct("neighbourhood").alias("unmatched_names"),
    )
    return _per_city(city_sources, counts, ["unmatched_rows", "unmatched_names"])


def approx_distinct_listings_by_city(calendar: DataFrame, city_sources: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per configured city with calendar rows: exact row count and a HyperLogLog++ estimate of
    its distinct listing ids (sketches merge across tasks; no id is shuffled)."""
    counts = calendar.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("listing_id", rsd).alias("listings"),
    )
    return counts.join(city_sources.select("city"), "city", "left_semi").select("city", "rows", "listings")


def calendar_quality_audit(calendar: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Per city: calendar rows with unusable dates, flags or prices, and nights before the
    city's snapshot date. The snapshot date comes from the one-row-per-city configuration."""
    typed = calendar.join(city_sources.select("city", "snapshot_date"), "city", "left").select(
        "city",
        parse_date("date").alias("d"),
        parse_flag("available").alias("a"),
        parse_price("price").alias("p"),
        "snapshot_date",
    )
    counts = typed.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("d").isNull()).alias("bad_date"),
        F.count_if(F.col("a").isNull()).alias("bad_available"),
        F.count_if(F.col("p").isNull()).alias("null_price"),
        F.count_if(F.col("p") <= 0).alias("non_positive_price"),
        F.count_if(F.col("d") < F.col("snapshot_date")).alias("past_nights"),
    )
    return _per_city(
        city_sources, counts,
        ["rows", "bad_date", "bad_available", "null_price", "non_positive_price", "past_nights"],
    )


def host_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Hosts whose cleaned rows disagree on name or superhost flag (null counts as a value)."""
    return (
        clean.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(F.col("host_name").alias("v"))).alias("names"),
            F.count_distinct(F.struct(parse_flag("host_is_superhost").alias("v"))).alias("superhost_values"),
        )
        .where((F.col("names") > 1) | (F.col("superhost_values") > 1))
    )


# Reference SQL (DuckDB) of the audits, over views named after the landed tables.
def _with(body: str) -> str:
    from lodgepole.operators.warehouse import STAR_SCHEMA_CTES_SQL

    return f"WITH {STAR_SCHEMA_CTES_SQL}\n{body}"


def _sql():
    from lodgepole.functions import sql_rules as R

    nb = (
        f"CASE WHEN {R.layout_lacks('neighbourhood_cleansed')} THEN neighbourhood "
        f"ELSE neighbourhood_cleansed END"
    )
    return {
        "orphan_calendar_nights": _with("""
SELECT s.city, count(c.listing_id) AS orphan_nights, count(DISTINCT c.listing_id) AS orphan_listings
FROM city_sources s LEFT JOIN (
  SELECT * FROM scanned_calendar WHERE listing_id NOT IN (SELECT id FROM clean_listings WHERE id IS NOT NULL)
) c ON c.city = s.city
GROUP BY s.city"""),
        "calendar_key_duplicates": _with(f"""
SELECT listing_id, {R.date('date')} AS d, count(*) AS row_count, count(DISTINCT city) AS cities
FROM scanned_calendar WHERE {R.date('date')} IS NOT NULL
GROUP BY listing_id, d HAVING count(*) > 1"""),
        "cross_city_key_conflicts": _with("""
SELECT l.id, count(DISTINCT l.city) AS city_count, arg_min(l.city, s.run_order) AS owner_city, count(*) AS rows
FROM clean_listings l JOIN city_sources s USING (city)
GROUP BY l.id HAVING count(DISTINCT l.city) >= 2"""),
        "neighbourhood_coverage": _with(f"""
SELECT s.city, count(u.city) AS unmatched_rows, count(DISTINCT u.nb) AS unmatched_names
FROM city_sources s LEFT JOIN (
  SELECT r.city, r.nb FROM (SELECT city, {nb} AS nb FROM clean_listings) r
  WHERE NOT EXISTS (SELECT 1 FROM scanned_neighbourhoods n
                    WHERE n.city = r.city AND n.neighbourhood = r.nb)
) u ON u.city = s.city
GROUP BY s.city"""),
        "calendar_quality_audit": _with(f"""
SELECT s.city, count(c.city) AS rows,
  count(c.city) FILTER (WHERE {R.date('c.date')} IS NULL) AS bad_date,
  count(c.city) FILTER (WHERE {R.flag('c.available')} IS NULL) AS bad_available,
  count(c.city) FILTER (WHERE {R.price('c.price')} IS NULL) AS null_price,
  count(c.city) FILTER (WHERE {R.price('c.price')} <= 0) AS non_positive_price,
  count(c.city) FILTER (WHERE {R.date('c.date')} < s.snapshot_date) AS past_nights
FROM city_sources s LEFT JOIN scanned_calendar c ON c.city = s.city
GROUP BY s.city"""),
        "host_attribute_conflicts": _with(f"""
SELECT host_id, count(*) AS rows, count(DISTINCT {{'v': host_name}}) AS names,
       count(DISTINCT {{'v': {R.flag('host_is_superhost')}}}) AS superhost_values
FROM clean_listings GROUP BY host_id
HAVING count(DISTINCT {{'v': host_name}}) > 1 OR count(DISTINCT {{'v': {R.flag('host_is_superhost')}}}) > 1"""),
    }


_AUDIT_SQL = _sql()
ORPHAN_CALENDAR_NIGHTS_SQL = _AUDIT_SQL["orphan_calendar_nights"]
CALENDAR_KEY_DUPLICATES_SQL = _AUDIT_SQL["calendar_key_duplicates"]
CROSS_CITY_KEY_CONFLICTS_SQL = _AUDIT_SQL["cross_city_key_conflicts"]
NEIGHBOURHOOD_COVERAGE_SQL = _AUDIT_SQL["neighbourhood_coverage"]
CALENDAR_QUALITY_AUDIT_SQL = _AUDIT_SQL["calendar_quality_audit"]
HOST_ATTRIBUTE_CONFLICTS_SQL = _AUDIT_SQL["host_attribute_conflicts"]
