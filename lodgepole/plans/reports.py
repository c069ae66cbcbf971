"""Analytical reports over the star schema.

Every report joins listing rows to their calendar nights, where one listing id can have several
listing rows and many nights, and both multiply. Rather than join each night to its listing, the
fact table is first reduced to one row per listing id (nights, booked nights, priced nights and
the price sum). That aggregation is combined on the map side, so the shuffle that follows
carries one row per listing id per task even for a listing that holds a large share of all
nights. Joining the reduced fact to the listings and weighting by the night counts gives the
same sums and counts as the night-level join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.parsing import round2_half_up
from lodgepole.operators.joins import frequent_keys, join_spread


def nightly_totals(fact: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Per listing id (and extra keys): nights, booked nights, priced nights, price sum.

    `fact` may also be such totals already, in parts, as a warehouse stores them per loaded city.
    """
    if "price_sum" in fact.columns:
        return fact.groupBy("id", *extra_keys).agg(*(F.sum(c).alias(c) for c in ("nights", "booked", "priced", "price_sum")))
    return fact.groupBy(F.col("listing_id").alias("id"), *extra_keys).agg(
        F.count(F.lit(1)).alias("nights"),
        F.count_if(F.col("available") == F.lit(False)).alias("booked"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
    )


def _avg_price(price_sum: str = "price_sum", priced: str = "priced") -> Column:
    """Mean nightly price from summed parts, rounded half away from zero; null without prices."""
    return round2_half_up(F.sum(price_sum) / F.sum(priced))


def _occupancy_pct(booked: str = "booked", nights: str = "nights") -> Column:
    return round2_half_up(F.lit(100.0) * F.sum(booked) / F.sum(nights))


def listing_nights(dim_listing: DataFrame, fact: DataFrame, *extra_keys) -> DataFrame:
    """Listing rows joined to their per-listing night totals (inner: listings with nights)."""
    return dim_listing.join(nightly_totals(fact, *extra_keys), "id", "inner")


def _hosted_nights(dim_listing: DataFrame, dim_host: DataFrame, fact: DataFrame) -> DataFrame:
    """Listing rows with their nights and their host's superhost status. Rows of a host with very many are spread."""
    hot = frequent_keys(dim_listing, "host_id")
    return join_spread(listing_nights(dim_listing, fact), dim_host.select("host_id", "is_superhost"), "host_id", hot, by="id")


def avg_price_by_neighbourhood(dim_listing: DataFrame, fact: DataFrame, limit: int = 10) -> DataFrame:
    """Top neighbourhoods by mean nightly price, with night counts and night-weighted bedrooms.

    Equal names in different cities merge; null is a group. Ties break on the name, nulls last.
    """
    j = listing_nights(dim_listing, fact)
    out = j.groupBy("neighbourhood").agg(
        F.sum("nights").alias("listing_count"),
        round2_half_up(
            F.sum(F.col("bedrooms") * F.col("nights"))
            / F.sum(F.when(F.col("bedrooms").isNotNull(), F.col("nights")))
        ).alias("avg_bedrooms"),
        _avg_price().alias("avg_price"),
    )
    ordered = out.orderBy(F.col("avg_price").desc_nulls_last(), F.col("neighbourhood").asc_nulls_last())
    return ordered.limit(limit) if limit is not None else ordered


def superhost_price_comparison(dim_listing: DataFrame, dim_host: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean nightly price and distinct listings per superhost status (true, false, null).

    Listings join their own host (listing.host_id = host.host_id).
    """
    j = _hosted_nights(dim_listing, dim_host, fact)
    return j.groupBy("is_superhost").agg(
        F.count_distinct("id").alias("listing_count"),
        _avg_price().alias("avg_price"),
    )


def superhost_price_comparison_literal(dim_listing: DataFrame, dim_host: DataFrame, fact: DataFrame) -> DataFrame:
    """The comparison with host ids matched against listing ids (listing.id = host.host_id).

    Only listings whose id happens to equal some host's id take part.
    """
    hosts = dim_host.select(F.col("host_id").alias("id"), "is_superhost")
    j = listing_nights(dim_listing, fact).join(hosts, "id", "inner")
    return j.groupBy("is_superhost").agg(
        F.count_distinct("id").alias("listing_count"),
        _avg_price().alias("avg_price"),
    )


def approx_superhost_listing_count(
    dim_listing: DataFrame, dim_host: DataFrame, fact: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """The superhost comparison with approximate distinct listing counts.

    HyperLogLog sketches are merged across tasks instead of shuffling every distinct id. The
    sketch keeps small sets as they are, so counts below a hundred are exact.
    """
    j = _hosted_nights(dim_listing, dim_host, fact)
    return j.groupBy("is_superhost").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log2_registers)).alias("listing_count"),
        _avg_price().alias("avg_price"),
    )


def occupancy_rate_by_room_type(dim_listing: DataFrame, fact: DataFrame) -> DataFrame:
    """Share of booked nights per room type, highest first; null room type is a group."""
    j = listing_nights(dim_listing, fact)
    return (
        j.groupBy("room_type")
        .agg(F.sum("nights").alias("total_nights"), _occupancy_pct().alias("occupancy_rate_pct"))
        .orderBy(F.col("occupancy_rate_pct").desc_nulls_last(), F.col("room_type").asc_nulls_last())
    )


def avg_price_by_city_neighbourhood(dim_listing: DataFrame, fact: DataFrame) -> DataFrame:
    """Nights and mean nightly price per (city, neighbourhood); names stay apart across cities."""
    j = listing_nights(dim_listing, fact)
    return j.groupBy("city", "neighbourhood").agg(
        F.sum("nights").alias("nights"), _avg_price().alias("avg_price")
    )


def occupancy_rate_by_city(dim_listing: DataFrame, fact: DataFrame) -> DataFrame:
    """Nights, booked share and mean nightly price per city."""
    j = listing_nights(dim_listing, fact)
    return j.groupBy("city").agg(
        F.sum("nights").alias("total_nights"),
        _occupancy_pct().alias("occupancy_rate_pct"),
        _avg_price().alias("avg_price"),
    )


def monthly_occupancy_by_city(dim_listing: DataFrame, fact: DataFrame) -> DataFrame:
    """Nights, booked share and mean nightly price per city and calendar month (yyyy-MM).

    Nights without a usable date are left out. Nights are grouped by numeric year and month and
    the month text is formatted once per output row, not once per night.
    """
    dated = fact.where(F.col("date").isNotNull())
    j = listing_nights(dim_listing, dated, F.year("date").alias("_y"), F.month("date").alias("_m"))
    return j.groupBy("city", "_y", "_m").agg(
        F.sum("nights").alias("total_nights"),
        _occupancy_pct().alias("occupancy_rate_pct"),
        _avg_price().alias("avg_price"),
    ).select(
        "city",
        F.format_string("%04d-%02d", F.col("_y"), F.col("_m")).alias("month"),
        "total_nights",
        "occupancy_rate_pct",
        "avg_price",
    )


def avg_price_by_city_room_type(dim_listing: DataFrame, fact: DataFrame) -> DataFrame:
    """Nights, distinct listings and mean nightly price per city and room type."""
    j = listing_nights(dim_listing, fact)
    return j.groupBy("city", "room_type").agg(
        F.sum("nights").alias("nights"),
        F.count_distinct("id").alias("listings"),
        _avg_price().alias("avg_price"),
    )


def occupancy_rate_by_neighbourhood(dim_listing: DataFrame, fact: DataFrame) -> DataFrame:
    """Booked share per city and neighbourhood, highest first, ties by city then name."""
    j = listing_nights(dim_listing, fact)
    return (
        j.groupBy("city", "neighbourhood")
        .agg(F.sum("nights").alias("total_nights"), _occupancy_pct().alias("occupancy_rate_pct"))
        .orderBy(
            F.col("occupancy_rate_pct").desc_nulls_last(),
            F.col("city").asc_nulls_last(),
            F.col("neighbourhood").asc_nulls_last(),
        )
    )


def superhost_occupancy_rate(dim_listing: DataFrame, dim_host: DataFrame, fact: DataFrame) -> DataFrame:
    """Nights, booked share and mean nightly price per superhost status."""
    j = _hosted_nights(dim_listing, dim_host, fact)
    return j.groupBy("is_superhost").agg(
        F.sum("nights").alias("total_nights"),
        _occupancy_pct().alias("occupancy_rate_pct"),
        _avg_price().alias("avg_price"),
    )


def host_portfolio(dim_listing: DataFrame, dim_host: DataFrame, fact: DataFrame) -> DataFrame:
    """Per host: distinct listings, distinct cities, nights of its listing rows, mean price.

    Each listing row matches its nights separately, so repeated listing ids multiply nights.
    """
    per_row = dim_listing.select("id", "host_id", "city").join(
        nightly_totals(fact), "id", "left"
    )
    agg = per_row.groupBy("host_id").agg(
        F.count_distinct("id").alias("listings"),
        F.count_distinct("city").alias("cities"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("nights"),
        _avg_price().alias("avg_price"),
    )
    return dim_host.select("host_id").join(agg, "host_id", "inner")


def price_per_bedroom_by_neighbourhood(enriched: DataFrame) -> DataFrame:
    """Unrounded mean price per bedroom and mean price per city and layout-resolved neighbourhood."""
    from lodgepole.operators.normalisation import resolve_neighbourhood

    return (
        enriched.select("city", resolve_neighbourhood(enriched).alias("neighbourhood"), "price", "price_per_bedroom")
        .groupBy("city", "neighbourhood")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("price_per_bedroom").alias("avg_price_per_bedroom"),
            F.avg("price").alias("avg_price"),
        )
    )


# Reference SQL (DuckDB) of the reports, over views named after the landed tables.
def _with(body: str) -> str:
    from lodgepole.operators.warehouse import STAR_SCHEMA_CTES_SQL

    return f"WITH {STAR_SCHEMA_CTES_SQL}\n{body}"


AVG_PRICE_BY_NEIGHBOURHOOD_SQL = _with("""
SELECT l.neighbourhood, count(*) AS listing_count, round(avg(l.bedrooms), 2) AS avg_bedrooms,
       round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
GROUP BY l.neighbourhood
ORDER BY avg_price DESC NULLS LAST, l.neighbourhood ASC NULLS LAST
LIMIT 10""")

SUPERHOST_PRICE_COMPARISON_SQL = _with("""
SELECT h.is_superhost, count(DISTINCT l.id) AS listing_count, round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN dim_host h ON h.host_id = l.host_id
JOIN fact_availability f ON f.listing_id = l.id
GROUP BY h.is_superhost""")

SUPERHOST_PRICE_COMPARISON_LITERAL_SQL = _with("""
SELECT h.is_superhost, count(DISTINCT l.id) AS listing_count, round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN dim_host h ON h.host_id = l.id
JOIN fact_availability f ON f.listing_id = l.id
GROUP BY h.is_superhost""")

OCCUPANCY_RATE_BY_ROOM_TYPE_SQL = _with("""
SELECT l.room_type, count(*) AS total_nights,
       round(100.0::DOUBLE * count(*) FILTER (WHERE f.available = FALSE) / count(*), 2) AS occupancy_rate_pct
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
GROUP BY l.room_type
ORDER BY occupancy_rate_pct DESC NULLS LAST, l.room_type ASC NULLS LAST""")

AVG_PRICE_BY_CITY_NEIGHBOURHOOD_SQL = _with("""
SELECT l.city, l.neighbourhood, count(*) AS nights, round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
GROUP BY l.city, l.neighbourhood""")

OCCUPANCY_RATE_BY_CITY_SQL = _with("""
SELECT l.city, count(*) AS total_nights,
       round(100.0::DOUBLE * count(*) FILTER (WHERE f.available = FALSE) / count(*), 2) AS occupancy_rate_pct,
       round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
GROUP BY l.city""")

MONTHLY_OCCUPANCY_BY_CITY_SQL = _with("""
SELECT l.city, strftime(f.date, '%Y-%m') AS month, count(*) AS total_nights,
       round(100.0::DOUBLE * count(*) FILTER (WHERE f.available = FALSE) / count(*), 2) AS occupancy_rate_pct,
       round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
WHERE f.date IS NOT NULL
GROUP BY l.city, month""")

AVG_PRICE_BY_CITY_ROOM_TYPE_SQL = _with("""
SELECT l.city, l.room_type, count(*) AS nights, count(DISTINCT l.id) AS listings,
       round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
GROUP BY l.city, l.room_type""")

OCCUPANCY_RATE_BY_NEIGHBOURHOOD_SQL = _with("""
SELECT l.city, l.neighbourhood, count(*) AS total_nights,
       round(100.0::DOUBLE * count(*) FILTER (WHERE f.available = FALSE) / count(*), 2) AS occupancy_rate_pct
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
GROUP BY l.city, l.neighbourhood
ORDER BY occupancy_rate_pct DESC NULLS LAST, l.city ASC NULLS LAST, l.neighbourhood ASC NULLS LAST""")

SUPERHOST_OCCUPANCY_RATE_SQL = _with("""
SELECT h.is_superhost, count(*) AS total_nights,
       round(100.0::DOUBLE * count(*) FILTER (WHERE f.available = FALSE) / count(*), 2) AS occupancy_rate_pct,
       round(avg(f.price), 2) AS avg_price
FROM dim_listing l JOIN dim_host h ON h.host_id = l.host_id
JOIN fact_availability f ON f.listing_id = l.id
GROUP BY h.is_superhost""")

HOST_PORTFOLIO_SQL = _with("""
SELECT h.host_id, count(DISTINCT l.id) AS listings, count(DISTINCT l.city) AS cities,
       count(f.listing_id) AS nights, round(avg(f.price), 2) AS avg_price
FROM dim_host h JOIN dim_listing l ON l.host_id = h.host_id
LEFT JOIN fact_availability f ON f.listing_id = l.id
GROUP BY h.host_id""")


def booked_revenue_by_city_month(dim_listing: DataFrame, fact: DataFrame) -> DataFrame:
    """Booked nights and their revenue per city and calendar month (yyyy-MM).

    A night is booked when its availability flag is false; revenue sums the known prices of
    booked nights (rounded half away from zero to cents) and avg_booked_price is their mean.
    Nights without a usable date are left out. The month is formatted after aggregation.
    """
    booked = fact.where((F.col("available") == F.lit(False)) & F.col("date").isNotNull())
    per_listing = booked.groupBy(
        F.col("listing_id").alias("id"), F.year("date").alias("_y"), F.month("date").alias("_m")
    ).agg(
        F.count(F.lit(1)).alias("nights"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
    )
    j = dim_listing.select("id", "city").join(per_listing, "id", "inner")
    return j.groupBy("city", "_y", "_m").agg(
        F.sum("nights").alias("booked_nights"),
        round2_half_up(F.sum("price_sum")).alias("revenue"),
        _avg_price().alias("avg_booked_price"),
    ).select(
        "city",
        F.format_string("%04d-%02d", F.col("_y"), F.col("_m")).alias("month"),
        "booked_nights",
        "revenue",
        "avg_booked_price",
    )


def host_concentration_by_city(dim_listing: DataFrame) -> DataFrame:
    """Per city: listing rows, distinct hosts, hosts with two or more listing rows there, and the
    percent of listing rows held by such multi-listing hosts (rounded half away from zero).

    Counted per (city, host) first, combined on the map side, so a host owning a large share of
    all listings reaches the shuffle as one row per task.
    """
    per_host = dim_listing.groupBy("city", "host_id").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("city").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("hosts"),
        F.count_if(F.col("n") >= 2).alias("multi_listing_hosts"),
        round2_half_up(F.lit(100.0) * F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)) / F.sum("n")).alias(
            "multi_listing_share_pct"
        ),
    )


BOOKED_REVENUE_BY_CITY_MONTH_SQL = _with("""
SELECT l.city, strftime(f.date, '%Y-%m') AS month, count(*) AS booked_nights,
       round(sum(f.price), 2) AS revenue, round(avg(f.price), 2) AS avg_booked_price
FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
WHERE f.available = FALSE AND f.date IS NOT NULL
GROUP BY l.city, month""")

HOST_CONCENTRATION_BY_CITY_SQL = _with("""
SELECT city, sum(n) AS listings, count(*) AS hosts, count(*) FILTER (WHERE n >= 2) AS multi_listing_hosts,
       round(100.0::DOUBLE * sum(CASE WHEN n >= 2 THEN n ELSE 0 END) / sum(n), 2) AS multi_listing_share_pct
FROM (SELECT city, host_id, count(*) AS n FROM dim_listing GROUP BY city, host_id)
GROUP BY city""")


def review_recency_by_city(enriched: DataFrame) -> DataFrame:
    """Per city: cleaned listing rows never reviewed, reviewed within 90 days, within a year
    (but not 90 days), and stale (over a year), by days since the last review.

    Reviews dated after the as-of date (negative days) count as recent. One aggregation.
    """
    days = F.col("days_since_last_review")
    return enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(days.isNull()).alias("never_reviewed"),
        F.count_if(days <= 90).alias("reviewed_90d"),
        F.count_if((days > 90) & (days <= 365)).alias("reviewed_365d"),
        F.count_if(days > 365).alias("stale"),
    )


# Fixed as-of date 2026-06-20, the date the named queries use.
REVIEW_RECENCY_BY_CITY_SQL = _with("""
SELECT city, count(*) AS listings, count(*) FILTER (WHERE d IS NULL) AS never_reviewed,
       count(*) FILTER (WHERE d <= 90) AS reviewed_90d, count(*) FILTER (WHERE d > 90 AND d <= 365) AS reviewed_365d,
       count(*) FILTER (WHERE d > 365) AS stale
FROM (SELECT city, date_diff('day', last_review, DATE '2026-06-20') AS d FROM clean_listings)
GROUP BY city""")
