"""Cleaning of raw listings.

The steps run in a fixed order: parse the price, drop rows without a positive price, parse the
dates, normalise the room type, fill missing review rates, and flag validity. All of them are
narrow projections and one filter, so Spark fuses the whole chain into one stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.parsing import (
    normalize_room_type as room_type_label,
    parse_date,
    parse_price,
)
from lodgepole.schemas import CLEAN_LISTING_COLUMNS


def clean_price(df: DataFrame, column: str = "price") -> DataFrame:
    """Replace the price text by its parsed value; every row is kept."""
    return df.withColumn(column, parse_price(column))


def drop_invalid_price_rows(df: DataFrame, column: str = "price") -> DataFrame:
    """Keep rows whose parsed price is present and greater than zero."""
    return df.where(F.col(column) > 0)


def parse_listing_dates(df: DataFrame, columns=("last_review", "host_since"), fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Turn date text into dates; text that is not a real ``fmt`` date becomes null."""
    return df.withColumns({c: parse_date(c, fmt) for c in columns})


def normalize_room_type(df: DataFrame, column: str = "room_type") -> DataFrame:
    """Map free-text room types onto the four canonical labels; unknown types become null."""
    return df.withColumn(column, room_type_label(column))


def fill_reviews_per_month(df: DataFrame, column: str = "reviews_per_month") -> DataFrame:
    """Missing monthly review rates become 0.0."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(0.0)))


def add_validity_flag(df: DataFrame) -> DataFrame:
    """is_valid: price present and positive and room type recognised. Never null."""
    valid = F.col("price").isNotNull() & (F.col("price") > 0) & F.col("room_type").isNotNull()
    return df.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def clean_listings(raw: DataFrame) -> DataFrame:
    """All cleaning steps over scanned raw listings, other columns passed through unchanged."""
    out = (
        raw.transform(clean_price)
        .transform(drop_invalid_price_rows)
        .transform(parse_listing_dates)
        .transform(normalize_room_type)
        .transform(fill_reviews_per_month)
        .transform(add_validity_flag)
    )
    return out.select(*CLEAN_LISTING_COLUMNS)


def price_reject_reason(price_text: str = "price") -> F.Column:
    """Why a row fails the price filter: missing, unparseable or not_positive (null when it passes)."""
    text = F.col(price_text)
    parsed = parse_price(text)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .when(parsed <= 0, F.lit("not_positive"))
    )


def price_rejects(raw: DataFrame) -> DataFrame:
    """Rows the price filter drops, with the raw price text and the reason."""
    return (
        raw.select(
            "source_file", "line_no", "id", "city",
            F.col("price").alias("price_text"),
            price_reject_reason("price").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def cleaning_audit(raw: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Per configured city: rows read, rows dropped for price, and among the kept rows the
    unknown room types and filled review rates. Cities without rows get zeros.

    One aggregation over the listings, partially aggregated before its shuffle, so the shuffle
    carries one row per city per task whatever the input size.
    """
    price = parse_price("price")
    kept = price > 0
    counts = raw.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.coalesce(kept, F.lit(False))).alias("dropped_price"),
        F.count_if(F.coalesce(kept, F.lit(False)) & room_type_label("room_type").isNull()).alias(
            "unknown_room_type"
        ),
        F.count_if(F.coalesce(kept, F.lit(False)) & F.col("reviews_per_month").isNull()).alias(
            "filled_reviews"
        ),
    )
    zero = F.lit(0).cast("bigint")
    return (
        city_sources.select("city")
        .join(counts, "city", "left")
        .select(
            "city",
            F.coalesce("rows_in", zero).alias("rows_in"),
            F.coalesce("dropped_price", zero).alias("dropped_price"),
            (F.coalesce("rows_in", zero) - F.coalesce("dropped_price", zero)).alias("rows_out"),
            F.coalesce("unknown_room_type", zero).alias("unknown_room_type"),
            F.coalesce("filled_reviews", zero).alias("filled_reviews"),
        )
    )


# Reference SQL (DuckDB) of the cleaning rules, over views named after the landed tables.
def _scanned_listings_sql() -> str:
    from lodgepole.functions import sql_rules as R
    from lodgepole.schemas import LANDING_FIELDS, RAW_LISTING_FIELDS

    cols = ", ".join(
        f"{R.null_if_token(n)} AS {n}" if t == "string" else n for n, t in RAW_LISTING_FIELDS + LANDING_FIELDS
    )
    return f"SELECT {cols} FROM rental_listings"


def _clean_listings_sql() -> str:
    from lodgepole.functions import sql_rules as R
    from lodgepole.schemas import CLEAN_LISTING_COLUMNS

    exprs = {
        "price": f"{R.price('price')}",
        "host_since": R.date("host_since"),
        "last_review": R.date("last_review"),
        "room_type": R.room_type("room_type"),
        "reviews_per_month": "coalesce(reviews_per_month, 0.0)",
        "is_valid": f"({R.room_type('room_type')} IS NOT NULL)",
    }
    cols = ", ".join(f"{exprs.get(c, c)} AS {c}" for c in CLEAN_LISTING_COLUMNS)
    return f"SELECT {cols} FROM scanned_listings WHERE {R.price('price')} > 0"


SCANNED_LISTINGS_SQL = _scanned_listings_sql()
CLEAN_LISTINGS_SQL = _clean_listings_sql()
# Common table expressions giving scanned and cleaned listings.
CLEAN_LISTINGS_CTES_SQL = (
    f"scanned_listings AS ({SCANNED_LISTINGS_SQL}), clean_listings AS ({CLEAN_LISTINGS_SQL})"
)
