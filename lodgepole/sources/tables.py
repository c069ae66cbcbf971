"""Readers of the landed rental tables.

Each city's files are landed as one table per kind of file (listings, calendar, neighbourhood
lists) plus the run configuration, ``city_sources``. The readers here select columns by name,
turn null tokens into nulls and attach city configuration. They are lazy: Spark prunes the
columns a later step does not use and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.functions.parsing import null_if_token
from lodgepole.schemas import (
    CITY_SOURCES_SCHEMA,
    LANDING_COLUMNS,
    MISSING_COLUMNS,
    RAW_LISTING_COLUMNS,
)

LISTINGS_TABLE = "rental_listings"
CALENDAR_TABLE = "rental_calendar"
NEIGHBOURHOODS_TABLE = "rental_neighbourhoods"
CITY_SOURCES_TABLE = "city_sources"


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly a landed table's file or folder.

    Streaming file sources watch a folder or a glob; a glob (the ``[.]`` matches the dot) lets
    a stream read one landed table whether it is a single file or a folder of part files.
    """
    return f"{base_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def nullify_tokens(df: DataFrame, columns=None) -> DataFrame:
    """Turn null tokens into nulls in every text column (or in `columns`); other columns unchanged."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = string_cols if columns is None else string_cols & set(columns)
    return df.select(
        *[null_if_token(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def read_city_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run configuration: one row per city with its run order, snapshot date and layout, and
    the columns its listings lack where the landing job recorded them."""
    df = read_table(spark, base_dir, CITY_SOURCES_TABLE)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CITY_SOURCES_SCHEMA.fields], *[c for c in df.columns if c == MISSING_COLUMNS])


def scan_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city's raw listings, columns by name, null tokens turned into nulls."""
    df = read_table(spark, base_dir, LISTINGS_TABLE)
    return nullify_tokens(df.select(*RAW_LISTING_COLUMNS, *LANDING_COLUMNS))


def scan_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city's raw calendar nights: listing_id, date, available, price and city."""
    df = read_table(spark, base_dir, CALENDAR_TABLE)
    return nullify_tokens(df.select("listing_id", "date", "available", "price", "city"))


def scan_neighbourhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city's neighbourhood list tagged with its city; the all-empty line is kept."""
    df = read_table(spark, base_dir, NEIGHBOURHOODS_TABLE)
    return nullify_tokens(df.select("neighbourhood_group", "neighbourhood", "city"))


def attach_city_config(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Attach each listings row to its city's configuration through the file it came from.

    Rows of files that no city lists are dropped. The configuration has one row per city, so
    Spark broadcasts it when its measured size is under the broadcast threshold.
    """
    config = city_sources.select(
        F.col("listings_file").alias("source_file"),
        F.col("city").alias("_cfg_city"),
        "run_order",
        "snapshot_date",
        F.col("layout").alias("_cfg_layout"),
    )
    return listings.join(config, "source_file", "inner")
