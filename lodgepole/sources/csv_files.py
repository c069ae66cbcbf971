"""Readers of the raw per-city CSV files, and the landing job that turns them into the tables
every other step reads.

Each city publishes its own files. Listings files differ in width (their "layout"), quote text
with embedded commas, quotes and line breaks, and mark missing values with null tokens. Spark's
CSV reader binds a multi-file scan by position, which would put values of differently shaped
files into the wrong columns, so every file is scanned on its own with its header as an
all-text schema (``enforceSchema=False`` makes Spark check the header names), and the scans are
unioned by column name. Values are then typed explicitly; text that is not a value of the
column's type becomes null rather than failing the job.

Gzip files cannot be split, so a file is read by one task; its rows keep file order in
``line_no`` (increasing within the file, not dense). Landing the rows once as Parquet makes
every later step splittable and columnar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.functions.parsing import null_if_token
from lodgepole.schemas import MISSING_COLUMNS, RAW_CALENDAR_SCHEMA, RAW_LISTING_COLUMNS, RAW_LISTING_FIELDS, RAW_NEIGHBOURHOODS_SCHEMA

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "enforceSchema": "false", "encoding": "UTF-8"}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file's header line (reads only the start of the file)."""
    return spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path).columns


def line_separator(spark: SparkSession, path: str) -> str:
    """The file's line separator, from its first line: CRLF or LF.

    Given no separator, the multi-line reader turns CRLF inside quoted text into LF; naming the
    file's own separator keeps such text exactly as written.
    """
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    return "\r\n" if first and first[0][0].endswith("\r") else "\n"


def _scan(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    header = read_header(spark, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("lineSep", line_separator(spark, path))
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def _typed(column: str, typ: str, present: set[str]):
    return typed_text(column, typ) if column in present else F.lit(None).cast(typ).alias(column)


def typed_text(column: str, typ: str) -> Column:
    """A text column of a raw file as a value of its type; null tokens and other text become null."""
    text = null_if_token(F.col(column))
    if typ == "string":
        return text.alias(column)
    if typ == "double":
        value = text.try_cast("double")
        return F.when(~F.isnan(value), value).alias(column)
    # Whole numbers may be written 2.0; dropping the zeros as text keeps 19-digit ids exact.
    return F.regexp_replace(text, r"^\s*([+-]?\d+)\.0*\s*$", "$1").try_cast(typ).alias(column)


def read_listings_csv(spark: SparkSession, files: Sequence[tuple[str, str]], root: str = "") -> DataFrame:
    """Raw listings of (city, path) files, in the landed schema: raw columns typed, columns a
    file lacks null, plus city, source_file, line_no and layout (the header width).

    source_file is the path as given; `root` is put before it to open the file."""
    frames = []
    for city, path in files:
        raw = _scan(spark, root + path, multi_line=True)
        present = set(raw.columns)
        frames.append(
            raw.withColumn("line_no", F.monotonically_increasing_id()).select(
                *[_typed(c, t, present) for c, t in RAW_LISTING_FIELDS],
                F.lit(city).alias("city"),
                F.lit(path).alias("source_file"),
                F.col("line_no"),
                F.lit(len(raw.columns)).cast("int").alias("layout"),
            )
        )
    return _union(spark, frames, RAW_LISTING_FIELDS + (("city", "string"), ("source_file", "string"), ("line_no", "bigint"), ("layout", "int")))


def read_calendar_csv(spark: SparkSession, files: Sequence[tuple[str, str]], root: str = "") -> DataFrame:
    """Raw calendar nights of (city, path) files, columns picked by name."""
    fields = [(f.name, f.dataType.simpleString()) for f in RAW_CALENDAR_SCHEMA.fields if f.name not in ("city", "source_file")]
    frames = []
    for city, path in files:
        raw = _scan(spark, root + path, multi_line=False)
        present = set(raw.columns)
        frames.append(
            raw.select(*[_typed(c, t, present) for c, t in fields], F.lit(city).alias("city"), F.lit(path).alias("source_file"))
        )
    return _union(spark, frames, fields + [("city", "string"), ("source_file", "string")])


def read_neighbourhoods_csv(spark: SparkSession, files: Sequence[tuple[str, str]], root: str = "") -> DataFrame:
    """Neighbourhood lists of (city, path) files, tagged with the city; the all-empty line stays."""
    frames = []
    for city, path in files:
        raw = _scan(spark, root + path, multi_line=False)
        present = set(raw.columns)
        frames.append(
            raw.select(
                _typed("neighbourhood_group", "string", present),
                _typed("neighbourhood", "string", present),
                F.lit(city).alias("city"),
            )
        )
    return _union(spark, frames, [(f.name, "string") for f in RAW_NEIGHBOURHOODS_SCHEMA.fields])


def _union(spark: SparkSession, frames: list[DataFrame], fields) -> DataFrame:
    if not frames:
        schema = T.StructType([T.StructField(n, _TYPES[t]) for n, t in fields])
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(), "int": T.IntegerType()}


def land_city_files(spark: SparkSession, city_sources: DataFrame, root: str, out_dir: str) -> dict[str, int]:
    """Read every configured city's listings, calendar and neighbourhood files (paths relative to
    `root`) and write them as the landed Parquet tables under `out_dir`; returns row counts. The
    landed configuration also names the columns that each listings file lacks.

    The configuration has one row per city, so reading it on the driver is bounded.
    """
    from lodgepole.sources import tables

    config = city_sources.select("city", "listings_file", "calendar_file", "neighbourhoods_file").collect()
    base = root.rstrip("/") + "/"
    missing = []
    for r in config:
        header = set(read_header(spark, base + r["listings_file"]))
        missing.append((r["city"], [c for c in RAW_LISTING_COLUMNS if c not in header]))
    headers = spark.createDataFrame(missing, f"city string, {MISSING_COLUMNS} array<string>")
    inputs = {
        tables.LISTINGS_TABLE: read_listings_csv(spark, [(r["city"], r["listings_file"]) for r in config], base),
        tables.CALENDAR_TABLE: read_calendar_csv(spark, [(r["city"], r["calendar_file"]) for r in config], base),
        tables.NEIGHBOURHOODS_TABLE: read_neighbourhoods_csv(
            spark, [(r["city"], r["neighbourhoods_file"]) for r in config], base
        ),
        tables.CITY_SOURCES_TABLE: city_sources.join(headers, "city"),
    }
    counts = {}
    for name, df in inputs.items():
        df.write.mode("overwrite").parquet(tables.table_path(out_dir, name))
        counts[name] = spark.read.parquet(tables.table_path(out_dir, name)).count()
    return counts


__all__ = [
    "land_city_files",
    "read_calendar_csv",
    "read_header",
    "read_listings_csv",
    "read_neighbourhoods_csv",
]
