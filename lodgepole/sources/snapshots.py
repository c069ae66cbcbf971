"""Landing of raw snapshot files that arrive as a table of paths and contents.

Each row is one CSV file, ``raw/<city>/<file name>``, gzip or not, with its bytes: the form in which
Spark's ``binaryFile`` source reads a folder. All files are parsed in one pass, each as a stream in
one task, as gzip files can't be split. Columns are matched by header name; what a file's header
lacks is recorded in the landed configuration (``missing_columns``), so that later steps go by the
real columns of each file. A file with only a header gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.schemas import (
    CITY_SOURCES_SCHEMA,
    MISSING_COLUMNS,
    RAW_CALENDAR_SCHEMA,
    RAW_LISTING_COLUMNS,
    RAW_LISTING_FIELDS,
    RAW_NEIGHBOURHOODS_SCHEMA,
)
from lodgepole.sources import tables
from lodgepole.sources.csv_files import typed_text


def find_files(spark: SparkSession, root: str, kind: str = "*") -> DataFrame:
    """The snapshot files under `root`, in ``raw/<city>/<kind>.csv`` or ``.csv.gz``: path, run_order and content.

    path is relative to `root` and names the city's directory as it is, spaces, accents and signs
    included. Cities are ordered by name. Steps that need only names don't read the contents.
    """
    # The folder exists but may hold no file of this kind; a pattern without matches is an error.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"{kind}.csv*").load(f"{root.rstrip('/')}/raw")
    # File paths are percent-encoded, where a plus sign stands for itself.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = found.select(F.regexp_extract(whole, r"(raw/[^/]+/[^/]+\.csv(?:\.gz)?)$", 1).alias("path"), "content").where("path <> ''")
    cities = sorted(r.city for r in files.select(_city().alias("city")).distinct().collect())  # one row per city
    return files.select("path", F.array_position(F.lit(cities).cast("array<string>"), _city()).alias("run_order"), "content")


def _csv_tasks(columns: Sequence[str]):
    """The functions that run on executors: one yields each file's header, one its records.

    They are built here, with their imports inside, so that Spark sends them whole and executors
    need not have this package.
    """
    columns = list(columns)

    def open_csv(batches):
        import csv
        import gzip
        import io
        import sys

        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                stream = io.BytesIO(content.as_py())
                if path.as_py().endswith(".gz"):
                    stream = gzip.GzipFile(fileobj=stream)
                records = csv.reader(io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline=""))
                yield path.as_py(), next(records, []), records

    def headers(batches):
        import pyarrow as pa

        for path, header, _ in open_csv(batches):
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([header], pa.list_(pa.string()))], ["path", "header"])

    def records(batches, rows_per_batch=1000):
        from itertools import islice

        import pyarrow as pa

        for path, header, lines in open_csv(batches):
            place = {name: i for i, name in enumerate(header)}
            numbered = enumerate(line for line in lines if line)
            while rows := list(islice(numbered, rows_per_batch)):
                arrays = [pa.array([path] * len(rows)), pa.array([n for n, _ in rows], pa.int64()), pa.array([len(header)] * len(rows), pa.int32())]
                for name in columns:
                    i = place.get(name, len(header))
                    arrays.append(pa.array([line[i] if i < len(line) else None for _, line in rows], pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, ["path", "line_no", "layout", *columns])

    return headers, records


def read_headers(files: DataFrame) -> DataFrame:
    """(path, header) of every file."""
    headers, _ = _csv_tasks(())
    return files.select("path", "content").mapInArrow(headers, "path string, header array<string>")


def read_records(files: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Every record of the files, typed: `fields` by header name, then city, source_file, line_no and layout."""
    names = [name for name, _ in fields]
    _, records = _csv_tasks(names)
    schema = ", ".join(["path string", "line_no bigint", "layout int", *(f"`{n}` string" for n in names)])
    # Dealt by path, so that files stored side by side are parsed by different tasks.
    text = files.select("path", "content").repartition("path").mapInArrow(records, schema)
    return text.select(
        *(typed_text(name, kind) for name, kind in fields), _city().alias("city"), F.col("path").alias("source_file"), "line_no", "layout")


def _city():
    return F.element_at(F.split("path", "/"), -2)


def _named(files: DataFrame, kind: str) -> DataFrame:
    return files.where(F.col("path").rlike(rf"/{kind}\.csv(\.gz)?$"))


def city_configuration(files: DataFrame) -> DataFrame:
    """One row per city (directory): run order, its files (null if absent), the width of its listings
    header and the raw listings columns which that header lacks."""
    def path_of(kind: str):
        return F.max(F.when(F.col("path").rlike(rf"/{kind}\.csv(\.gz)?$"), F.col("path"))).alias(f"{kind}_file")

    cities = files.groupBy(_city().alias("city")).agg(
        F.min("run_order").alias("run_order"), *(path_of(kind) for kind in ("listings", "calendar", "neighbourhoods", "reviews")))
    headers = read_headers(_named(files, "listings")).select(
        F.col("path").alias("listings_file"),
        F.size("header").alias("layout"),
        F.array_except(F.array(*map(F.lit, RAW_LISTING_COLUMNS)), F.col("header")).alias(MISSING_COLUMNS),
    )
    config = cities.join(headers, "listings_file", "left").withColumn("snapshot_date", F.lit(None))
    return config.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in CITY_SOURCES_SCHEMA.fields), MISSING_COLUMNS)


def land_files(files: DataFrame, out_dir: str, names: Sequence[str] | None = None) -> None:
    """Write the landed listings, calendar, neighbourhood and configuration tables of `files`
    (path, run_order, content) under `out_dir`, or only the tables `names`, replacing those tables."""
    def fields(schema):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in ("city", "source_file")]

    landed = {
        tables.LISTINGS_TABLE: read_records(_named(files, "listings"), RAW_LISTING_FIELDS),
        tables.CALENDAR_TABLE: read_records(_named(files, "calendar"), fields(RAW_CALENDAR_SCHEMA)).select(*RAW_CALENDAR_SCHEMA.fieldNames()),
        tables.NEIGHBOURHOODS_TABLE: read_records(_named(files, "neighbourhoods"), fields(RAW_NEIGHBOURHOODS_SCHEMA)).select(
            *RAW_NEIGHBOURHOODS_SCHEMA.fieldNames()),
        tables.CITY_SOURCES_TABLE: city_configuration(files),
    }
    for name in names or landed:
        # A gzip file comes from one task, however large it is; its rows are dealt out before they are written.
        landed[name].hint("rebalance").write.mode("overwrite").parquet(tables.table_path(out_dir, name))
