"""Per-city staging outputs between stages (cleaned and enriched listings).

Each city's rows live in their own partition folder ``city=<name>`` of a Parquet dataset. A run
replaces exactly the partitions of the cities it processed, in one Spark job, and a processed
city without rows gets an empty, readable folder so that none of its earlier rows survive.
Reading always uses the declared schema, so types round-trip and an empty output is readable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Hive-style partition folder names percent-encode.
_ESCAPED = set('"#%\'*/:=?\\{[]^\x7f') | {chr(i) for i in range(1, 32)}


def partition_folder(column: str, value: str) -> str:
    """The folder name Spark gives the partition ``column=value``."""
    escaped = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)
    return f"{column}={escaped}"


# CSV staging keeps text exactly: no trimming, quotes doubled, line breaks inside quoted
# fields, nulls as empty fields. Empty text reads back as null, which scanned data never
# distinguishes anyway (the empty string is a null token); Parquet staging is exact for all.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def _writer(df: DataFrame, fmt: str):
    w = df.write
    return w.options(**CSV_WRITE_OPTIONS).format("csv") if fmt == "csv" else w.format(fmt)


def write_city_partitions(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    cities: Iterable[str],
    city_col: str = "city",
    fmt: str = "parquet",
) -> None:
    """Replace the partitions of `cities` under `path` by their rows of `df` (declared columns).

    One job writes every non-empty city, in few files of even size whatever the number of tasks; each listed city without rows then gets an empty file
    in its own folder, replacing whatever it held. `fmt` is ``parquet`` (default) or ``csv``.
    """
    data_cols = [f.name for f in schema.fields if f.name != city_col]
    conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    # The set of cities written is observed during the write itself (bounded by the number of
    # cities), so the data is not read twice.
    obs = Observation("staged_cities")
    (
        _writer(conformed.observe(obs, F.collect_set(city_col).alias("cities")).hint("rebalance", city_col), fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(city_col)
        .save(path)
    )
    written = set(obs.get.get("cities") or [])
    empty = df.sparkSession.createDataFrame([], T.StructType([schema[c] for c in data_cols]))
    for city in sorted(set(cities) - written):
        _writer(empty.coalesce(1), fmt).mode("overwrite").save(f"{path.rstrip('/')}/{partition_folder(city_col, city)}")


def read_city_partitions(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a staged dataset back with its declared schema and column order."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).format("csv")
    else:
        reader = reader.format(fmt)
    return reader.load(path).select(*schema.fieldNames())
