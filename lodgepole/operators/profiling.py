"""Data-quality profiles of any table, for many datasets at once.

A profile describes each column of a dataset: its kind (numeric, string or other), the percent
of nulls, min/max/mean of numeric columns, and the first distinct values of string columns in
file order; plus the dataset's row, column and duplicate-row counts.

Many datasets (for example one per city) are profiled in the same pass. The input carries a
dataset label column; a separate frame lists the columns each dataset has, so datasets with
different layouts, and datasets without rows, are reported correctly. The number of Spark jobs
does not grow with the number of columns or datasets:

* counts and statistics: one wide aggregation grouped by dataset, partially aggregated on the
  map side, then unpivoted to one row per (dataset, column);
* duplicates: one aggregation grouped by a digest of the whole row;
* samples: the text columns are unpivoted to (dataset, column, value); the position up to which
  the first k values lie is found from hashes, and only texts up to there are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lodgepole.functions.parsing import is_plain_number, parse_number, round2_half_even

SAMPLE_SIZE = 5

PROFILE_COLUMNS = (
    "dataset", "row_count", "column_count", "duplicate_count", "column_name", "kind",
    "null_rate_pct", "mean_value", "samples", "min_int", "max_int", "min_value", "max_value",
)


def _type_class(dt: T.DataType) -> str:
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    if isinstance(dt, T.StringType):
        return "string"
    return "other"


def dataset_columns_frame(spark, rows: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """A (dataset, column_name, ordinal) frame from (dataset, [columns]) pairs."""
    data = [(d, c, i) for d, cols in rows for i, c in enumerate(cols)]
    return spark.createDataFrame(data, "dataset string, column_name string, ordinal int")


def column_totals(df: DataFrame, columns: Sequence[str], dataset: str = "dataset") -> DataFrame:
    """Per (dataset, column): rows, non-null count, plain-number count (text columns), extremes,
    sums and counts of values; datasets without rows do not appear. Totals of parts can be merged.

    Each row is turned into one small record per column (its name, nullness, and its value as
    an exact integer or a double, text parsed as a number once) and the records are aggregated
    by (dataset, column). The plan has the same size for 5 or 500 columns, and the aggregation
    is combined on the map side, so the shuffle carries one row per dataset and column per task.
    """
    types = {f.name: _type_class(f.dataType) for f in df.schema.fields}
    records = []
    for c in columns:
        kind = types[c]
        col = F.col(c)
        records.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(kind).alias("type_class"),
                col.isNotNull().alias("present"),
                (col.cast("bigint") if kind == "int" else F.lit(None).cast("bigint")).alias("int_value"),
                (
                    col.cast("double") if kind == "double"
                    else parse_number(col) if kind == "string"
                    else F.lit(None).cast("double")
                ).alias("double_value"),
                (is_plain_number(col) if kind == "string" else F.lit(None).cast("boolean")).alias("plain"),
            )
        )
    long = df.select(F.col(dataset).alias("dataset"), F.inline(F.array(*records)))
    return long.groupBy("dataset", "column_name", "type_class").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("present").alias("non_null"),
        F.count_if("plain").alias("plain_numbers"),
        F.min("int_value").alias("min_int"),
        F.max("int_value").alias("max_int"),
        # Exact integer sum: ids reach 19 digits.
        F.sum(F.col("int_value").cast("decimal(38,0)")).alias("int_sum"),
        F.count("int_value").alias("int_count"),
        F.min("double_value").alias("min_value"),
        F.max("double_value").alias("max_value"),
        F.sum("double_value").alias("double_sum"),
        F.count("double_value").alias("double_count"),
    )


def merged_totals(parts: DataFrame) -> DataFrame:
    """The totals of each dataset from those of its parts."""
    least, most = ("min_int", "min_value"), ("max_int", "max_value")
    summed = ("_rows", "non_null", "plain_numbers", "int_sum", "int_count", "double_sum", "double_count")
    return parts.groupBy("dataset", "column_name", "type_class").agg(
        *(F.min(c).alias(c) for c in least), *(F.max(c).alias(c) for c in most), *(F.sum(c).alias(c) for c in summed))


def column_stats(df: DataFrame, columns: Sequence[str], dataset: str = "dataset") -> DataFrame:
    """Per (dataset, column): rows, non-null count, plain-number count (text columns) and min/max/mean."""
    return stats_of(column_totals(df, columns, dataset))


def stats_of(totals: DataFrame) -> DataFrame:
    """Statistics from the totals of column_totals or merged_totals."""
    is_int = F.col("type_class") == "int"
    return totals.select(
        "dataset",
        "_rows",
        "column_name",
        "type_class",
        "non_null",
        F.when(F.col("type_class") == "string", F.col("plain_numbers")).alias("plain_numbers"),
        "min_int",
        "max_int",
        F.when(~is_int, F.col("min_value")).alias("min_value"),
        F.when(~is_int, F.col("max_value")).alias("max_value"),
        F.when(is_int, F.try_divide(F.col("int_sum").cast("double"), "int_count")).otherwise(F.try_divide("double_sum", "double_count")).alias("mean_value"),
    )


def column_kinds(stats: DataFrame) -> Column:
    """numeric for integer and double columns and for text columns whose non-null values are
    all plain numbers (an all-null column is numeric); string for other text; else other."""
    tc = F.col("type_class")
    text_numeric = F.coalesce(F.col("plain_numbers"), F.lit(0)) == F.coalesce(F.col("non_null"), F.lit(0))
    return (
        F.when(tc.isin("int", "double"), F.lit("numeric"))
        .when((tc == "string") & text_numeric, F.lit("numeric"))
        .when(tc == "string", F.lit("string"))
        .otherwise(F.lit("other"))
    )


def digest_counts(df: DataFrame, columns: Sequence[str], dataset: str = "dataset") -> DataFrame:
    """Per dataset and distinct row: its digest and how often it occurs.

    Rows are counted by the SHA-256 digest of their columns, so the shuffle carries 32 bytes for
    each distinct row, however long its texts are. Two different rows would need equal digests to
    be taken for duplicates.
    """
    # Adding zero turns -0.0 into 0.0, which are equal.
    values = [F.col(c) + F.lit(0.0) if _type_class(df.schema[c].dataType) == "double" else F.col(c) for c in columns]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[v.alias(c) for v, c in zip(values, columns)])), 256))
    return df.groupBy(F.col(dataset).alias("dataset"), digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_counts(df: DataFrame, columns: Sequence[str], dataset: str = "dataset") -> DataFrame:
    """Per dataset: rows equal in every listed column to an earlier row (nulls equal)."""
    return duplicates_of(digest_counts(df, columns, dataset))


def duplicates_of(groups: DataFrame) -> DataFrame:
    """Per dataset: rows beyond the first of each digest."""
    return groups.groupBy("dataset").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_count"))


def string_samples(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    dataset: str = "dataset",
    k: int = SAMPLE_SIZE,
) -> DataFrame:
    """Per (dataset, text column): the first k distinct non-null values in `order`, as rows
    (dataset, column_name, sample_rank, value)."""
    return ranked_samples(first_values(df, columns, order, dataset, k), k)


def ranked_samples(first: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """The k earliest of `first(dataset, column_name, value, _first)`, numbered by position."""
    w = Window.partitionBy("dataset", "column_name").orderBy("_first", "value")
    return (
        first.withColumn("sample_rank", F.row_number().over(w))
        .where(F.col("sample_rank") <= k)
        .select("dataset", "column_name", F.col("sample_rank").cast("int").alias("sample_rank"), "value")
    )


def first_values(df: DataFrame, columns: Sequence[str], order: Sequence[str], dataset: str = "dataset", k: int = SAMPLE_SIZE) -> DataFrame:
    """Per (dataset, text column): distinct values with their first position, the k earliest among them.

    The position of the k-th distinct hash is found first, and only texts up to there are compared,
    so long texts are not shuffled. Equal hashes of different texts only move that position back.
    """
    text_cols = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame([], "dataset string, column_name string, value string, _first long")
    # A single order column stays a plain value, which keeps the first-position aggregate a
    # hash aggregate; several are compared as a struct.
    pos = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    long = (
        df.select(F.col(dataset).alias("dataset"), pos.alias("_pos"), *text_cols)
        .unpivot(["dataset", "_pos"], text_cols, "column_name", "value")
        .where(F.col("value").isNotNull())
    )
    column = ["dataset", "column_name"]
    hashes = long.groupBy(*column, F.xxhash64("value").alias("_hash")).agg(F.min("_pos").alias("_first"))
    place = F.row_number().over(Window.partitionBy(*column).orderBy("_first"))
    last = hashes.withColumn("_place", place).where(F.col("_place") <= k).groupBy(*column).agg(F.max("_first").alias("_last"))
    # One row per dataset and text column, so the broadcast does not grow with the data.
    near = long.join(F.broadcast(last), column).where(F.col("_pos") <= F.col("_last"))
    return near.groupBy(*column, "value").agg(F.min("_pos").alias("_first"))


def profile(
    df: DataFrame,
    dataset_columns: DataFrame,
    order: Sequence[str],
    dataset: str = "dataset",
    k: int = SAMPLE_SIZE,
) -> DataFrame:
    """The full profile: one row per (dataset, column) of `dataset_columns`, in PROFILE_COLUMNS.

    `df` holds the rows of every dataset with its label in `dataset`; `dataset_columns` lists
    (dataset, column_name, ordinal) for each dataset, including datasets without rows.
    """
    columns = [r for r in df.columns if r != dataset and r not in order]
    type_of = {f.name: _type_class(f.dataType) for f in df.schema.fields if f.name in columns}
    return assembled(
        dataset_columns, type_of, column_stats(df, columns, dataset), duplicate_counts(df, columns, dataset), string_samples(df, columns, order, dataset, k))


def assembled(dataset_columns: DataFrame, type_of: dict[str, str], stats: DataFrame, dups: DataFrame, ranked: DataFrame) -> DataFrame:
    """The profile of `dataset_columns` from its three parts; `type_of` gives each column's class."""
    per_column = dataset_columns.join(stats, ["dataset", "column_name"], "left")
    type_map = F.create_map(*[F.lit(x) for pair in type_of.items() for x in pair])
    per_column = per_column.withColumn("type_class", F.coalesce("type_class", F.element_at(type_map, F.col("column_name"))))
    shape = dataset_columns.groupBy("dataset").agg(F.count(F.lit(1)).alias("column_count"))
    # Row counts come with the statistics (one value per dataset, repeated per column).
    rows = stats.groupBy("dataset").agg(F.max("_rows").alias("row_count"))
    samples = (
        ranked
        .groupBy("dataset", "column_name")
        .agg(F.sort_array(F.collect_list(F.struct("sample_rank", "value"))).alias("_s"))
        .select("dataset", "column_name", F.transform("_s", lambda s: s["value"]).alias("samples"))
    )
    kind = column_kinds(per_column)
    row_count = F.coalesce(F.col("row_count"), F.lit(0).cast("bigint"))
    null_rate = F.when(
        row_count > 0,
        round2_half_even((row_count - F.coalesce(F.col("non_null"), F.lit(0))) / row_count * 100),
    )
    numeric = kind == "numeric"
    out = (
        per_column.withColumn("kind", kind)
        .join(shape, "dataset", "left")
        .join(rows, "dataset", "left")
        .join(dups, "dataset", "left")
        .join(samples, ["dataset", "column_name"], "left")
    )
    return out.select(
        "dataset",
        row_count.alias("row_count"),
        F.col("column_count").cast("bigint").alias("column_count"),
        F.when(row_count > 0, F.coalesce("duplicate_count", F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint")).alias("duplicate_count"),
        "column_name",
        "kind",
        null_rate.cast("double").alias("null_rate_pct"),
        F.when(numeric, F.col("mean_value")).alias("mean_value"),
        F.when(F.col("kind") == "string", F.col("samples")).alias("samples"),
        F.when(numeric, F.col("min_int")).alias("min_int"),
        F.when(numeric, F.col("max_int")).alias("max_int"),
        F.when(numeric, F.col("min_value")).alias("min_value"),
        F.when(numeric, F.col("max_value")).alias("max_value"),
        "ordinal",
    )
