"""Helpers shared by the corpus operators: intermediate tables, Arrow text access, row rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.sources.workspace import materialise

__all__ = ["crc_remainder", "materialise", "read_table", "text_slices", "utf8_column"]

TEXT_SLICE_BYTES = 24 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8_column(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null texts count as empty."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(binary).to_pylist()]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = TEXT_SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each piece holds about `size` bytes of text.

    Very long texts then never meet in one working set; no row is dropped or shortened.
    """
    if batch.num_rows == 0:
        return
    values = batch.column(column)
    mean = max(1, values.nbytes // batch.num_rows)
    rows = max(1, size // mean)
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def crc_remainder(column: str, modulus: int):
    """crc32 of an id written as text, modulo `modulus`: a stable way to set rows aside."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus
