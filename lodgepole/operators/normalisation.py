"""Column normalisation that depends on which columns a file has.

Whether a column exists is a property of the file's header, not of the row: a numeric
``bathrooms`` column that exists but is null stays null even when the text column is filled.
Frames whose headers were read when their files were landed carry ``missing_columns``, the raw
columns the file lacks; others carry only its layout, the header width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.parsing import parse_number
from lodgepole.schemas import LAYOUT_MISSING_COLUMNS, MISSING_COLUMNS


def absent_columns(df: DataFrame) -> Column:
    """The raw listings columns that each row's file lacks (layouts not described lack none)."""
    by_layout = F.create_map(
        *[x for lay, cols in LAYOUT_MISSING_COLUMNS.items() for x in (F.lit(lay), F.array(*map(F.lit, cols)).cast("array<string>"))]
    )
    none = F.array().cast("array<string>")
    known = F.coalesce(F.try_element_at(by_layout, F.col("layout")), none)
    return F.coalesce(F.col(MISSING_COLUMNS), known) if MISSING_COLUMNS in df.columns else known


def file_has_column(df: DataFrame, column: str) -> Column:
    """True for rows whose file carries `column`."""
    return ~F.array_contains(absent_columns(df), column)


def bathrooms_from_text(text: str = "bathrooms_text") -> Column:
    """The first run of digits and dots in the text when it is a plain number, else null."""
    return parse_number(F.regexp_extract(F.col(text), r"[0-9.]+", 0))


def extract_bathrooms(df: DataFrame) -> Column:
    """Numeric bathrooms when the file has that column, else the count parsed from the text."""
    return F.when(file_has_column(df, "bathrooms"), F.col("bathrooms")).otherwise(bathrooms_from_text())


def resolve_neighbourhood(df: DataFrame) -> Column:
    """neighbourhood_cleansed when the file has that column, else the raw neighbourhood."""
    return F.when(file_has_column(df, "neighbourhood_cleansed"), F.col("neighbourhood_cleansed")).otherwise(F.col("neighbourhood"))
