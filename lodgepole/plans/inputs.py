"""The inputs every plan starts from: the landed tables of one data folder, scanned and typed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodgepole.operators import cleaning, warehouse
from lodgepole.schemas import MISSING_COLUMNS
from lodgepole.sources import tables


@dataclass
class RentalInputs:
    """Lazy handles on one data folder's tables and the frames derived from them."""

    spark: SparkSession
    base_dir: str
    cities: Sequence[str] | None = None  # restricts the configuration; all cities by default

    @cached_property
    def city_sources(self) -> DataFrame:
        config = tables.read_city_sources(self.spark, self.base_dir)
        return config if self.cities is None else config.where(config.city.isin(list(self.cities)))

    def with_headers(self, listings: DataFrame) -> DataFrame:
        """`listings` with the columns each row's file lacks, where the configuration names them."""
        if MISSING_COLUMNS not in self.city_sources.columns:
            return listings
        return listings.join(self.city_sources.select("city", MISSING_COLUMNS), "city", "left")

    @cached_property
    def raw_listings(self) -> DataFrame:
        """Listings as stored (null tokens not yet replaced)."""
        return tables.read_table(self.spark, self.base_dir, tables.LISTINGS_TABLE)

    @cached_property
    def listings(self) -> DataFrame:
        """Listings with null tokens turned into nulls."""
        return tables.scan_listings(self.spark, self.base_dir)

    @cached_property
    def calendar(self) -> DataFrame:
        return tables.scan_calendar(self.spark, self.base_dir)

    @cached_property
    def neighbourhoods(self) -> DataFrame:
        return tables.scan_neighbourhoods(self.spark, self.base_dir)

    @cached_property
    def clean(self) -> DataFrame:
        return self.with_headers(cleaning.clean_listings(self.listings))

    @cached_property
    def clean_ordered(self) -> DataFrame:
        """Cleaned listings with each row's city run order, for keep-first rules."""
        return warehouse.with_run_order(self.clean, self.city_sources)

    @cached_property
    def dim_listing(self) -> DataFrame:
        return warehouse.dim_listing(self.clean)

    @cached_property
    def dim_host(self) -> DataFrame:
        return warehouse.dim_host(self.clean_ordered)

    @cached_property
    def dim_neighbourhood(self) -> DataFrame:
        return warehouse.dim_neighbourhood(self.neighbourhoods)

    @cached_property
    def fact_availability(self) -> DataFrame:
        return warehouse.fact_availability(self.calendar)
