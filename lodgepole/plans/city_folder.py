"""From a folder of raw snapshot files to cleaned, profiled and enriched listings of every city in it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.operators.enrichment import enrich_listings
from lodgepole.operators.validation import validate_required_columns
from lodgepole.plans import profiles
from lodgepole.plans.inputs import RentalInputs
from lodgepole.schemas import CLEAN_LISTINGS_SCHEMA, ENRICHED_LISTINGS_SCHEMA
from lodgepole.sources import profile_json, snapshots, staging, tables


@dataclass
class FolderOutputs:
    """Where the stages of a folder's cities are written."""

    base: str

    @property
    def landed(self) -> str:
        return f"{self.base}/landed"

    @property
    def clean(self) -> str:
        return f"{self.base}/clean"

    @property
    def reports(self) -> str:
        return f"{self.base}/reports"

    @property
    def enriched(self) -> str:
        return f"{self.base}/enriched"

    @property
    def left_out(self) -> str:
        return f"{self.base}/left_out"


def process_city_folder(spark: SparkSession, root: str, out: FolderOutputs, as_of=None) -> DataFrame:
    """Clean, profile and enrich the listings of every ``raw/<city>/listings.csv.gz`` under `root`.

    Writes each city's cleaned listings (an empty output where cleaning keeps none), one profile
    report of them per city, and its enriched listings, which are returned. A city whose header
    lacks a required column is left out and recorded in ``out.left_out`` with those columns; the
    others go on. A folder without cities gives an empty result.
    """
    files = snapshots.find_files(spark, root, "listings")
    snapshots.land_files(files, out.landed, [tables.LISTINGS_TABLE, tables.CITY_SOURCES_TABLE])
    checks = validate_required_columns(RentalInputs(spark, out.landed).city_sources).select("city", "missing_required").collect()  # one row per city
    lacking = [(r.city, r.missing_required) for r in checks if r.missing_required]
    spark.createDataFrame(lacking, "city string, missing_columns array<string>").coalesce(1).write.mode("overwrite").json(out.left_out)
    cities = [r.city for r in checks if not r.missing_required]

    w = RentalInputs(spark, out.landed, cities=cities)
    w.__dict__["listings"] = w.listings.where(F.col("city").isin(cities))
    staging.write_city_partitions(w.clean, out.clean, CLEAN_LISTINGS_SCHEMA, cities)
    clean = staging.read_city_partitions(spark, out.clean, CLEAN_LISTINGS_SCHEMA)
    profile_json.write_profile_reports(profiles.clean_city_profile(clean, w.city_sources), out.reports)
    staging.write_city_partitions(enrich_listings(clean, as_of), out.enriched, ENRICHED_LISTINGS_SCHEMA, cities)
    return staging.read_city_partitions(spark, out.enriched, ENRICHED_LISTINGS_SCHEMA)
