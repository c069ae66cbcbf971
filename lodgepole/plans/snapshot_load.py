"""From raw snapshot files to a loaded warehouse, with an outcome for every city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.operators.loading import BATCH_COLUMN, Warehouse
from lodgepole.operators.validation import validate_required_columns
from lodgepole.plans import profiles
from lodgepole.plans.inputs import RentalInputs
from lodgepole.plans.pipeline import GAIN_COLUMNS, LoadPaths, multi_city_load
from lodgepole.sources import profile_json, snapshots


def city_errors(city_sources: DataFrame) -> DataFrame:
    """(city, run_order, listings_file, error): what keeps a city from being loaded, null if nothing."""
    def absent(kind: str):
        return F.when(F.col(f"{kind}_file").isNull(), F.lit(f"no {kind} file"))

    lacking = F.when(F.size("missing_required") > 0, F.concat(F.lit("listings lack "), F.array_join("missing_required", ", ")))
    error = F.concat_ws("; ", absent("listings"), absent("calendar"), absent("neighbourhoods"), lacking)
    checks = validate_required_columns(city_sources).select("city", "missing_required")
    return city_sources.join(checks, "city").select("city", "run_order", "listings_file", F.nullif(error, F.lit("")).alias("error"))


def load_snapshot_files(files: DataFrame, landed_dir: str, paths: LoadPaths, run_id: str, as_of=None) -> DataFrame:
    """Land `files` (path, run_order, content), then profile, clean, enrich and load each city.

    A city fails when one of its files is absent or its listings lack a required column. It adds
    nothing to the warehouse and owns no key there; the others load as if it weren't there. Returns
    one row per city with its status, raw rows and gains; the same rows are stored with the error
    in ``paths.outcomes``.
    """
    spark = files.sparkSession
    snapshots.land_files(files, landed_dir)
    every = RentalInputs(spark, landed_dir)
    # One row per city, as in every configuration.
    checked = city_errors(every.city_sources).collect()
    good = [r["city"] for r in checked if r["error"] is None]
    unloaded = F.col("city").isin([r["city"] for r in checked if r["error"] is not None and r["listings_file"] is not None])
    multi_city_load(RentalInputs(spark, landed_dir, cities=good), paths, run_id, as_of)
    report = profiles.raw_city_profile(every.listings.where(unloaded), every.city_sources.where(unloaded))
    profile_json.write_profile_reports_for(report, paths.reports)

    errors = spark.createDataFrame([(r["city"], r["run_order"], r["error"]) for r in checked], "city string, run_order bigint, error string")
    out = errors.join(every.listings.groupBy("city").agg(F.count(F.lit(1)).alias("raw_rows")), "city", "left")
    wh = Warehouse(spark, paths.warehouse)
    counts = [*GAIN_COLUMNS.values(), "with_bathrooms", "with_neighbourhood"]
    for name, column in GAIN_COLUMNS.items() if good else ():
        filled = [F.count(c).alias(f"with_{c}") for c in ("bathrooms", "neighbourhood")] if name == "dim_listing" else []
        gained = wh.stored(name).groupBy(F.col(BATCH_COLUMN).alias("city")).agg(F.count(F.lit(1)).alias(column), *filled)
        out = out.join(gained, "city", "left")
    out = out.select(
        "city", "run_order", F.when(F.col("error").isNull(), "success").otherwise("failed").alias("status"),
        *(F.coalesce(F.col(c) if c in out.columns else F.lit(None), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", *counts)), "error")
    out.coalesce(1).write.mode("overwrite").parquet(f"{paths.outcomes}/{run_id}")
    return spark.read.schema(out.schema).parquet(f"{paths.outcomes}/{run_id}").drop("error")
