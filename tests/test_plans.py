"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import pytest
from lodgepole.plans import catalog, profiles
from lodgepole.plans.inputs import RentalInputs
from lodgepole.schemas import RAW_LISTING_COLUMNS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Queries that only build a plan (no writes while being built), checked for forbidden operators.
PLAN_ONLY = [
    "avg_price_by_neighbourhood", "superhost_price_comparison", "occupancy_rate_by_room_type",
    "monthly_occupancy_by_city", "host_portfolio", "calendar_key_duplicates", "orphan_calendar_nights",
    "neighbourhood_coverage", "profile_report", "profile_string_samples", "cross_city_key_conflicts",
]


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_udfs_or_nested_loop_joins(spark, small_dir, name):
    plan = plan_of(catalog.QUERIES[name](spark, small_dir))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_samples_are_limited_before_their_shuffle(spark, small_dir):
    w = RentalInputs(spark, small_dir)
    from lodgepole.operators.profiling import string_samples

    plan = plan_of(string_samples(profiles.raw_city_rows(w.listings), RAW_LISTING_COLUMNS, ["line_no"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_scans_only_needed_calendar_columns(spark, small_dir):
    df = catalog.avg_price_by_neighbourhood(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    calendar_scans = [line for line in text.splitlines() if "rental_calendar" in line]
    assert calendar_scans
    for line in calendar_scans:
        assert "available" not in line and "adjusted_price" not in line and "minimum_nights" not in line
