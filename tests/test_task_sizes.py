"""Steps over the calendar keep their tasks small however many rows there are."""

from __future__ import annotations

import re
from lodgepole.plans import catalog, night_prices
from lodgepole.plans.inputs import RentalInputs


def test_keyed_append_has_more_buckets_for_more_rows(spark, small_dir, monkeypatch):
    made = []

    class Recorded(catalog.Warehouse):
        def __init__(self, *args, **options):
            super().__init__(*args, **options)
            made.append(self.buckets)

    rows = RentalInputs(spark, small_dir).calendar.count()
    monkeypatch.setattr(catalog, "Warehouse", Recorded)
    monkeypatch.setattr(catalog, "BUCKET_ROWS", rows // 20)
    catalog.load_append_new_keys(spark, small_dir)
    assert made == [rows // (rows // 20)] and made[0] > 16


def test_estimates_do_not_shuffle_priced_nights_again(spark, small_dir):
    w = RentalInputs(spark, small_dir)
    plan = night_prices.estimate_night_prices(w.calendar, w.clean)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*listing_id", plan)
