"""Comparable prices, operators and estimated nights, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, timedelta

from lodgepole.plans.comparables import comparable_prices
from lodgepole.plans.night_prices import estimate_night_prices

LISTING = "city string, id long, line_no long, room_type string, accommodates long, price double, latitude double, longitude double, is_valid boolean"
CALENDAR = "city string, listing_id long, date string, price string"


def km(a, b):
    la, lb = math.radians(a[6]), math.radians(b[6])
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[7] - a[7]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, half)))


def test_comparable_prices_match_all_distances(spark):
    draw = random.Random(4)
    rows = [("a", i, i, "Entire home/apt", 2 + i % 2, 50.0 + i, draw.gauss(40, 0.01), draw.gauss(3, 0.01), True) for i in range(300)]
    rows += [("a", 1000 + i, 1000 + i, "Entire home/apt", 2, 10.0 + i, 40.0, 3.0, True) for i in range(40)]  # one building
    rows += [("b", i, i, "Private room", 1, 5.0 + i, 0.5 * i - 2, 179.5 if i % 2 else -179.5, True) for i in range(12)]  # both sides of the date line
    rows += [("c", i, i, "Private room", 1, 9.0 * i, -89.9, 60.0 * i, True) for i in range(1, 4)]
    rows += [("d", 1, 1, "Private room", 1, 9.0, 1.0, 1.0, True)]
    left_out = [("d", 2, 2, "Private room", 1, 9.0, float("nan"), 1.0, True), ("d", 3, 3, "Private room", 1, 9.0, 91.0, 1.0, True), ("d", 4, 4, None, 1, 9.0, 1.0, 1.0, False)]
    stale = [("a", 5, 0, "Private room", 9, 1.0, 0.0, 0.0, True)]
    got = {(r.city, r.id): r for r in comparable_prices(spark.createDataFrame(rows + left_out + stale + rows[-1:], LISTING)).collect()}
    assert len(got) == len(rows)
    for row in rows:
        others = sorted((km(row, o), o[1], o[5]) for o in rows if o[:1] + o[3:5] == row[:1] + row[3:5] and o[1] != row[1])[:10]
        found = got[row[0], row[1]]
        assert (found.price, found.comparables) == (row[5], len(others))
        if others:
            assert found.median_price == statistics.median(o[2] for o in others)
            assert abs(found.farthest_km - others[-1][0]) < 1e-6
        else:
            assert found.median_price is None and found.farthest_km is None


def season_nights():
    draw, rows = random.Random(2), []
    for listing in range(12):
        for day in range(365):
            at = date(2026, 1, 1) + timedelta(day)
            price = (60 + 20 * listing) * math.exp(0.25 * math.sin(day / 58.1) + 0.15 * (at.weekday() in (4, 5)) + draw.gauss(0, 0.04))
            rows.append(("a", listing, at.isoformat(), f"${price:.2f}"))
    return rows


def test_estimates_follow_season_and_leave_their_own_night_out(spark):
    rows = season_nights()
    extra = [("a", 99, "2026-05-05", None), ("b", 1, "2026-05-05", ""), ("a", 98, "2026-05-05", "$80.00"), ("a", 0, "bad", "$1.00"), ("c", 7, "2026-01-01", None)]
    clean = spark.createDataFrame([("c", 7, 1, 140.0), ("c", 7, 2, 150.0)], "city string, id long, line_no long, price double")

    def run(calendar):
        return {(r.city, r.listing_id, str(r.date)): r for r in estimate_night_prices(spark.createDataFrame(calendar, CALENDAR), clean).collect()}

    before = run(rows + extra + rows[:3])
    assert len(before) == len(rows) + 4
    assert all(0 < r.estimated_price < math.inf for r in before.values())
    assert 90 < before["c", 7, "2026-01-01"].estimated_price < 240
    errors = [abs(r.estimated_price - r.known_price) / r.known_price for r in before.values() if r.known_price and r.listing_id < 12]
    assert statistics.median(errors) < 0.05
    changed = rows[100]
    after = run([(*r[:3], "$9,000.00") if r == changed else r for r in rows] + extra + rows[:3])
    key = changed[:3]
    assert after[key].known_price == 9000
    assert math.isclose(after[key].estimated_price, before[key].estimated_price, rel_tol=1e-12)


def test_estimates_of_hardly_any_nights(spark):
    clean = spark.createDataFrame([], "city string, id long, line_no long, price double")

    def run(*rows):
        return [r.estimated_price for r in estimate_night_prices(spark.createDataFrame(list(rows), CALENDAR), clean).orderBy("city", "listing_id").collect()]

    assert run(("a", 1, "2026-01-01", "$50.00")) == [None]
    pair = run(("a", 1, "2026-01-01", "$50.00"), ("b", 2, "2026-01-02", "$70.00"))
    assert [round(p, 2) for p in pair] == [70.0, 50.0]
    assert estimate_night_prices(spark.createDataFrame([], CALENDAR), clean).count() == 0
