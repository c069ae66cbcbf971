"""The parsing and rounding rules on small hand-made columns, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgepole.functions import (
    normalize_room_type,
    null_if_token,
    parse_date,
    parse_flag,
    parse_percent,
    parse_price,
    round2_half_even,
    round2_half_up,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


def apply(spark, fn, values, typ="string"):
    df = one_col(spark, values, typ)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_price(spark):
    values = ["$1,234.00", "-$33.61", "1,5", " $120.00 ", "€89", "ask", "nan", "inf", "", None, "1e3", ".", "1.2.3", "1e999", "+5", ".5"]
    expected = [1234.0, -33.61, 15.0, 120.0, None, None, None, None, None, None, 1000.0, None, None, None, 5.0, 0.5]
    assert apply(spark, parse_price, values) == expected


def test_percent(spark):
    assert apply(spark, parse_percent, ["95%", "0%", "N/A", "", None, "$5"]) == [95.0, 0.0, None, None, None, None]


def test_dates(spark):
    values = ["2025-09-07", "2025-02-30", "2019-02-30", "unknown", "2025", "", " 2025-09-07", "2025-9-07", None]
    got = apply(spark, parse_date, values)
    assert got == [dt.date(2025, 9, 7)] + [None] * 8


def test_flags(spark):
    values = ["t", "T", "f", "F", "true", "yes", "1", " t", "", None]
    assert apply(spark, parse_flag, values) == [True, True, False, False, None, None, None, None, None, None]


def test_room_types(spark):
    values = ["\tENTIRE HOME/APT ", "entire apartment", "Entire home", "private room", "PRIVATE  ROOM",
              "Shared room", "hotel room　", "Tent", "Camper/RV", "", None]
    expected = ["Entire home", "Entire home", "Entire home", "Private room", None,
                "Shared room", "Hotel room", None, None, None, None]
    assert apply(spark, normalize_room_type, values) == expected


def test_room_type_is_idempotent(spark):
    values = ["\tENTIRE HOME/APT ", "private room", "Tent", None]
    once = apply(spark, normalize_room_type, values)
    assert apply(spark, normalize_room_type, once) == once


def test_null_tokens(spark):
    values = ["", "NA", "N/A", "#N/A N/A", "-1.#QNAN", " NA", "na", "x"]
    assert apply(spark, null_if_token, values) == [None, None, None, None, None, " NA", "na", "x"]


@pytest.mark.parametrize(
    "value, even, up",
    [(50.125, 50.12, 50.13), (1.015, 1.01, 1.01), (33.3333, 33.33, 33.33), (-0.125, -0.12, -0.13), (-2.675, -2.68, -2.68), (None, None, None)],
)
def test_rounding(spark, value, even, up):
    assert apply(spark, round2_half_even, [value], "double") == [even]
    assert apply(spark, round2_half_up, [value], "double") == [up]


def _reference_number(s):
    """The plain-number rule written directly with Python's regular expressions."""
    import math
    import re

    if s is None or not re.fullmatch(r"[ \t\n\r\f\x0b]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0b]*", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def test_parse_number_matches_grammar_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from lodgepole.functions.parsing import parse_number

    pieces = st.sampled_from(list("0123456789.eE+- \tdfxinaINFpt,$_") + ["\n", "\x0b", "e9", "e999"])
    texts = st.lists(st.lists(pieces, max_size=8).map("".join), min_size=1, max_size=3000)
    collected = []

    @settings(max_examples=1, suppress_health_check=list(HealthCheck), deadline=None)
    @given(texts)
    def gather(batch):
        collected.extend(batch)

    gather()
    values = collected + ["1.", ".5", "+.5", "-5e-3", " 7 ", "1e999", ".", "1.2.3", "NaN", "Infinity", "1d", "0x1p3", "1_0"]
    got = apply(spark, parse_number, values)
    want = [_reference_number(v) for v in values]
    mismatches = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert mismatches == []


def test_parse_date_matches_strict_iso(spark):
    values = ["2024-02-29", "2023-02-29", "2025-13-01", "2025-00-10", "20250-1-01", "2025/01/01", "２０２５-01-01", "2025-01-5 "]
    got = apply(spark, parse_date, values)
    assert got == [dt.date(2024, 2, 29)] + [None] * 7
