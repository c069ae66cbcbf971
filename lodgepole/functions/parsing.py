"""Parsing and rounding rules as Spark column expressions.

All of them are built-in expressions, so they stay inside whole-stage code generation; none is a
Python UDF. Each function takes a column (or a column name) and returns a column.

Spark runs in ANSI mode, where a malformed cast raises. Every parse here first checks the text
against a strict pattern and only then casts, so a bad value becomes null instead of failing the
job, and values Spark's cast would accept but the rules reject (``nan``, ``inf``, ``1d``) stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the raw CSV reader treats as a missing value (the default null markers of the
# pandas CSV parser, which produced the raw snapshots' first profiles).
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# White space of any kind, as Python's str.strip() removes it.
_ANY_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP_ANY_WS_PATTERN = rf"\A{_ANY_WS}+|{_ANY_WS}+\z"

# Room-type spellings (lower-cased, stripped) and the canonical label each maps to.
ROOM_TYPE_LABELS: dict[str, str] = {
    "entire home/apt": "Entire home",
    "entire home": "Entire home",
    "entire apartment": "Entire home",
    "private room": "Private room",
    "shared room": "Shared room",
    "hotel room": "Hotel room",
}

_DOUBLE_MAX = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """Null when the text equals one of NULL_TOKENS exactly, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


# Text made only of the characters a plain number may contain: digits, point, exponent letters,
# signs, and ASCII white space. On prose the match fails at the first letter, so long text
# columns cost next to nothing.
_NUMBER_CHARS_PATTERN = r"\A[0-9.eE+\- \t\n\r\f\x0B]*\z"


def _only_number_chars(c: Column) -> Column:
    return c.rlike(_NUMBER_CHARS_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null. Never NaN or infinite.

    Spark's double cast accepts exactly the plain-number grammar (surrounding white space
    included) plus special words (NaN, Infinity), hexadecimal and type-suffixed forms, all of
    which contain some other letter. So a text made only of number characters that casts is a
    plain number. The cast runs only for such text, so other text never pays for a failed
    parse. Values beyond the double range (``1e999``) cast to infinity and are dropped.
    """
    c = _col(c)
    value = c.try_cast("double")
    # One flat condition: the cast sits behind the short-circuiting AND, so it runs only for
    # text made of number characters.
    return F.when(_only_number_chars(c) & (F.abs(value) <= F.lit(_DOUBLE_MAX)), value)


def is_plain_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number (whatever its size), null for null text."""
    c = _col(c)
    return F.when(c.isNotNull(), F.coalesce(F.when(_only_number_chars(c), c.try_cast("double").isNotNull()), F.lit(False)))


def parse_price(c: Column | str) -> Column:
    """Currency text such as ``$1,234.00`` to a double: drop every ``$`` and ``,``, then parse_number."""
    return parse_number(F.translate(_col(c), "$,", ""))


def parse_percent(c: Column | str) -> Column:
    """Percent text such as ``93%`` to a double on the 0-100 scale."""
    return parse_number(F.translate(_col(c), "%", ""))


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text of exactly ``yyyy-MM-dd`` naming a real date to a date, else null.

    The default format is checked by shape (ten characters, dashes at positions 5 and 8, a digit
    at the end) and then cast, which rejects everything else that isn't a date, such as
    2025-02-30; other formats go through ``try_to_date``.
    """
    c = _col(c)
    if fmt == "yyyy-MM-dd":
        shaped = (
            (F.length(c) == 10)
            & (F.substring(c, 5, 1) == F.lit("-"))
            & (F.substring(c, 8, 1) == F.lit("-"))
            & F.substring(c, 10, 1).between("0", "9")
        )
        return F.when(shaped, c.try_cast("date"))
    return F.try_to_date(c, fmt)


def parse_flag(c: Column | str) -> Column:
    """``t``/``T`` to true, ``f``/``F`` to false, anything else (no trimming) to null."""
    c = _col(c)
    return F.when(c.isin("t", "T"), F.lit(True)).when(c.isin("f", "F"), F.lit(False))


def normalize_room_type(c: Column | str) -> Column:
    """Strip white space of any kind, lower-case, and map onto the four canonical labels."""
    key = F.lower(F.regexp_replace(_col(c), _STRIP_ANY_WS_PATTERN, ""))
    expr = None
    for spelling, label in ROOM_TYPE_LABELS.items():
        expr = (F.when if expr is None else expr.when)(key == spelling, F.lit(label))
    return expr


def round2_half_even(c: Column | str) -> Column:
    """Round to 2 places: scale by 100, round half to even, unscale."""
    return F.rint(_col(c) * 100) / 100


def round2_half_up(c: Column | str) -> Column:
    """Round to 2 places: scale by 100, round half away from zero, unscale."""
    return F.round(_col(c) * 100) / 100
