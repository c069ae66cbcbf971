"""Column expressions shared by every operator: null tokens, lenient numbers, dates, flags, rounding."""

from lodgepole.functions.parsing import (
    NULL_TOKENS,
    ROOM_TYPE_LABELS,
    null_if_token,
    parse_date,
    parse_flag,
    parse_number,
    parse_percent,
    parse_price,
    normalize_room_type,
    round2_half_even,
    round2_half_up,
)

__all__ = [
    "NULL_TOKENS",
    "ROOM_TYPE_LABELS",
    "null_if_token",
    "parse_date",
    "parse_flag",
    "parse_number",
    "parse_percent",
    "parse_price",
    "normalize_room_type",
    "round2_half_even",
    "round2_half_up",
]
