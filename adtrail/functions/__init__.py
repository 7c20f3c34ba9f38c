"""Column expressions shared by every layer."""

from adtrail.functions.expressions import (
    NULL_KEY_TEXT,
    first_non_null,
    flag_to_int,
    lookback_start,
    money_or_zero,
    safe_ratio,
    strict_cast,
    surrogate_key,
    wall_clock,
    wall_clock_literal,
)
