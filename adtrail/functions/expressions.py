"""Scalar column expressions.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Text that stands for a NULL field inside a hashed key.  It must equal the
# placeholder of the surrogate-key convention the warehouse keys were built
# with, or ids stop matching earlier loads.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the raw texts joined by '-', NULL written as a marker.

    Hash the raw text before any cast: lines '1' and '01' get different ids.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def flag_to_int(c: str | Column) -> Column:
    """1 when the text is exactly '1'; everything else, NULL included, is 0."""
    return F.when(_col(c) == F.lit("1"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def strict_cast(c: str | Column, to: str | DataType, what: str = "value") -> Column:
    """Cast text and fail the job on a value that does not cast.

    Independent of the session's ANSI flag: ``try_cast`` finds the bad value
    and ``raise_error`` stops the task with the offending text.
    """
    col = _col(c)
    typed = col.try_cast(to)
    return F.when(col.isNotNull() & typed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast {what} to {to}: "), col))
                  ).otherwise(typed)


def wall_clock(c: str | Column, what: str = "timestamp") -> Column:
    """Text instant to timestamp_ntz: a zone suffix is ignored, not applied.

    Fractions beyond microseconds are truncated.  A malformed value fails.
    """
    return strict_cast(c, "timestamp_ntz", what)


def money_or_zero(c: str | Column, what: str = "amount") -> Column:
    """'NaN' and empty text become 0.00, NULL stays NULL, other text is cast.

    Rounds half away from zero to two places; a value that does not fit
    decimal(10,2) fails the job.
    """
    col = _col(c)
    cleaned = F.when(col.isin("NaN", ""), F.lit("0")).otherwise(col)
    return strict_cast(cleaned, DecimalType(10, 2), what)


def first_non_null(*cols: str | Column) -> Column:
    """The first non-NULL value in priority order."""
    return F.coalesce(*[_col(c) for c in cols])


def safe_ratio(num: str | Column, den: str | Column, scale: int,
               factor: int = 1) -> Column:
    """``num * factor / den`` as decimal(10, scale); NULL when den is 0 or NULL.

    Both sides are widened to decimal(20, s) so the quotient keeps 18-20
    fractional digits; rounding that to ``scale`` places (half away from zero)
    then gives the exact rounded quotient for any divisor below 10^12.
    """
    n = (_col(num).cast(DecimalType(20, 2)) * F.lit(factor)).cast(DecimalType(20, 2))
    d = _col(den).cast(DecimalType(20, 0))
    quotient = F.when(d != 0, n / d)
    return F.round(quotient, scale).cast(DecimalType(10, scale))


def lookback_start(ts: str | Column, days: int) -> Column:
    """``ts`` minus a whole number of days (an exact day-time interval)."""
    return _col(ts) - F.make_dt_interval(F.lit(days))


def wall_clock_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime read back from Spark.

    Goes through text, so neither the driver's local zone nor the session
    zone shifts it (a bare ``lit(datetime)`` would be zone-aware).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
