"""Value-level column expressions: missing values, rounding, text forms and UTC time buckets.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def nan_to_null(col: Column) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    return F.nanvl(col, F.lit(None).cast("double"))


def is_present(col: Column, floating: bool = True) -> Column:
    """True when the value is neither null nor (for floating columns) NaN."""
    if floating:
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves to even, as NumPy's ``round`` does."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half-even to 2 decimals; null when whole is 0 or null."""
    return round_half_even(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")))


def double_text(col: Column) -> Column:
    """A double as text in shortest round-trip form with Python-style notation.

    Spark prints ``1.0E-4`` where Python prints ``0.0001``.  Values whose magnitude is in
    [1e-4, 1e16) are rendered in plain decimal notation from the digits of Spark's own
    text, which are the shortest that read back exactly; others keep that text.
    """
    mag = F.abs(col)
    plain_range = (mag >= F.lit(1e-4)) & (mag < F.lit(1e16))
    fixed = col.cast("string").try_cast("decimal(38,22)").cast("string")
    fixed = F.regexp_replace(fixed, r"0+$", "")
    fixed = F.regexp_replace(fixed, r"\.$", ".0")
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(col == F.lit(0.0), F.lit("0.0"))
            .when(plain_range & fixed.isNotNull(), fixed)
            .otherwise(col.cast("string")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to the start of its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC, as a double with microsecond resolution."""
    return F.unix_micros(ts) / F.lit(1e6)


def from_epoch_seconds(seconds: Column) -> Column:
    """A timestamp from epoch seconds, rounded half-even to the microsecond."""
    return F.timestamp_micros(F.rint(seconds * F.lit(1e6)).cast("long"))
