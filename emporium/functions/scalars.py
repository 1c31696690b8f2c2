"""Column expressions shared by the loads, the model and the reports.

Everything here builds a JVM-side :class:`~pyspark.sql.Column`, so it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium import schemas as S

# Well-formed export text per type.  Anything else that is not empty is
# rejected (becomes NULL) rather than guessed at.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Case- and accent-insensitive comparison in which trailing spaces still count.
CI_AI = "UNICODE_CI_AI"


def is_empty(c: Column) -> Column:
    """True for NULL and for the empty string."""
    return c.isNull() | (c == F.lit(""))


def nullif_empty(c: Column) -> Column:
    """NULL for ``''``; any other value, a single space included, unchanged."""
    return F.when(c != F.lit(""), c)


def lenient_int(c: Column) -> Column:
    """Integer text to ``int``; malformed or out-of-range text gives NULL."""
    return F.when(c.rlike(INT_TEXT), c.try_cast(T.IntegerType()))


def lenient_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal text to ``decimal(precision, scale)``, rounding half away from zero.

    ``12,50``, ``12x`` and ``-4O.12`` are not numbers and give NULL, as does a
    value too large for the declared precision.
    """
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(T.DecimalType(precision, scale)))


def lenient_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Zero dates (``0000-00-00 00:00:00``), impossible days or hours and any other
    layout give NULL.  No time zone is involved at any point.
    """
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast(T.TimestampNTZType()))


def convert(raw: Column, spec: S.ColumnSpec) -> Column:
    """Convert one raw text field as its column specification declares."""
    if spec.kind == S.INT:
        value = lenient_int(raw)
    elif spec.kind == S.DECIMAL:
        value = lenient_decimal(raw, spec.precision, spec.scale)
    elif spec.kind == S.TIMESTAMP:
        value = lenient_timestamp(raw)
    else:
        value = raw
    if spec.empty == S.KEEP:
        return value.cast(spec.spark_type)
    if spec.empty == S.BLANK:
        empty_value = F.lit("")
    elif spec.empty == S.ZERO:
        empty_value = F.lit(0).cast(spec.spark_type)
    else:
        empty_value = F.lit(None).cast(spec.spark_type)
    return F.when(is_empty(raw), empty_value).otherwise(value).cast(spec.spark_type)


def rejected(raw: Column, spec: S.ColumnSpec) -> Column:
    """True when non-empty raw text failed conversion and was stored as NULL."""
    return ~is_empty(raw) & convert(raw, spec).isNull()


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(c)


def date_key(ts: Column) -> Column:
    """``yyyymmdd`` as an int; NULL stays NULL."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast(T.IntegerType())


def month_name(d: Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name (``Friday``)."""
    return F.date_format(d, "EEEE")


def exact_mean(c: Column, scale: int, input_scale: int = 0) -> Column:
    """Mean of the non-NULL values as an exact decimal, rounded half away from zero.

    The sum is divided by the count in decimal arithmetic (at least 18
    fractional digits), and rounded once, so no binary floating point touches
    the result.  An empty group gives NULL.
    """
    total = F.sum(c).cast(T.DecimalType(20 + input_scale, input_scale))
    count = F.count(c).cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(total, count), scale)


def exact_ratio(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` exactly, rounded half away from zero."""
    num = (numerator.cast(T.DecimalType(20, 0)) * F.lit(factor))
    return F.round(F.try_divide(num, denominator.cast(T.DecimalType(20, 0))), scale)


def ci_ai(c: Column) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(c, CI_AI)
