"""Column expressions shared by the marts.

Every function returns a native Spark ``Column``, so the work stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Flat profit margin applied to revenue.
DEFAULT_MARGIN = Decimal("0.3")

# Placeholder geography ranges: states 1..50 and ZIP codes 1..42999.
STATE_ID_RANGE = 50
ZIP_ID_RANGE = 42999


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growth_flag(diff: str | Column) -> Column:
    """1 when the difference is positive, 0 when zero or negative, null when null."""
    return (col_of(diff) > 0).cast("int")


def profit(revenue: str | Column, margin: Decimal = DEFAULT_MARGIN) -> Column:
    """Exact decimal profit: revenue times the margin, null when revenue is null.

    The margin is a decimal literal, so a ``decimal(18,2)`` revenue gives a
    ``decimal(20,3)`` profit with no floating-point rounding.
    """
    return col_of(revenue) * F.lit(Decimal(margin))


def month_number(date: str | Column) -> Column:
    """Months since year 0: ``year * 12 + month``; consecutive months differ by 1."""
    d = col_of(date)
    return F.year(d) * 12 + F.month(d)


def month_start(date: str | Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(col_of(date), "month")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (by month numbers)."""
    return month_number(later) - month_number(earlier)


def synthetic_id(key: str | Column, salt: str, n: int, seed: int = 0) -> Column:
    """A repeatable integer in ``1..n`` that depends on the key alone.

    The first eight hex digits of ``md5('<seed>:<salt>:<key>')`` are read as an
    unsigned integer and reduced modulo ``n``.  Unlike ``rand()``, the value does
    not depend on partitioning or reruns, and it spreads evenly over the range.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col_of(key).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (F.pmod(head, F.lit(n)) + 1).cast("int")


def indicator(c: str | Column, value) -> Column:
    """1 when the column equals ``value`` (null matching null), else 0."""
    return col_of(c).eqNullSafe(F.lit(value)).cast("int")


def utc_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp, independent of the session zone."""
    return F.unix_micros(col_of(ts))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(utc_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date: str | Column) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of ``date``."""
    return F.unix_date(col_of(date)).cast("long") * F.lit(MICROS_PER_DAY)


def exact_mean(value: str | Column) -> Column:
    """Mean of the non-null values as a double, null when there are none.

    Decimals are summed exactly before the single division, so the result does
    not depend on how rows were partitioned.
    """
    v = col_of(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def months_of_margin(retention: str | Column, months: int = 36, discount: float = 0.01) -> Column:
    """How many months' margin a client is worth: retention and discount compound over ``months``."""
    kept = col_of(retention).cast("double") / F.lit(1 + discount)
    return F.when(kept == 1, F.lit(float(months))).otherwise((1 - F.pow(kept, F.lit(months))) / (1 - kept))
