"""Per-client period-over-period window sums.

All frames of all horizons share one partitioning and order (client, then
date), so Spark plans them over a single sort, with no self-joins between
horizons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from client_marts.functions.expressions import growth_flag, month_number

DEFAULT_HORIZONS = (3, 6, 9, 12)
TOTAL_TYPE = T.DecimalType(28, 2)


def _spec(key: str, date_col: str, frame: str):
    if frame == "rows":
        return Window.partitionBy(key).orderBy(date_col)
    if frame == "calendar":
        return Window.partitionBy(key).orderBy(month_number(date_col))
    raise ValueError(f"frame must be 'rows' or 'calendar', not {frame!r}")


def _row_frames(totals: DataFrame, key: str, date_col: str, value: str, horizons: Sequence[int]) -> DataFrame:
    """Row-frame sums from running totals: each frame is a difference of two prefix sums.

    A bounded sliding frame is re-aggregated by Spark every time it moves; the
    running sum and running count of non-null values are computed once per row
    and every frame sum becomes ``C[i] - C[i - h]``, exact for decimals.  A
    frame with no non-null value (or no row at all) is null, as with ``sum``.
    """
    order = Window.partitionBy(key).orderBy(date_col)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    base = totals.select(*[F.col(c) for c in totals.columns],
                         F.sum(F.coalesce(v, F.lit(0))).over(running).alias("_c"),
                         F.count(v).over(running).alias("_n"))
    cols = [F.col(c) for c in totals.columns]
    for h in horizons:
        c_h = F.lag("_c", h).over(order)
        n_h = F.lag("_n", h).over(order)
        c_2h = F.coalesce(F.lag("_c", 2 * h).over(order), F.lit(0))
        n_2h = F.coalesce(F.lag("_n", 2 * h).over(order), F.lit(0))
        trailing = F.when(F.col("_n") - F.coalesce(n_h, F.lit(0)) > 0, F.col("_c") - F.coalesce(c_h, F.lit(0)))
        previous = F.when(n_h - n_2h > 0, c_h - c_2h)
        cols += [trailing.cast(TOTAL_TYPE).alias(f"trailing_{h}"), previous.cast(TOTAL_TYPE).alias(f"previous_{h}")]
    return base.select(*cols)


def month_prefix_sums(value: str, key: str, date_col: str, offsets) -> dict[int, tuple]:
    """Per offset k: (sum, non-null count) of ``value`` over the key's months up to month - k.

    Each is an ``UNBOUNDED PRECEDING .. k PRECEDING`` range frame over month
    numbers, which Spark grows incrementally (no frame is re-added per row).
    A frame holding no month gives a null sum, returned as 0.
    """
    w = Window.partitionBy(key).orderBy(month_number(date_col))
    v = F.col(value)
    out = {}
    for k in sorted(set(offsets)):
        frame = w.rangeBetween(Window.unboundedPreceding, -k)
        out[k] = (F.coalesce(F.sum(F.coalesce(v, F.lit(0))).over(frame), F.lit(0)),
                  F.coalesce(F.count(v).over(frame), F.lit(0)))
    return out


def _calendar_frames(totals: DataFrame, key: str, date_col: str, value: str,
                     horizons: Sequence[int]) -> DataFrame:
    """Calendar-month frames as differences of cumulative month sums."""
    prefix = month_prefix_sums(value, key, date_col, [0, *horizons, *[2 * h for h in horizons]])
    cols = [F.col(c) for c in totals.columns]
    for h in horizons:
        (c0, n0), (ch, nh), (c2h, n2h) = prefix[0], prefix[h], prefix[2 * h]
        trailing = F.when(n0 - nh > 0, c0 - ch)
        previous = F.when(nh - n2h > 0, ch - c2h)
        cols += [trailing.cast(TOTAL_TYPE).alias(f"trailing_{h}"), previous.cast(TOTAL_TYPE).alias(f"previous_{h}")]
    return totals.select(*cols)


def period_over_period(totals: DataFrame, key: str = "client_id", date_col: str = "reporting_date",
                       value: str = "total_revenue", horizons: Sequence[int] = DEFAULT_HORIZONS,
                       frame: str = "rows") -> DataFrame:
    """Add ``trailing_h``, ``previous_h`` and ``flag_h`` for every horizon.

    ``totals`` must hold one row per key and date.  Missing periods are not
    filled: with ``frame='rows'`` a frame of h rows may span more than h
    months, with ``frame='calendar'`` a frame covers exactly h calendar months
    and may hold fewer rows.  All frames share one partitioning and order, so
    the plan has a single sort.
    """
    if frame == "rows":
        sums = _row_frames(totals, key, date_col, value, horizons)
    elif frame == "calendar":
        sums = _calendar_frames(totals, key, date_col, value, horizons)
    else:
        raise ValueError(f"frame must be 'rows' or 'calendar', not {frame!r}")
    out = [F.col(c) for c in totals.columns]
    for h in horizons:
        t, p = F.col(f"trailing_{h}"), F.col(f"previous_{h}")
        out += [t, p, growth_flag(t - p).alias(f"flag_{h}")]
    return sums.select(*out)
