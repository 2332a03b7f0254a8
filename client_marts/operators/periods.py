"""Anchor dates and the date filters built on them.

Anchors are global minima or maxima.  They are returned as scalar-subquery
columns, so the marts stay lazy: Spark evaluates each anchor once, as a
partial aggregate per partition plus a single final value, with no driver
round trip while the plan is being built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTUAL_LABEL = "Historical"
FORECAST_LABEL = "Future"


def latest(df: DataFrame, date_col: str = "reporting_date") -> Column:
    """The latest non-null date of ``df`` as a scalar column (null if none)."""
    return df.select(F.max(date_col)).scalar()


def earliest(df: DataFrame, date_col: str = "reporting_date") -> Column:
    """The earliest non-null date of ``df`` as a scalar column (null if none)."""
    return df.select(F.min(date_col)).scalar()


def at_anchor(df: DataFrame, anchor: Column, date_col: str = "reporting_date") -> DataFrame:
    """Rows dated exactly at ``anchor``; a null anchor keeps nothing."""
    return df.where(F.col(date_col) == anchor)


def at_latest(df: DataFrame, date_col: str = "reporting_date") -> DataFrame:
    """Rows at the table's global latest date (not each key's latest)."""
    return at_anchor(df, latest(df, date_col), date_col)


def split_observations(clv: DataFrame, label_col: str = "observation_type"):
    """Actual and forecast rows, matched by exact, case-sensitive label."""
    return (clv.where(F.col(label_col) == F.lit(ACTUAL_LABEL)),
            clv.where(F.col(label_col) == F.lit(FORECAST_LABEL)))


def split_at(df: DataFrame, anchor: Column, date_col: str = "reporting_date"):
    """Rows before and on-or-after ``anchor``; a null anchor empties both halves."""
    d = F.col(date_col)
    return df.where(d < anchor), df.where(d >= anchor)


def trailing_months(df: DataFrame, anchor: Column, months: int = 12,
                    date_col: str = "reporting_date") -> DataFrame:
    """Rows dated from ``anchor`` minus ``months`` calendar months to ``anchor``, both included."""
    return df.where(F.col(date_col).between(F.add_months(anchor, -months), anchor))


def last_months(df: DataFrame, anchor: Column, months: int = 12,
                date_col: str = "reporting_date") -> DataFrame:
    """Rows in the ``months`` calendar months ending at ``anchor``'s month."""
    d = F.col(date_col)
    start = F.add_months(F.trunc(anchor, "month"), 1 - months)
    return df.where((d >= start) & (d <= F.last_day(anchor)))


def revenue_date(client_revenue: DataFrame) -> Column:
    """Latest revenue month."""
    return latest(client_revenue)


def score_date(scores: DataFrame, sample_id: int = 1) -> Column:
    """Latest scoring month within a sample, over all models."""
    return latest(scores.where(F.col("sample_id") == F.lit(sample_id)))


def last_actual_date(clv: DataFrame) -> Column:
    """``t0``: latest month labelled exactly as an actual in the CLV table."""
    return latest(split_observations(clv)[0])


def forecast_start(clv: DataFrame) -> Column:
    """Earliest month labelled exactly as a forecast in the CLV table."""
    return earliest(split_observations(clv)[1])


def anchor_dates(client_revenue: DataFrame, scores: DataFrame, clv: DataFrame,
                 sample_id: int = 1) -> DataFrame:
    """The four dates the marts treat as now, in one row; they are never merged.

    Each is a separate global aggregate: the revenue one carries the row and
    the other three are scalar subqueries evaluated once each.
    """
    return client_revenue.agg(F.max("reporting_date").alias("revenue_date")).select(
        "revenue_date",
        score_date(scores, sample_id).alias("score_date"),
        last_actual_date(clv).alias("t0"),
        forecast_start(clv).alias("forecast_start"),
    )
