"""Approximate aggregates with stated error bounds, and exact heavy-hitter shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the distinct non-null values of ``col``."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Greenwald-Khanna quantile estimates of ``col``; each returned value occurs in the data."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, key: str, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with their exact share.

    Counting per key is an aggregate with a map-side partial step, so a key
    holding a third of the rows costs one partial row per input partition.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n").cast("double") / total.cast("double")
    return counts.select(key, share.alias("row_share_estimate")).where(F.col("row_share_estimate") >= threshold)
