"""Category discovery and indicator (one-hot) columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from client_marts.functions.expressions import indicator


def category_values(df: DataFrame, col: str) -> list:
    """The sorted distinct values of ``col`` (null last), fetched to the driver.

    Each value becomes an output column, so all of them must be known while the plan is built; the
    driver holds one value per column and nothing else.
    """
    rows = df.select(col).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda v: (v is None, v if v is not None else 0))


def indicator_name(prefix: str, value) -> str:
    return f"{prefix}{'null' if value is None else value}"


def one_hot(df: DataFrame, col: str, values: Sequence, prefix: str = "product_",
            drop: bool = True) -> DataFrame:
    """One integer 0/1 column per value (``<prefix>null`` for null), in the given order."""
    out = df.withColumns({indicator_name(prefix, v): indicator(col, v) for v in values})
    return out.drop(col) if drop else out
