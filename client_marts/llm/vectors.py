"""Columns of numeric vectors, and their rows as matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finite(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def scalar_type(df: DataFrame, column: str) -> str:
    """``long`` if the vectors in ``column`` hold integers, else ``double``."""
    return "long" if isinstance(df.schema[column].dataType.elementType, T.IntegralType) else "double"


def runs(*columns: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of every run of rows that are alike in all ``columns`` of integers."""
    values = [c.to_numpy(zero_copy_only=False) for c in columns]
    changes = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
    edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(values[0])]
    yield from ((a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of one length as rows of int64 or float64."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)
    return values.astype(np.int64 if values.dtype.kind == "i" else np.float64)
