"""Small-table builders for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from client_marts.sources.schema import schema_of

NOV = dt.date(2020, 11, 1)
DEC = dt.date(2020, 12, 1)
JAN = dt.date(2021, 1, 1)


def month(i: int) -> dt.date:
    """The first day of month ``i`` counted from January 2020 (0)."""
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[tuple]):
    """A DataFrame of input ``name`` from tuples in declared column order."""
    return spark.createDataFrame(rows, schema_of(name))


def loaded(day: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def revenue_rows(series: dict, last: int = 11, account_base: int = 1000) -> list[tuple]:
    """client_revenue rows: ``series`` maps a client to monthly amounts ending at month ``last``."""
    rows = []
    for client, (amounts, step) in series.items():
        start = last - step * (len(amounts) - 1)
        for k, amount in enumerate(amounts):
            d = month(start + step * k)
            rows.append((client, account_base + client, d, 1, money(amount), loaded(d)))
    return rows


def collect_sorted(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))
