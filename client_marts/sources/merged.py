"""Tables kept current by merging rows into the parts of the table that they touch.

A table is stored in parts, such as one for each month.  A merge writes new versions of the parts that its
rows belong to and then switches all of them at once (``sources.sinks.ReleaseStore``): other parts keep
their files, a merge that was stopped has no effect, and whoever reads the old version is not disturbed.

No rows are skipped because something like them was merged before: every merge rule here gives the same
table when rows are applied again, so repeating a delivery is harmless and a late part of it is never lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from client_marts.sources.sinks import Release, ReleaseStore

#: Parts of a table that is divided by a hash of its key.
BUCKETS = 64


def month_part(date: str) -> Column:
    """The part of a row by its calendar month; rows without a date share one."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def bucket_part(key: str) -> Column:
    """The part of a row by a hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string")


class MergedTable:
    """The table ``name`` of ``store``, built by ``combine(stored, new_rows)`` for every part that rows touch.

    ``part`` must put all rows that a merge compares into the same part.
    """

    def __init__(self, store: ReleaseStore, name: str, schema: T.StructType, part: Column,
                 combine: Callable[[DataFrame, DataFrame], DataFrame]):
        self.store = store
        self.name = name
        self.schema = schema
        self.part = part
        self.combine = combine

    def parts(self) -> dict[str, str]:
        """Where the current version of every part lies."""
        start = f"{self.name}/"
        return {name.removeprefix(start): path for name, path in self.store.paths().items() if name.startswith(start)}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows, of all parts or of some."""
        held = self.parts()
        paths = list(held.values()) if parts is None else [held[part] for part in parts if part in held]
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def touched(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to."""
        return [row[0] for row in rows.select(self.part).distinct().collect()]

    def merge(self, rows: DataFrame, release: Release | None = None) -> None:
        """Merge ``rows``; with a ``release`` the change takes effect when that is published."""
        own = release or self.store.draft()
        rows.persist()  # rows may come from a micro-batch, which must run once
        try:
            touched = self.touched(rows)
            if not touched:
                return
            merged = self.combine(self.read(touched), rows).select(*self.schema.fieldNames())
            folder = f"{own.folder}/{self.name}"
            merged.withColumn("_part", self.part).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        finally:
            rows.unpersist()
        own.paths.update({f"{self.name}/{part}": f"{folder}/_part={part}" for part in touched})
        if release is None:
            own.publish()


def latest_by_key(keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
                  ) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: per key keep the row greatest in ``order`` (then the other columns).

    An older row never replaces a newer one, so batches may arrive in any order.
    """
    rest = [c for c in columns if c not in keys and c not in order]

    def combine(current: DataFrame, rows: DataFrame) -> DataFrame:
        both = current.select(*columns).unionByName(rows.select(*columns))
        best = both.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
        return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])
    return combine


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: the batch's rows replace the stored rows of the same key (null keys included).

    The batch must hold at most one row per key, as a streaming aggregation in
    update mode emits.
    """
    def combine(current: DataFrame, rows: DataFrame) -> DataFrame:
        changed = rows.select(*keys)
        match = [current[k].eqNullSafe(changed[k]) for k in keys]
        kept = current.join(changed, on=match, how="left_anti")
        return kept.unionByName(rows.select(*current.columns))
    return combine
