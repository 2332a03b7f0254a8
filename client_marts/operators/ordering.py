"""Positions and running sums in a global order, without a single-task window.

A window with an ``ORDER BY`` but no (or a very coarse) ``PARTITION BY`` runs
in one task.  Here the rows are range-partitioned and sorted by Spark, each
range partition is summarised to one row per group, and the exclusive prefix of
those few summary rows is added back to the running values computed inside
each partition.  Every step is distributed; only the summary (one row per
partition and group) is broadcast, and its size is bounded by the partition
count times the number of groups that span partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from client_marts.session import checkpointed


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                   values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add, per group in the given total order, inclusive running sums of ``values``.

    ``values`` maps an output column name to the expression summed; pass
    ``F.lit(1)`` to get 1-based positions.  ``order_cols`` must make the order
    total within each group for the result to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(c) for c in group_cols]
    staged = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    ordered = (staged.repartitionByRange(n, *groups, *order_cols)
               .sortWithinPartitions(*groups, *order_cols)
               .withColumn("_part", F.spark_partition_id()))
    # Partition membership must not change between the two uses below, so the
    # ordered rows are written to the shared checkpoint folder once.
    ordered = checkpointed(ordered)

    sums = [F.sum(f"_v_{k}").alias(f"_s_{k}") for k in values]
    summary = ordered.groupBy("_part", *group_cols).agg(*sums)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        "_part", *group_cols,
        *[F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values])

    inside = (Window.partitionBy("_part", *groups).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ordered.withColumns({f"_r_{k}": F.sum(f"_v_{k}").over(inside) for k in values})
    # Group keys match null-safely, so a null group keeps its own offsets.
    joined = running.alias("r").join(
        F.broadcast(offsets).alias("o"),
        on=[F.col("r._part") == F.col("o._part"),
            *[F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in group_cols]],
        how="left").select("r.*", *[F.col(f"o._o_{k}") for k in values])
    out = joined.withColumns({k: F.col(f"_r_{k}") + F.col(f"_o_{k}") for k in values})
    drop = ["_part", *[f"_{p}_{k}" for k in values for p in ("v", "r", "o")]]
    return out.drop(*drop)


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
              name: str = "position") -> DataFrame:
    """1-based row position within each group in the given total order."""
    return running_totals(df, group_cols, order_cols, {name: F.lit(1).cast("long")})
