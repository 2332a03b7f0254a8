"""Input checks: sizes, repeated deliveries and CLV labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from client_marts.functions.expressions import safe_ratio
from client_marts.operators.periods import ACTUAL_LABEL, FORECAST_LABEL


def input_duplicate_report(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of every input.

    Each table is grouped by all of its columns once; the union of the eight
    one-row results runs as a single job.
    """
    parts = []
    for name, df in inputs.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clv_label_report(clv: DataFrame) -> DataFrame:
    """Every stored CLV label, untrimmed, with counts, date range and exactness."""
    out = clv.groupBy("observation_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("reporting_date").alias("first_date"), F.max("reporting_date").alias("last_date"))
    exact = F.coalesce(F.col("observation_type").isin(ACTUAL_LABEL, FORECAST_LABEL), F.lit(False))
    return out.select("observation_type", "row_count", "first_date", "last_date", exact.alias("exact"))


def input_coverage(client_revenue: DataFrame, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """How many of the clients with revenue in a month each input covers in that month.

    Every input gets a row for each revenue month from its own earliest date on, with zeros where it has
    no rows.  ``inactive_clients`` are in the input but have no revenue row in the month.
    """
    keys = ["client_id", "reporting_date"]
    active = client_revenue.where("client_id is not null").select(*keys, F.lit(1).alias("active")).distinct()
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("input_name"), *keys) for name, df in inputs.items()])
    starts = rows.groupBy("input_name").agg(F.min("reporting_date").alias("start"))
    months = client_revenue.where("reporting_date is not null").groupBy("reporting_date").agg(
        F.count_distinct("client_id").alias("active_clients"))
    grid = (months.withColumn("input_name", F.explode(F.array(*[F.lit(name) for name in inputs]))).join(starts, "input_name")
            .where("reporting_date >= start"))
    found = (rows.where("client_id is not null").distinct().join(active, keys, "left").groupBy("input_name", "reporting_date")
             .agg(F.count("active").alias("covered"), F.count_if(F.col("active").isNull()).alias("inactive")))
    out = grid.join(found, ["input_name", "reporting_date"], "left").na.fill(0, ["covered", "inactive"])
    return out.select("input_name", "reporting_date", "active_clients", F.col("covered").alias("covered_clients"),
                      F.col("inactive").alias("inactive_clients"), safe_ratio("covered", "active_clients").alias("coverage"))
