"""Joins and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from client_marts.functions.expressions import exact_mean
from client_marts.operators.windows import TOTAL_TYPE


def enrich(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Attach ``right``'s columns to ``left`` by an equi-join (left outer by default).

    Null keys never match and repeated keys on the right multiply rows.  No
    strategy is forced: adaptive execution picks broadcast or sort-merge from
    the measured sizes and splits skewed partitions.
    """
    return left.join(right, on=on, how=how)


def period_totals(client_revenue: DataFrame, keys: Sequence[str] = ("client_id", "reporting_date"),
                  value: str = "revenue", alias: str = "total_revenue") -> DataFrame:
    """Exact sum of ``value`` per key; null values skipped, all-null groups null.

    Null keys form their own groups.  The aggregate runs as a partial sum per
    input partition before the shuffle, so a client holding a large share of
    the rows sends only one partial row per partition and month.
    """
    return (client_revenue.groupBy(*keys)
            .agg(F.sum(value).cast(TOTAL_TYPE).alias(alias)))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Unweighted mean of the non-null values per key, as a double."""
    return df.groupBy(*keys).agg(exact_mean(value).alias(alias))


def collapse_max(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per key, each column's maximum taken separately."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in cols])


def expand_counts(df: DataFrame, count_col: str, chunk: int = 65_536,
                  spread: int | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (a null or zero count keeps it once).

    Counts above ``chunk`` are cut into chunks.  The compact rows are dealt over ``spread`` partitions
    (by default the session's) before they are repeated, so a key with a huge count is generated by many
    tasks instead of one.
    """
    spread = spread or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.greatest(F.coalesce(F.col(count_col), F.lit(1)), F.lit(1)).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))
    pieces = (df.withColumn("_n", n)
              .withColumn("_chunk", F.explode(chunks))
              .withColumn("_size", F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk))
              .repartition(spread, "_chunk", *df.columns))
    out = pieces.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return out.drop("_n", "_chunk", "_size", "_copy")


def select_run(df: DataFrame, **ids) -> DataFrame:
    """Rows of one run: every keyword is a column that must equal its value.

    ``select_run(scores, sample_id=1, model_id=2)``; a None value keeps every run.
    """
    for col, value in ids.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def active_history(rows: DataFrame, population: DataFrame, key: str = "client_id",
                   date_col: str = "reporting_date") -> DataFrame:
    """The whole history in ``rows`` of the keys present at ``population``'s latest date.

    A left semi-join: each row is kept once, whatever the number of matches.
    """
    latest_date = population.select(F.max(date_col)).scalar()
    present = population.where(F.col(date_col) == latest_date).select(key).distinct()
    return rows.join(present, key, "left_semi")


def carry_forward(rows: DataFrame, attrs: DataFrame, anchor, key: str = "client_id",
                  date_col: str = "reporting_date") -> DataFrame:
    """Give every row the distinct attribute values its key had exactly at ``anchor``.

    This is not an as-of join: a key without a row dated exactly ``anchor``
    gets nulls, even if it has earlier rows.  Several values multiply rows.
    """
    snapshot = attrs.where(F.col(date_col) == anchor).drop(date_col).distinct()
    return rows.join(snapshot, key, "left")
