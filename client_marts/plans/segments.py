"""Segment analyses: run agreement, segment moves and conflicts, segment shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from client_marts.functions.expressions import safe_ratio
from client_marts.operators.periods import at_anchor, revenue_date
from client_marts.operators.relational import period_totals
from client_marts.operators.windows import DEFAULT_HORIZONS, TOTAL_TYPE
from client_marts.plans import marts
from client_marts.plans.churn import segments_at


def single_segment_months(business_segment: DataFrame) -> DataFrame:
    """(client, month, segment) for client-months with exactly one distinct non-null segment."""
    per_month = (business_segment.where(F.col("business_segment_id").isNotNull())
                 .groupBy("client_id", "reporting_date")
                 .agg(F.min("business_segment_id").alias("lo"), F.max("business_segment_id").alias("hi")))
    return per_month.where(F.col("lo") == F.col("hi")).select(
        "client_id", "reporting_date", F.col("lo").alias("segment"))


def business_segment_changes(business_segment: DataFrame) -> DataFrame:
    """Months in which a client's single segment differs from its previous single-segment month."""
    months = single_segment_months(business_segment)
    w = Window.partitionBy("client_id").orderBy("reporting_date")
    moved = months.withColumn("from_segment", F.lag("segment").over(w))
    return (moved.where(F.col("from_segment").isNotNull() & (F.col("from_segment") != F.col("segment")))
            .select("client_id", "reporting_date", "from_segment", F.col("segment").alias("to_segment")))


def segment_conflicts(business_segment: DataFrame) -> DataFrame:
    """Client-months carrying two or more distinct non-null segments.

    The list of segments per client-month is bounded by the segment catalogue.
    """
    out = business_segment.groupBy("client_id", "reporting_date").agg(
        F.array_sort(F.collect_set("business_segment_id")).alias("segments"),
        F.count(F.lit(1)).alias("row_count"))
    return out.where(F.size("segments") >= 2).select("client_id", "reporting_date", "segments", "row_count")


def segmentation_run_crosstab(segmentation: DataFrame, run_a: int = 1, run_b: int = 2) -> DataFrame:
    """How often run A's cluster meets run B's cluster on the same client-month."""
    single = (segmentation.where(F.col("cluster_id").isNotNull() & F.col("seg_id").isin(run_a, run_b))
              .groupBy("client_id", "reporting_date", "seg_id")
              .agg(F.min("cluster_id").alias("lo"), F.max("cluster_id").alias("hi"))
              .where(F.col("lo") == F.col("hi")))
    pairs = (single.groupBy("client_id", "reporting_date").agg(
        F.max(F.when(F.col("seg_id") == run_a, F.col("lo"))).alias("cluster_a"),
        F.max(F.when(F.col("seg_id") == run_b, F.col("lo"))).alias("cluster_b"))
        .where(F.col("cluster_a").isNotNull() & F.col("cluster_b").isNotNull()))
    counts = pairs.groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("client_dates"))
    total = pairs.select(F.count(F.lit(1))).scalar()
    return counts.select("cluster_a", "cluster_b", "client_dates", safe_ratio("client_dates", total).alias("share"))


def adjusted_rand_index(assigned: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """One row, (client_dates, agreement): how far two runs put the same client-months together.

    1 means the same groups under any numbers, about 0 as much as by chance.  Null without two
    client-months that both runs assigned, or if either run has a single group or only groups of one.
    """
    pairs = lambda count: F.sum(F.col(count) * (F.col(count) - 1) / 2)
    cells = segmentation_run_crosstab(assigned, run_a, run_b)
    sums = [cells.agg(F.sum("client_dates").alias("client_dates"), pairs("client_dates").alias("both"))]
    sums += [cells.groupBy(f"cluster_{run}").agg(F.sum("client_dates").alias("n")).agg(pairs("n").alias(run)) for run in ("a", "b")]
    row = sums[0].select("client_dates", "both", sums[1].scalar().alias("a"), sums[2].scalar().alias("b"))
    chance = F.try_divide(F.col("a") * F.col("b"), F.col("client_dates").cast("double") * (F.col("client_dates") - 1) / 2)
    return row.select("client_dates", F.try_divide(F.col("both") - chance, (F.col("a") + F.col("b")) / 2 - chance).alias("agreement"))


HABITS = ["app_logins", "branch_visits", "card_payments", "cash_withdrawals", "transfers"]


def segment_dictionary(segmentation: DataFrame, client_activity: DataFrame) -> DataFrame:
    """What each behavioural cluster of each run stands for: its size and what its clients do in a month.

    ``leading_activity`` is the habit whose mean exceeds that of the whole run the most, as a multiple;
    ties go to the first name, and it is null for clusters that exceed the run in nothing.
    """
    measures = {**{name: name for name in HABITS}, "complaints": "complaints", "balance": "average_balance"}
    keys = ["client_id", "reporting_date"]
    months = segmentation.where(F.col("cluster_id").isNotNull()).select("seg_id", "cluster_id", *keys).distinct()
    sums = months.join(client_activity.select(*keys, *measures.values()).distinct(), keys, "left").groupBy("seg_id", "cluster_id").agg(
        F.count_distinct(*keys).alias("client_months"),
        *[f(column).alias(f"{kind}_{name}") for name, column in measures.items() for kind, f in (("sum", F.sum), ("n", F.count))])
    run = Window.partitionBy("seg_id")  # one row for each cluster
    mean = lambda name: safe_ratio(f"sum_{name}", f"n_{name}")
    of_run = lambda name: safe_ratio(F.sum(f"sum_{name}").over(run), F.sum(f"n_{name}").over(run))
    multiples = F.array(*[F.struct((-F.try_divide(F.round(mean(name), 12), F.round(of_run(name), 12))).alias("multiple"), F.lit(name).alias("name")) for name in HABITS])
    rated = sums.withColumn("multiples", multiples).withColumn("leading", F.array_min(F.filter("multiples", lambda x: x["multiple"] < -1)))
    order = ["app_logins", "card_payments", "transfers", "cash_withdrawals", "branch_visits", "complaints", "balance"]
    return rated.select("seg_id", "cluster_id", "client_months", safe_ratio("client_months", F.sum("client_months").over(run)).alias("share"),
                        *[mean(name).alias(f"avg_{name}") for name in order], F.col("leading.name").alias("leading_activity"))


def segment_revenue_share(client_revenue: DataFrame, business_segment: DataFrame) -> DataFrame:
    """Monthly revenue per business segment and its share of the month's revenue."""
    totals = period_totals(client_revenue.where(
        F.col("client_id").isNotNull() & F.col("reporting_date").isNotNull()))
    joined = totals.join(segments_at(business_segment), ["client_id", "reporting_date"], "left")
    out = joined.groupBy("reporting_date", "business_segment_id").agg(
        F.count_distinct("client_id").alias("clients"),
        F.sum("total_revenue").cast(TOTAL_TYPE).alias("revenue"))
    month = totals.groupBy("reporting_date").agg(F.sum("total_revenue").alias("_month"))
    return out.join(month, "reporting_date", "left").select(
        "reporting_date", "business_segment_id", "clients", "revenue",
        safe_ratio("revenue", "_month").alias("share"))


def growth_flags_by_segment(client_revenue: DataFrame, business_segment: DataFrame,
                            horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Share of growing clients per business segment and horizon at ``revenue_date``."""
    flags = marts.growth_flags(client_revenue, horizons)
    segs = at_anchor(segments_at(business_segment), revenue_date(client_revenue)).drop("reporting_date")
    joined = flags.join(segs, "client_id", "left")
    pairs = ", ".join(f"{h}, flag_{h}m" for h in horizons)
    long = joined.selectExpr("business_segment_id", f"stack({len(horizons)}, {pairs}) AS (horizon, flag)")
    out = long.groupBy("business_segment_id", "horizon").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("flag") == 1).alias("growing"),
        F.count_if(F.col("flag") == 0).alias("not_growing"),
        F.count_if(F.col("flag").isNull()).alias("unknown"))
    share = safe_ratio(F.col("growing"), F.col("growing") + F.col("not_growing"))
    return out.select("business_segment_id", F.col("horizon").cast("int").alias("horizon"), "clients",
                      "growing", "not_growing", "unknown", share.alias("growth_share"))
