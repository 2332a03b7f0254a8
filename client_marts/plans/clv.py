"""Lifetime-value analyses: cohort summaries, observed moves and cohort projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from client_marts.functions.expressions import exact_mean, month_number, months_of_margin, safe_ratio
from client_marts.operators.periods import (
    at_anchor, last_actual_date, revenue_date, split_observations)
from client_marts.operators.relational import period_totals
from client_marts.operators.windows import TOTAL_TYPE
from client_marts.plans.marts import cohort_transitions

PROJECTION_STEPS = 12
# Repeated squaring of the step matrix: 2**STATIONARY_SQUARINGS steps.
STATIONARY_SQUARINGS = 24


def _cohort_stats(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count_distinct("client_id").alias("clients"),
        F.sum("current_clv").cast(TOTAL_TYPE).alias("total_clv"),
        exact_mean("current_clv").alias("avg_clv"))


def clv_cohort_summary(clv: DataFrame) -> DataFrame:
    """Clients, total, mean, min and max CLV per cohort at ``t0``."""
    rows = at_anchor(clv, last_actual_date(clv)).distinct().withColumnRenamed("micro_segment_id", "clv_cohort")
    out = rows.groupBy("clv_cohort").agg(
        F.count_distinct("client_id").alias("clients"),
        F.sum("current_clv").cast(TOTAL_TYPE).alias("total_clv"),
        exact_mean("current_clv").alias("avg_clv"),
        F.min("current_clv").alias("min_clv"), F.max("current_clv").alias("max_clv"))
    return out


def forecast_clv_by_cohort(clv: DataFrame) -> DataFrame:
    """Forecast CLV per month and cohort."""
    rows = split_observations(clv)[1].distinct().withColumnRenamed("micro_segment_id", "clv_cohort")
    return _cohort_stats(rows, ["reporting_date", "clv_cohort"])


def clv_change_12m(clv: DataFrame) -> DataFrame:
    """Change in CLV and cohort from 12 months before ``t0`` to ``t0`` per client."""
    actual = split_observations(clv)[0].distinct()
    t0 = last_actual_date(clv)
    now = at_anchor(actual, t0).select(
        "client_id", F.col("current_clv").alias("clv_t0"), F.col("micro_segment_id").alias("cohort_t0"))
    before = at_anchor(actual, F.add_months(t0, -12)).select(
        "client_id", F.col("current_clv").alias("clv_prior"), F.col("micro_segment_id").alias("cohort_prior"))
    out = before.join(now, "client_id")
    return out.select("client_id", "clv_prior", "clv_t0",
                      (F.col("clv_t0") - F.col("clv_prior")).alias("change"), "cohort_prior", "cohort_t0")


def observed_cohort_transitions(clv: DataFrame) -> DataFrame:
    """Empirical moves between cohorts over calendar-consecutive actual months."""
    rows = (split_observations(clv)[0].where(F.col("micro_segment_id").isNotNull())
            .select("client_id", month_number("reporting_date").alias("m"),
                    F.col("micro_segment_id").alias("cohort")).distinct())
    nxt = rows.select("client_id", (F.col("m") - 1).alias("m"), F.col("cohort").alias("cohort_to"))
    moves = rows.join(nxt, ["client_id", "m"]).select(F.col("cohort").alias("cohort_from"), "cohort_to")
    counts = moves.groupBy("cohort_from", "cohort_to").agg(F.count(F.lit(1)).alias("transitions"))
    per_from = Window.partitionBy("cohort_from")
    return counts.select("cohort_from", "cohort_to", "transitions",
                         safe_ratio(F.col("transitions"), F.sum("transitions").over(per_from)).alias("probability"))


def revenue_by_cohort_month(clv: DataFrame, client_revenue: DataFrame) -> DataFrame:
    """Clients and revenue per CLV cohort and month, up to the latest revenue month."""
    rows = (clv.where(F.col("reporting_date") <= revenue_date(client_revenue))
            .select("client_id", "reporting_date", F.col("micro_segment_id").alias("clv_cohort")).distinct())
    totals = period_totals(client_revenue.where(F.col("client_id").isNotNull()))
    joined = rows.join(totals, ["client_id", "reporting_date"], "left")
    return joined.groupBy("reporting_date", "clv_cohort").agg(
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct(F.when(F.col("total_revenue").isNotNull(), F.col("client_id"))).alias("clients_with_revenue"),
        F.sum("total_revenue").cast(TOTAL_TYPE).alias("revenue"))


def clv_change_drivers(clv_drivers: DataFrame) -> DataFrame:
    """Why total CLV moved from each date to the next: clients gained or lost, margin or retention.

    A client without a margin or a rate at a date counts as absent then.  For clients that are there at both,
    the change splits exactly: the margin's change at the mean worth of retention, and the other way round.
    """
    dates = clv_drivers.select("reporting_date").where("reporting_date is not null").distinct()
    dates = dates.withColumn("number", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("reporting_date")))  # a calendar
    known = (clv_drivers.where("monthly_margin is not null and retention_rate is not null").distinct().join(dates, "reporting_date")
             .select("client_id", "number", F.struct(F.col("monthly_margin").cast("double").alias("m"), months_of_margin("retention_rate").alias("a")).alias("worth")))
    # Every value closes its own date and opens the next.
    sides = known.select("client_id", "number", F.lit(None).cast(known.schema["worth"].dataType).alias("before"), F.col("worth").alias("now")).unionByName(
        known.select("client_id", (F.col("number") + 1).alias("number"), F.col("worth").alias("before"), F.lit(None).cast(known.schema["worth"].dataType).alias("now")))
    both = sides.groupBy("client_id", "number").agg(F.max("before").alias("before"), F.max("now").alias("now"))
    m0, a0, m1, a1 = (F.col(c) for c in ("before.m", "before.a", "now.m", "now.a"))
    kept = m0.isNotNull() & m1.isNotNull()
    effects = {"opening_clv": m0 * a0, "gained_clv": F.when(m0.isNull(), m1 * a1), "lost_clv": F.when(m1.isNull(), -m0 * a0),
               "margin_effect": F.when(kept, (m1 - m0) * (a0 + a1) / 2), "retention_effect": F.when(kept, (a1 - a0) * (m0 + m1) / 2),
               "closing_clv": m1 * a1}
    sums = both.groupBy("number").agg(*[F.sum(value).alias(name) for name, value in effects.items()])
    return (dates.where("number > 1").join(sums, "number", "left").na.fill(0.0, list(effects)).select("reporting_date", *effects))


# --------------------------------------------------------------------------- cohort dynamics

def _pooled_matrix(transition_matrix: DataFrame) -> DataFrame:
    """(cohort_from, cohort_to, p) with null means as 0."""
    pooled = cohort_transitions(transition_matrix)
    return pooled.select("cohort_from", "cohort_to", F.coalesce("probability", F.lit(0.0)).alias("p"))


def _sum(values) -> F.Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _dense(matrix: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """One row: the sorted ``cohorts``, the ``matrix`` as rows of doubles, and the ``start`` vector.

    Cohorts are a small fixed catalogue, so the matrix fits one row; absent entries are 0.
    """
    cells = matrix.where(F.col("cohort_from").isNotNull() & F.col("cohort_to").isNotNull())
    if start is not None:
        cells = cells.unionByName(start.select(F.col("cohort").alias("cohort_from"), F.lit(None).cast("int").alias("cohort_to"),
                                               F.col("value").alias("p")))
    cells = cells.agg(F.collect_list(F.struct("cohort_from", "cohort_to", "p")).alias("cells"))
    entry = lambda origin, target: _sum(F.transform(F.filter("cells", lambda c: (c.cohort_from == origin)
                                                             & c.cohort_to.eqNullSafe(target)), lambda c: c.p))
    found = F.flatten(F.transform("cells", lambda c: F.array(c.cohort_from, c.cohort_to)))
    return (cells.withColumn("cohorts", F.array_sort(F.array_distinct(F.array_compact(found))))
            .select("cohorts", F.transform("cohorts", lambda a: F.transform("cohorts", lambda b: entry(a, b))).alias("matrix"),
                    F.transform("cohorts", lambda a: entry(a, F.lit(None).cast("int"))).alias("start")))


def _moved(vector, matrix) -> F.Column:
    """A row vector times a square matrix."""
    return F.transform(vector, lambda _, to: _sum(F.zip_with(vector, matrix, lambda value, row: value * F.get(row, to))))


def cohort_projection(clv: DataFrame, transition_matrix: DataFrame, steps: int = PROJECTION_STEPS) -> DataFrame:
    """Expected clients per cohort after 0..``steps`` applications of the pooled matrix."""
    actual = split_observations(clv)[0]
    start = (at_anchor(actual, last_actual_date(clv)).where(F.col("micro_segment_id").isNotNull())
             .groupBy(F.col("micro_segment_id").alias("cohort"))
             .agg(F.count_distinct("client_id").cast("double").alias("value")))
    states = F.aggregate(F.array_repeat(F.lit(0), steps), F.array("start"),
                         lambda done, _: F.concat(done, F.array(_moved(F.element_at(done, -1), F.col("matrix")))))
    return (_dense(_pooled_matrix(transition_matrix), start)
            .select("cohorts", F.posexplode(states).alias("step", "state"))
            .select("step", F.explode(F.arrays_zip("cohorts", "state")).alias("of"))
            .select("step", F.col("of.cohorts").cast("int").alias("cohort"), F.col("of.state").alias("expected_clients")))


def stationary_cohort_mix(transition_matrix: DataFrame, squarings: int = STATIONARY_SQUARINGS) -> DataFrame:
    """Long-run cohort shares of the row-normalised pooled transition matrix.

    Rows summing to 0, and cohorts seen only as a destination, keep all their
    mass.  The shares are the limit of repeated steps from equal shares,
    reached by squaring the step matrix ``squarings`` times.
    """
    step = F.transform("matrix", lambda row, at: F.when(_sum(row) > 0, F.transform(row, lambda p: p / _sum(row)))
                       .otherwise(F.transform(row, lambda _, to: (to == at).cast("double"))))
    limit = F.aggregate(F.array_repeat(F.lit(0), squarings), F.col("step"),
                        lambda power, _: F.transform(power, lambda row: _moved(row, power)))
    return (_dense(_pooled_matrix(transition_matrix)).select("cohorts", step.alias("step"))
            .select("cohorts", limit.alias("limit"))
            .select("cohorts", _moved(F.transform("cohorts", lambda _: F.lit(1.0)), F.col("limit")).alias("mass"))
            .select(F.explode(F.arrays_zip("cohorts", "mass")).alias("of"), _sum("mass").alias("total"))
            .select(F.col("of.cohorts").cast("int").alias("cohort"), (F.col("of.mass") / F.col("total")).alias("share")))
