"""The building steps of the marts as runnable jobs over the whole input tables.

Each job takes ``(spark, data_dir)`` and returns the output of one step as the
marts use it, so an analyst can inspect, for example, exactly which rows the
forecast half of the timeline receives from the last actual month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.functions.expressions import STATE_ID_RANGE, ZIP_ID_RANGE, indicator, synthetic_id
from client_marts.operators import periods
from client_marts.operators.features import category_values
from client_marts.operators.relational import (
    active_history, carry_forward, enrich, expand_counts, mean_by, select_run)
from client_marts.plans import marts
from client_marts.sources.readers import read_input

KEY = ["client_id", "reporting_date"]


def filter_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows of sample 1 and model 2 (the run filter)."""
    return select_run(read_input(spark, data_dir, "scores"), sample_id=1, model_id=2)


def split_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV rows labelled exactly as actual or forecast, with the half each belongs to."""
    clv = read_input(spark, data_dir, "clv_projection")
    actual, forecast = periods.split_observations(clv)
    return actual.withColumn("half", F.lit("actual")).unionByName(forecast.withColumn("half", F.lit("forecast")))


def filter_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows at the feed's global latest month."""
    return periods.at_latest(read_input(spark, data_dir, "client_revenue"))


def filter_at_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV rows dated exactly at ``t0``, whatever their label."""
    clv = read_input(spark, data_dir, "clv_projection")
    return periods.at_anchor(clv, periods.last_actual_date(clv))


def split_at_forecast_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV rows tagged as before or on-or-after the first forecast month."""
    clv = read_input(spark, data_dir, "clv_projection")
    before, after = periods.split_at(clv, periods.forecast_start(clv))
    return before.withColumn("half", F.lit("before")).unionByName(after.withColumn("half", F.lit("after")))


def filter_trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows from the latest month minus 12 calendar months to it, both included."""
    revenue = read_input(spark, data_dir, "client_revenue")
    return periods.trailing_months(revenue, periods.revenue_date(revenue), 12)


def join_same_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV rows with the business segments of the same client and month."""
    clv, business = (read_input(spark, data_dir, t) for t in ("clv_projection", "business_segment"))
    return enrich(clv, business.select(*KEY, "business_segment_id"), KEY)


def join_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast-half CLV rows with the business segments their client had exactly at ``t0``."""
    clv, business = (read_input(spark, data_dir, t) for t in ("clv_projection", "business_segment"))
    after = periods.split_at(clv, periods.forecast_start(clv))[1]
    return carry_forward(after, business.select(*KEY, "business_segment_id"), periods.last_actual_date(clv))


def join_expand_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV rows at ``t0`` repeated once per revenue row of the client that month, with its product."""
    clv, revenue = (read_input(spark, data_dir, t) for t in ("clv_projection", "client_revenue"))
    t0 = periods.last_actual_date(clv)
    counts = (periods.at_anchor(revenue, t0).groupBy(*KEY, "product_id")
              .agg(F.count(F.lit(1)).alias("_rows")))
    rows = periods.at_anchor(clv, t0).select(*KEY, "micro_segment_id", "current_clv")
    return expand_counts(enrich(rows, counts, KEY), "_rows").drop("_rows")


def semi_join_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full sample-1 score history of the clients scored at the latest scoring date."""
    sample = select_run(read_input(spark, data_dir, "scores"), sample_id=1)
    return active_history(sample, sample)


def agg_cohort_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CLV per delivered cohort over all actual rows."""
    actual = periods.split_observations(read_input(spark, data_dir, "clv_projection"))[0]
    return mean_by(actual, ["micro_segment_id"], "current_clv", "mean_clv")


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-segment rows with identical repeats removed."""
    return read_input(spark, data_dir, "business_segment").dropDuplicates()


def scalar_synthetic_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable placeholder state and ZIP ids of every client in the CLV table."""
    clients = read_input(spark, data_dir, "clv_projection").select("client_id").distinct()
    return clients.select("client_id", synthetic_id("client_id", "state", STATE_ID_RANGE).alias("state_id"),
                          synthetic_id("client_id", "zip", ZIP_ID_RANGE).alias("zip_id"))


def one_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revenue row with one 0/1 indicator column per product of the feed."""
    revenue = read_input(spark, data_dir, "client_revenue")
    values = category_values(revenue, "product_id")
    return revenue.select(*KEY, "product_id", *[indicator("product_id", v).alias(
        f"product_{'null' if v is None else v}") for v in values])


def join_horizon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four growth horizons of each current client side by side."""
    return marts.growth_flags(read_input(spark, data_dir, "client_revenue"))


def agg_pair_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transition probability per pair of cohorts over all campaigns."""
    return marts.cohort_transitions(read_input(spark, data_dir, "transition_matrix"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows of current clients under the names that the mart gives them."""
    return marts.churn_scores(read_input(spark, data_dir, "scores"))


def scalar_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue row with its exact profit."""
    return marts.product_revenue(*(read_input(spark, data_dir, t) for t in ("client_revenue", "product_dict")))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both halves of the CLV timeline in one table without repeated rows."""
    return marts.clv_timeline(*(read_input(spark, data_dir, t) for t in ("clv_projection", "business_segment", "segmentation")))
