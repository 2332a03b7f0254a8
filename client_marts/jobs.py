"""Runnable jobs: one function per published query, taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the inputs as ``<table>.parquet``.  Each job
reads and checks only the inputs it needs.  The nine mart jobs replace their
mart's table in the mart store under the session's warehouse and return the
table; analyses return lazy DataFrames; jobs that
keep state write under the warehouse and the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.functions.expressions import DEFAULT_MARGIN
from client_marts.operators import periods, sketches
from client_marts.operators.relational import select_run
from client_marts.plans import (
    actions, address, churn, clv, incremental, marts, models, pipeline, quality, revenue, segments)
from client_marts.session import location_tag, shared_dir, warehouse_dir
from client_marts.sources.readers import input_location, input_sizes, is_folder, read_input, read_inputs
from client_marts.sources.sinks import CatalogTableStore, ReleaseStore
from client_marts.streaming import revenue_stream


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    inputs = read_inputs(spark, data_dir, tables)
    return [inputs[t] for t in tables]


def mart_store(spark: SparkSession, data_dir: str) -> ReleaseStore:
    """The table store holding the nine marts built from ``data_dir``."""
    return ReleaseStore(spark, warehouse_dir(spark, "client_marts", "marts", location_tag(data_dir)))


def _replace_mart(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the new version of one mart's table and return that version."""
    release = mart_store(spark, data_dir).draft()
    table = release.write(name, df)
    release.publish()
    return table


# --------------------------------------------------------------------------- marts

def growth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth flags over 3, 6, 9 and 12 periods for clients with revenue in the latest month."""
    flags = marts.growth_flags(read_input(spark, data_dir, "client_revenue"))
    return _replace_mart(spark, data_dir, "growth_flags", flags)


def growth_flags_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth flags with calendar-month frames instead of row frames."""
    return marts.growth_flags(read_input(spark, data_dir, "client_revenue"), frame="calendar")


def cohort_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean campaign transition probability per cohort pair."""
    return _replace_mart(spark, data_dir, "cohort_transitions",
                         marts.cohort_transitions(read_input(spark, data_dir, "transition_matrix")))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn-score history of current clients, sample 1 and model 2."""
    return _replace_mart(spark, data_dir, "churn_scores", marts.churn_scores(read_input(spark, data_dir, "scores")))


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored churn flags for the rows of the churn-score mart."""
    return _replace_mart(spark, data_dir, "churn_flags", marts.churn_flags(read_input(spark, data_dir, "scores")))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue row with its product and a flat 30 percent profit."""
    rev, products = _read(spark, data_dir, "client_revenue", "product_dict")
    return _replace_mart(spark, data_dir, "product_revenue", marts.product_revenue(rev, products))


def clv_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV timeline with segments of segmentation run 1."""
    clv_rows, business, seg = _read(spark, data_dir, "clv_projection", "business_segment", "segmentation")
    return _replace_mart(spark, data_dir, "clv_timeline", marts.clv_timeline(clv_rows, business, seg, seg_id=1))


def clv_timeline_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV timeline matched against every segmentation run."""
    clv_rows, business, seg = _read(spark, data_dir, "clv_projection", "business_segment", "segmentation")
    return marts.clv_timeline(clv_rows, business, seg, seg_id=None)


def _snapshot(spark, data_dir, geo="address", collapse=False):
    clv_rows, business, seg, addresses, rev = _read(
        spark, data_dir, "clv_projection", "business_segment", "segmentation", "client_address",
        "client_revenue")
    return marts.client_snapshot(clv_rows, business, seg, addresses if geo == "address" else None, rev,
                                 seg_id=1, geo=geo, collapse=collapse)


def client_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients at the last actual CLV month with segments, address and product indicators."""
    return _replace_mart(spark, data_dir, "client_snapshot", _snapshot(spark, data_dir))


def client_snapshot_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client snapshot with one row per client-segment-address combination."""
    return _snapshot(spark, data_dir, collapse=True)


def client_snapshot_synthetic_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client snapshot with repeatable placeholder state and ZIP ids."""
    return _snapshot(spark, data_dir, geo="synthetic")


def cohort_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average client-month revenue per CLV cohort over the year to the latest revenue month."""
    rev, clv_rows, business, seg = _read(
        spark, data_dir, "client_revenue", "clv_projection", "business_segment", "segmentation")
    return _replace_mart(spark, data_dir, "cohort_avg_revenue",
                         marts.cohort_avg_revenue(marts.clv_timeline(clv_rows, business, seg), rev))


def cohort_avg_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average CLV per cohort at the latest revenue month."""
    rev, clv_rows, business, seg = _read(
        spark, data_dir, "client_revenue", "clv_projection", "business_segment", "segmentation")
    return _replace_mart(spark, data_dir, "cohort_avg_clv",
                         marts.cohort_avg_clv(marts.clv_timeline(clv_rows, business, seg), rev))


# --------------------------------------------------------------------------- building blocks

def anchor_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four anchor dates in one row."""
    rev, scores, clv_rows = _read(spark, data_dir, "client_revenue", "scores", "clv_projection")
    return periods.anchor_dates(rev, scores, clv_rows)


def period_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue total per client and month."""
    return marts.client_period_totals(read_input(spark, data_dir, "client_revenue"))


def period_revenue_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-month totals in client and date order, nulls first."""
    totals = marts.client_period_totals(read_input(spark, data_dir, "client_revenue"))
    return totals.orderBy(totals.client_id.asc_nulls_first(), totals.reporting_date.asc_nulls_first())


def revenue_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing and previous sums and flags at every client-month."""
    return marts.revenue_period_over_period(read_input(spark, data_dir, "client_revenue"))


def client_address_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest state and largest ZIP per client, taken separately."""
    return marts.client_address_max(read_input(spark, data_dir, "client_address"))


# --------------------------------------------------------------------------- revenue feed

def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product id in the revenue feed with its row count."""
    return revenue.distinct_products(read_input(spark, data_dir, "client_revenue"))


def revenue_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue feed with identical deliveries reduced to one copy."""
    return revenue.revenue_dedup(read_input(spark, data_dir, "client_revenue"))


def revenue_with_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue row with its product's reduced dictionary name."""
    rev, products = _read(spark, data_dir, "client_revenue", "product_dict")
    return revenue.revenue_with_product_name(rev, products)


def revenue_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check of the revenue feed."""
    rev, products = _read(spark, data_dir, "client_revenue", "product_dict")
    return revenue.revenue_quality_report(rev, products)


def late_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows and late revenue per reporting month (45-day lag)."""
    return revenue.late_revenue_rows(read_input(spark, data_dir, "client_revenue"))


def revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-month totals as known at the default cutoff."""
    return revenue.revenue_as_of(read_input(spark, data_dir, "client_revenue"))


def growth_flags_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth flags as a run at the default cutoff would have seen them."""
    return revenue.growth_flags_as_of(read_input(spark, data_dir, "client_revenue"))


def revenue_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, restated and repeated revenue per month between the runs of mid-June and mid-July 2024."""
    return revenue.revenue_run_reconciliation(read_input(spark, data_dir, "client_revenue"))


def revenue_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each account-month."""
    return revenue.revenue_latest_version(read_input(spark, data_dir, "client_revenue"))


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, clients and rows per product and month."""
    return revenue.product_monthly_revenue(read_input(spark, data_dir, "client_revenue"))


def product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the latest month's clients holding each product."""
    return revenue.product_penetration(read_input(spark, data_dir, "client_revenue"))


def product_cross_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients holding each pair of products in the latest month."""
    return revenue.product_cross_holding(read_input(spark, data_dir, "client_revenue"))


def client_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month, active months and lifetime revenue per client."""
    return revenue.client_tenure(read_input(spark, data_dir, "client_revenue"))


def client_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and lost clients per month."""
    return revenue.client_flow_monthly(read_input(spark, data_dir, "client_revenue"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of each first-revenue-month cohort k months later."""
    return revenue.retention_cohorts(read_input(spark, data_dir, "client_revenue"))


def yoy_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-month revenue against the same month a year earlier."""
    return revenue.yoy_revenue_growth(read_input(spark, data_dir, "client_revenue"))


def rolling_12m_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client revenue over the 12 calendar months ending at each of its months."""
    return revenue.rolling_12m_revenue(read_input(spark, data_dir, "client_revenue"))


def top_clients_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred clients with the most revenue over the last 12 months."""
    return revenue.top_clients_revenue(read_input(spark, data_dir, "client_revenue"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of last-12-month revenue from the top 1, 10 and 50 percent of clients."""
    return revenue.revenue_concentration(read_input(spark, data_dir, "client_revenue"))


# --------------------------------------------------------------------------- churn

def current_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients scored at the latest scoring date with the models that scored them."""
    return churn.current_clients(read_input(spark, data_dir, "scores"))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and churn rate per business segment and month."""
    scores, business = _read(spark, data_dir, "scores", "business_segment")
    return churn.churn_rate_by_segment(scores, business)


def churn_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every churn model."""
    return churn.churn_model_auc(read_input(spark, data_dir, "scores"))


def churn_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift per score decile of every model."""
    return churn.churn_score_deciles(read_input(spark, data_dir, "scores"))


def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month population stability index of every model's scores."""
    return churn.score_drift_psi(read_input(spark, data_dir, "scores"))


def score_model_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of models 1 and 2 per sample and month."""
    return churn.score_model_correlation(read_input(spark, data_dir, "scores"))


def churn_flags_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per CLV cohort and month."""
    scores, clv_rows = _read(spark, data_dir, "scores", "clv_projection")
    return churn.churn_flags_by_cohort(scores, clv_rows)


# --------------------------------------------------------------------------- CLV

def clv_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and CLV per cohort at the last actual month."""
    return clv.clv_cohort_summary(read_input(spark, data_dir, "clv_projection"))


def forecast_clv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast CLV per month and cohort."""
    return clv.forecast_clv_by_cohort(read_input(spark, data_dir, "clv_projection"))


def clv_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CLV from month to month, split into what moved it."""
    return clv.clv_change_drivers(read_input(spark, data_dir, "clv_drivers"))


def clv_change_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's CLV and cohort change over the year to the last actual month."""
    return clv.clv_change_12m(read_input(spark, data_dir, "clv_projection"))


def observed_cohort_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed month-to-month moves between CLV cohorts."""
    return clv.observed_cohort_transitions(read_input(spark, data_dir, "clv_projection"))


def revenue_by_cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and revenue per CLV cohort and month."""
    clv_rows, rev = _read(spark, data_dir, "clv_projection", "client_revenue")
    return clv.revenue_by_cohort_month(clv_rows, rev)


def cohort_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected clients per cohort over the next twelve transition steps."""
    clv_rows, matrix = _read(spark, data_dir, "clv_projection", "transition_matrix")
    return clv.cohort_projection(clv_rows, matrix)


def stationary_cohort_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run cohort shares implied by the pooled transition matrix."""
    return clv.stationary_cohort_mix(read_input(spark, data_dir, "transition_matrix"))


# --------------------------------------------------------------------------- segments and addresses

def business_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a client moved between business segments."""
    return segments.business_segment_changes(read_input(spark, data_dir, "business_segment"))


def segment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-months carrying more than one business segment."""
    return segments.segment_conflicts(read_input(spark, data_dir, "business_segment"))


def segmentation_run_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of segmentation runs 1 and 2."""
    return segments.segmentation_run_crosstab(read_input(spark, data_dir, "segmentation"))


def segment_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean activity and leading habit of every behavioural cluster."""
    return segments.segment_dictionary(*_read(spark, data_dir, "segmentation", "client_activity"))


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and share per business segment."""
    rev, business = _read(spark, data_dir, "client_revenue", "business_segment")
    return segments.segment_revenue_share(rev, business)


def growth_flags_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of growing clients per business segment and horizon."""
    rev, business = _read(spark, data_dir, "client_revenue", "business_segment")
    return segments.growth_flags_by_segment(rev, business)


def client_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address validity intervals per client."""
    return address.client_address_history(read_input(spark, data_dir, "client_address"))


# --------------------------------------------------------------------------- actions

def client_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the advisers' trigger table: months in which something about a client turned."""
    inputs = _read(spark, data_dir, "scores", "clv_projection", "business_segment", "client_revenue")
    return _replace_mart(spark, data_dir, "client_triggers", actions.client_triggers(*inputs).hint("rebalance"))


def next_best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three products to offer to each client with revenue in the latest month."""
    return actions.next_best_product(read_input(spark, data_dir, "client_revenue"))


def campaign_clv_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected CLV gain and rank of every campaign in every cohort."""
    return actions.campaign_clv_gain(*_read(spark, data_dir, "transition_matrix", "clv_projection"))


# --------------------------------------------------------------------------- inputs and sketches

def input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with revenue that the scores, segments and CLV rows of the monthly run cover, per month."""
    rev, scores, seg, business, clv_rows = _read(
        spark, data_dir, "client_revenue", "scores", "segmentation", "business_segment", "clv_projection")
    return quality.input_coverage(rev, {
        "scores": select_run(scores, sample_id=1, model_id=2), "segmentation": select_run(seg, seg_id=1),
        "business_segment": business, "clv_projection": clv_rows})


def input_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once in each input."""
    return quality.input_duplicate_report(read_inputs(spark, data_dir, keep_extra=True))


def clv_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored CLV label with counts and date range."""
    return quality.clv_label_report(read_input(spark, data_dir, "clv_projection"))


def approx_distinct_clients_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients with revenue per month."""
    rev = read_input(spark, data_dir, "client_revenue").where(F.col("reporting_date").isNotNull())
    return rev.groupBy("reporting_date").agg(
        sketches.approx_distinct("client_id").alias("clients_estimate"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row revenue per product."""
    rev = read_input(spark, data_dir, "client_revenue").where(F.col("revenue").isNotNull())
    out = rev.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), sketches.approx_quantiles("revenue", [0.5, 0.9, 0.99]).alias("q"))
    return out.select("product_id", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th score percentiles per sample, model and month."""
    scores = read_input(spark, data_dir, "scores").where(F.col("score").isNotNull())
    out = scores.groupBy("sample_id", "model_id", "reporting_date").agg(
        F.count(F.lit(1)).alias("rows"), sketches.approx_quantiles("score", [0.1, 0.5, 0.9]).alias("q"))
    return out.select("sample_id", "model_id", "reporting_date", "rows",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients holding at least 1 percent of all revenue rows."""
    return sketches.heavy_hitters(read_input(spark, data_dir, "client_revenue"), "client_id", 0.01)


# --------------------------------------------------------------------------- published tables and state

def _job_dirs(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    """Where a job publishes tables and keeps progress.

    Tables go under the warehouse, one folder per input location.  Progress
    belongs to a pair of source and published table, so its folder in the
    shared checkpoint location is keyed by both: a new target never resumes
    from progress that was made for another.
    """
    target = warehouse_dir(spark, "client_marts", job, location_tag(data_dir))
    progress = shared_dir(spark, "client_marts", job, location_tag(f"{data_dir}|{target}"))
    return target, progress


def read_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the eight inputs, check their declared columns and report row counts."""
    return input_sizes(read_inputs(spark, data_dir))


def publish_marts(spark: SparkSession, data_dir: str, locations: Mapping[str, str] | None = None,
                  sample_id: int = 1, seg_id: int = 1, model_id: int = 2, margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """The monthly run: build the nine marts, replace their tables, report row counts read back.

    ``locations`` names inputs stored elsewhere than in ``data_dir``; the ids choose the data sample,
    the clustering run and the churn model.
    """
    return pipeline.publish_marts(spark, read_inputs(spark, data_dir, locations=locations), mart_store(spark, data_dir),
                                  sample_id=sample_id, seg_id=seg_id, model_id=model_id, margin=margin)


def growth_flags_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the growth-flag table of the session's catalog twice and read it back by its name."""
    target, _ = _job_dirs(spark, "growth_flags_table_roundtrip", data_dir)
    flags = marts.growth_flags(read_input(spark, data_dir, "client_revenue"))
    store = CatalogTableStore(spark, f"client_marts_{location_tag(data_dir)}", target)
    return pipeline.replace_twice_and_read(flags, store, "growth_flags")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the inputs and main marts as views and answer an analyst question in SQL.

    The question: per CLV cohort at the latest revenue month, how many clients
    are in the growth-flag mart and how many of them grew over 3 periods.
    """
    inputs = read_inputs(spark, data_dir)
    timeline = marts.clv_timeline(inputs["clv_projection"], inputs["business_segment"], inputs["segmentation"])
    views = dict(inputs)
    views.update({"growth_flags": marts.growth_flags(inputs["client_revenue"]), "clv_timeline": timeline})
    pipeline.register_views(spark, views)
    return spark.sql(SQL_OVER_VIEWS_QUESTION)


SQL_OVER_VIEWS_QUESTION = """
SELECT t.clv_cohort, COUNT(DISTINCT g.client_id) AS clients,
       COUNT(DISTINCT CASE WHEN g.flag_3m = 1 THEN g.client_id END) AS growing_3m
FROM growth_flags g
JOIN clv_timeline t ON t.client_id = g.client_id AND t.reporting_date = g.reporting_date
GROUP BY t.clv_cohort
"""


def revenue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined revenue rows to their own tables; return the quarantined rows."""
    target, _ = _job_dirs(spark, "revenue_quarantine", data_dir)
    rev, products = _read(spark, data_dir, "client_revenue", "product_dict")
    clean, quarantined = revenue.revenue_quarantine(rev, products)
    release = ReleaseStore(spark, target).draft()
    release.write("clean", clean)
    rejected = release.write("quarantined", quarantined)
    release.publish()
    return rejected


def period_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily loads of the revenue feed into the stored totals."""
    target, _ = _job_dirs(spark, "period_totals_upsert", data_dir)
    table = incremental.RevenueTotals(spark, target)
    table.merge(read_input(spark, data_dir, "client_revenue"))
    return table.read()


def latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly score loads into the current-score table."""
    target, _ = _job_dirs(spark, "latest_score_upsert", data_dir)
    table = incremental.scores_table(spark, target)
    incremental.merge_score_loads(table, read_input(spark, data_dir, "scores"))
    return table.read()


def client_address_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge address changes into the current-address table and return it."""
    target, _ = _job_dirs(spark, "client_address_latest", data_dir)
    table = incremental.address_table(spark, target)
    incremental.merge_address_loads(table, read_input(spark, data_dir, "client_address"))
    return table.read().select(*address.ADDRESS_COLUMNS)


def _feed_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder and the file name pattern of the revenue feed, stored as one file or as a folder."""
    location = input_location(data_dir, "client_revenue")
    return (location, "*") if is_folder(spark, location) else tuple(location.rsplit("/", 1))


def period_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-month totals kept current by a stream over the revenue feed."""
    target, checkpoint = _job_dirs(spark, "period_totals_stream", data_dir)
    return revenue_stream.period_totals_stream(spark, *_feed_files(spark, data_dir), target, checkpoint)


def growth_flags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth flags kept current by a stream over the revenue feed."""
    target, checkpoint = _job_dirs(spark, "growth_flags_stream", data_dir)
    return revenue_stream.growth_flags_stream(spark, *_feed_files(spark, data_dir), target, checkpoint)


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-row counts per reporting month kept current by a stream over the revenue feed."""
    target, checkpoint = _job_dirs(spark, "late_rows_stream", data_dir)
    return revenue_stream.late_rows_stream(spark, *_feed_files(spark, data_dir), target, checkpoint)


# --------------------------------------------------------------------------- models

def churn_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic calibration of the production churn score, summarised per decile."""
    return models.churn_score_calibration(read_input(spark, data_dir, "scores"))


def churn_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the churn model from revenue, segments and activity; score every labelled client-month."""
    return models.churn_model_train(*_read(spark, data_dir, "client_revenue", "business_segment", "scores", "client_activity"))


def behavioral_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the behavioural segmentation by clustering what clients do."""
    return models.behavioral_clustering(*_read(spark, data_dir, "client_activity", "segmentation"))


def clv_projection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild CLV actuals, cohorts and a six-month forecast from margins and retention."""
    return models.clv_projection_model(*_read(spark, data_dir, "clv_drivers", "clv_projection"))


def client_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per current client."""
    scores, business, clv_rows, rev = _read(spark, data_dir, "scores", "business_segment", "clv_projection",
                                            "client_revenue")
    return churn.client_360(scores, business, clv_rows, rev)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-year revenue of current clients with a high churn score, per business segment."""
    scores, business, rev = _read(spark, data_dir, "scores", "business_segment", "client_revenue")
    return churn.revenue_at_risk(scores, business, rev)
