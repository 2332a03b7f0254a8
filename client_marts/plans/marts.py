"""The nine dashboard marts, each a DataFrame-in, DataFrame-out function.

Anchors ("now") are computed four separate ways and never merged:

* ``revenue_date``   - latest month of the revenue feed (growth flags, cohort averages);
* ``score_date``     - latest scoring month of the sample (churn marts);
* ``t0``             - latest month labelled exactly ``Historical`` (timeline, snapshot);
* ``forecast_start`` - earliest month labelled exactly ``Future`` (timeline).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from client_marts.functions.expressions import (
    DEFAULT_MARGIN, STATE_ID_RANGE, ZIP_ID_RANGE, exact_mean, indicator, month_number, profit,
    synthetic_id)
from client_marts.operators.features import category_values, indicator_name, one_hot
from client_marts.operators.periods import (
    at_anchor, forecast_start, last_actual_date, revenue_date, score_date, split_at, trailing_months)
from client_marts.operators.relational import (
    active_history, carry_forward, collapse_max, enrich, expand_counts, mean_by, period_totals, select_run)
from client_marts.operators.windows import DEFAULT_HORIZONS, period_over_period

KEY = ["client_id", "reporting_date"]


# --------------------------------------------------------------------------- growth flags

def client_period_totals(client_revenue: DataFrame) -> DataFrame:
    """Exact revenue total per client and month over all products and rows."""
    return period_totals(client_revenue)


def revenue_period_over_period(client_revenue: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS,
                               frame: str = "rows") -> DataFrame:
    """Trailing and previous sums and growth flags at every client-month.

    Rows with a null month are left out; a null client is one client.
    """
    totals = client_period_totals(client_revenue.where(F.col("reporting_date").isNotNull()))
    return period_over_period(totals, horizons=horizons, frame=frame)


def growth_flags(client_revenue: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS,
                 frame: str = "rows") -> DataFrame:
    """Did each current client's revenue grow over the last 3, 6, 9 and 12 periods?

    One row per client with a total at ``revenue_date``.  ``frame='rows'``
    counts periods as rows of the client's history (gaps are not filled);
    ``frame='calendar'`` counts calendar months.  The flag is computed over the
    whole history and filtered to ``revenue_date`` afterwards, because a filter
    below the window would cut the frames short.
    """
    anchor = revenue_date(client_revenue)
    rows = client_revenue.where(F.col("reporting_date").isNotNull())
    if frame == "calendar":
        # Calendar frames reach back at most 2 * h - 1 months from the anchor,
        # so older months cannot change any flag and are pruned before the sort.
        reach = 2 * max(horizons) - 1
        rows = rows.where(F.col("reporting_date") >= F.add_months(F.trunc(anchor, "month"), -reach))
    totals = client_period_totals(rows)
    flags = period_over_period(totals, horizons=horizons, frame=frame)
    return at_anchor(flags, anchor).select(
        "client_id", "reporting_date", F.col("total_revenue").alias("sum_revenue"),
        *[F.col(f"flag_{h}").alias(f"flag_{h}m") for h in horizons])


# --------------------------------------------------------------------------- transitions

def cohort_transitions(transition_matrix: DataFrame) -> DataFrame:
    """Unweighted mean ``probability_before`` per cohort pair over all campaigns."""
    return mean_by(transition_matrix, ["cohort_from", "cohort_to"], "probability_before", "probability")


# --------------------------------------------------------------------------- churn

def current_client_ids(scores: DataFrame, sample_id: int = 1) -> DataFrame:
    """Distinct clients with any row of the sample, any model, at ``score_date``."""
    sample = select_run(scores, sample_id=sample_id)
    return at_anchor(sample, score_date(scores, sample_id)).select("client_id").distinct()


def current_client_rows(scores: DataFrame, sample_id: int = 1, model_id: int = 2) -> DataFrame:
    """The whole history, for one sample and model, of the current clients.

    Current means scored by any model of the sample at ``score_date``; the model
    filter applies only to the rows returned.  Repeated rows are kept.
    """
    sample = select_run(scores, sample_id=sample_id)
    return active_history(select_run(sample, model_id=model_id), sample)


def churn_scores(scores: DataFrame, sample_id: int = 1, model_id: int = 2) -> DataFrame:
    """Churn-score history of current clients for one sample and model."""
    return current_client_rows(scores, sample_id, model_id).select(
        "client_id", "reporting_date", "model_id", F.col("score").alias("churn_score"))


def churn_flags(scores: DataFrame, sample_id: int = 1, model_id: int = 2) -> DataFrame:
    """The stored churn flag for the rows of ``churn_scores``; no threshold is applied."""
    return current_client_rows(scores, sample_id, model_id).select(
        "client_id", "reporting_date", F.col("flag").alias("churn_flag"))


# --------------------------------------------------------------------------- products

def product_revenue(client_revenue: DataFrame, product_dict: DataFrame | None = None,
                    margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """Each revenue row with its product id and exact profit at a flat margin.

    The product dictionary neither adds nor removes rows and its names reach no
    column, so it is not joined at all; ``product`` is the row's own id, also
    when the dictionary lacks it.
    """
    return client_revenue.select(
        "client_id", "reporting_date", F.col("product_id").alias("product"), "revenue",
        profit("revenue", margin).alias("profit"))


# --------------------------------------------------------------------------- CLV timeline

TIMELINE_COLUMNS = ["client_id", "reporting_date", "clv_cohort", "clv", "business_segment_id",
                    "behavioral_segment"]


def segmentation_run(segmentation: DataFrame, seg_id: int | None) -> DataFrame:
    """Rows of one clustering run, or of every run when ``seg_id`` is None."""
    return select_run(segmentation, seg_id=seg_id)


def clv_timeline(clv_projection: DataFrame, business_segment: DataFrame, segmentation: DataFrame,
                 seg_id: int | None = 1) -> DataFrame:
    """CLV per client and month with segments; forecast months reuse the ``t0`` segments.

    Rows before ``forecast_start`` take the segments of the same client and
    month; rows from it on take the distinct segments the client had exactly at
    ``t0`` (no as-of matching).  The two halves are united without duplicates.
    A null ``forecast_start`` empties the result.
    """
    start = forecast_start(clv_projection)
    t0 = last_actual_date(clv_projection)
    runs = segmentation_run(segmentation, seg_id)
    base = clv_projection.select(
        "client_id", "reporting_date", F.col("micro_segment_id").alias("clv_cohort"),
        F.col("current_clv").alias("clv"))
    business = business_segment.select("client_id", "reporting_date", "business_segment_id")
    behaviour = runs.select("client_id", "reporting_date", F.col("cluster_id").alias("behavioral_segment"))

    before, after = split_at(base, start)
    past = enrich(enrich(before, business, KEY), behaviour, KEY)
    future = carry_forward(carry_forward(after, business, t0), behaviour, t0)
    return past.select(*TIMELINE_COLUMNS).unionByName(future.select(*TIMELINE_COLUMNS)).distinct()


# --------------------------------------------------------------------------- client snapshot

SNAPSHOT_COLUMNS = ["client_id", "reporting_date", "clv_cohort", "clv", "behavioral_segment",
                    "business_segment_id", "state_id", "zip_id"]


def client_address_max(client_address: DataFrame) -> DataFrame:
    """One row per client: its largest state and largest ZIP, taken separately."""
    return collapse_max(client_address, "client_id", ["state_id", "zip_id"])


def product_columns(client_revenue: DataFrame) -> list:
    """Product ids that get an indicator column: every id in the feed, null last."""
    return category_values(client_revenue, "product_id")


def _snapshot_rows(clv_projection, business_segment, segmentation, client_address, seg_id, geo,
                   t0: Column) -> DataFrame:
    base = at_anchor(clv_projection, t0).select(
        "client_id", "reporting_date", F.col("micro_segment_id").alias("clv_cohort"),
        F.col("current_clv").alias("clv"))
    business = business_segment.select("client_id", "reporting_date", "business_segment_id")
    behaviour = segmentation_run(segmentation, seg_id).select(
        "client_id", "reporting_date", F.col("cluster_id").alias("behavioral_segment"))
    rows = enrich(enrich(base, business, KEY), behaviour, KEY)
    if geo == "address":
        rows = enrich(rows, client_address_max(client_address), "client_id")
    elif geo == "synthetic":
        rows = rows.withColumns({
            "state_id": synthetic_id("client_id", "state", STATE_ID_RANGE),
            "zip_id": synthetic_id("client_id", "zip", ZIP_ID_RANGE)})
    else:
        raise ValueError(f"geo must be 'address' or 'synthetic', not {geo!r}")
    return rows.select(*SNAPSHOT_COLUMNS)


def client_snapshot(clv_projection: DataFrame, business_segment: DataFrame, segmentation: DataFrame,
                    client_address: DataFrame | None, client_revenue: DataFrame, seg_id: int | None = 1,
                    geo: str = "address", collapse: bool = False,
                    products: Sequence | None = None) -> DataFrame:
    """Clients at ``t0`` with segments, geography and one indicator per product.

    Uncollapsed, each row is repeated once per revenue row of the client at
    ``t0`` (kept once, with a null product, when there is none).  The revenue is
    first counted per client, month and product, so the join stays small even
    for a client holding a large share of the feed, and the rows are then
    regenerated in chunks spread over many tasks.  ``collapse=True`` keeps one
    row per combination of the other columns with the maximum of each indicator.
    ``products`` fixes the indicator columns; by default they are discovered
    from the feed before any row is built.
    """
    t0 = last_actual_date(clv_projection)
    values = list(products) if products is not None else product_columns(client_revenue)
    rows = _snapshot_rows(clv_projection, business_segment, segmentation, client_address, seg_id, geo, t0)
    revenue_t0 = at_anchor(client_revenue, t0)
    indicators = [indicator_name("product_", v) for v in values]

    if not collapse:
        counts = revenue_t0.groupBy(*KEY, "product_id").agg(F.count(F.lit(1)).alias("_rows"))
        joined = enrich(rows, counts, KEY)
        expanded = expand_counts(joined, "_rows").drop("_rows")
        return one_hot(expanded, "product_id", values).select(*SNAPSHOT_COLUMNS, *indicators)

    held = revenue_t0.groupBy(*KEY).agg(
        *[F.max(indicator("product_id", v)).alias(n) for v, n in zip(values, indicators)])
    joined = enrich(rows, held, KEY)
    # A row without revenue keeps one copy with a null product.
    no_revenue = {n: F.coalesce(F.col(n), F.lit(1 if v is None else 0)) for v, n in zip(values, indicators)}
    joined = joined.withColumns(no_revenue)
    return (joined.groupBy(*SNAPSHOT_COLUMNS).agg(*[F.max(n).alias(n) for n in indicators])
            .select(*SNAPSHOT_COLUMNS, *indicators))


# --------------------------------------------------------------------------- cohort averages

def cohort_avg_revenue(timeline: DataFrame, client_revenue: DataFrame, months: int = 12) -> DataFrame:
    """Mean client-month revenue per CLV cohort over ``revenue_date`` minus ``months`` to it.

    Both ends are included.  Timeline rows without a revenue total are skipped,
    not counted as zero; each timeline row counts once.
    """
    anchor = revenue_date(client_revenue)
    rows = trailing_months(timeline, anchor, months)
    totals = client_period_totals(trailing_months(client_revenue, anchor, months))
    joined = enrich(rows.select("client_id", "reporting_date", "clv_cohort"), totals, KEY)
    return mean_by(joined, ["clv_cohort"], "total_revenue", "average_revenue").select(
        "average_revenue", "clv_cohort")


def cohort_avg_clv(timeline: DataFrame, client_revenue: DataFrame) -> DataFrame:
    """Mean CLV per cohort over the timeline rows dated exactly ``revenue_date``."""
    rows = at_anchor(timeline, revenue_date(client_revenue))
    return rows.groupBy("clv_cohort").agg(exact_mean("clv").alias("avg_clv"))
