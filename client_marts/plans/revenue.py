"""Revenue-feed analyses: deduplication, versions, lateness, products and clients."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from client_marts.functions.expressions import (
    DEFAULT_MARGIN, month_number, month_start, profit, safe_ratio, utc_micros, utc_midnight_micros)
from client_marts.operators.ordering import positions
from client_marts.operators.periods import at_anchor, last_months, revenue_date
from client_marts.operators.relational import period_totals
from client_marts.operators.windows import TOTAL_TYPE
from client_marts.plans import marts

REVENUE_COLUMNS = ["client_id", "account_id", "reporting_date", "product_id", "revenue", "loaded_at"]
DEFAULT_CUTOFF = dt.datetime(2024, 7, 15, tzinfo=dt.timezone.utc)
DEFAULT_LAG_DAYS = 45
EARLIER_RUN, LATER_RUN = (dt.datetime(2024, month, 15, tzinfo=dt.timezone.utc) for month in (6, 7))


# --------------------------------------------------------------------------- products

def distinct_products(client_revenue: DataFrame) -> DataFrame:
    """Every product id in the feed (null included) with its row count."""
    return client_revenue.groupBy("product_id").agg(F.count(F.lit(1)).alias("row_count"))


def product_names(product_dict: DataFrame) -> DataFrame:
    """One name per product id: without white space at its ends, non-null, smallest in binary order."""
    name = F.regexp_replace("product_name", r"(?U)^\s+|\s+$", "")
    return (product_dict.select("product_id", name.alias("product_name"))
            .where(F.col("product_name").isNotNull())
            .groupBy("product_id").agg(F.min("product_name").alias("product_name")))


def revenue_with_product_name(client_revenue: DataFrame, product_dict: DataFrame) -> DataFrame:
    """Each revenue row with its product's reduced name; row count unchanged."""
    return (client_revenue.join(product_names(product_dict), "product_id", "left")
            .select("client_id", "account_id", "reporting_date", "product_id", "revenue", "product_name"))


def product_monthly_revenue(client_revenue: DataFrame, margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """Revenue, profit, clients and rows per product and month."""
    out = client_revenue.groupBy("product_id", "reporting_date").agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.count_distinct("client_id").alias("clients"),
        F.count(F.lit(1)).alias("row_count"))
    return out.select("product_id", "reporting_date", "revenue", profit("revenue", margin).alias("profit"),
                      "clients", "row_count")


def product_penetration(client_revenue: DataFrame) -> DataFrame:
    """Share of the latest month's active clients that hold each product."""
    rows = at_anchor(client_revenue, revenue_date(client_revenue)).where(F.col("client_id").isNotNull())
    held = rows.select("client_id", "product_id").distinct()
    active = rows.select(F.count_distinct("client_id")).scalar()
    return (held.groupBy("product_id").agg(F.count(F.lit(1)).alias("clients"))
            .select("product_id", "clients", safe_ratio(F.col("clients"), active).alias("share")))


def product_cross_holding(client_revenue: DataFrame) -> DataFrame:
    """Clients holding each pair of products together in the latest month.

    Each client's holding is reduced to its sorted set of products, bounded by
    the product catalogue, and clients are counted per distinct holding.  Pairs
    are then generated from the few distinct holdings, not from every client,
    so the pair expansion never grows with the number of clients.
    """
    rows = (at_anchor(client_revenue, revenue_date(client_revenue))
            .where(F.col("client_id").isNotNull() & F.col("product_id").isNotNull()))
    holdings = (rows.groupBy("client_id").agg(F.array_sort(F.collect_set("product_id")).alias("held"))
                .groupBy("held").agg(F.count(F.lit(1)).alias("clients")))
    a = holdings.select("held", "clients", F.posexplode("held").alias("i", "product_a"))
    pairs = (a.select("clients", "product_a", "i",
                      F.posexplode("held").alias("j", "product_b"))
             .where(F.col("j") > F.col("i")))
    return pairs.groupBy("product_a", "product_b").agg(F.sum("clients").alias("clients"))


# --------------------------------------------------------------------------- feed quality

def revenue_dedup(client_revenue: DataFrame) -> DataFrame:
    """The feed with identical rows reduced to one copy."""
    return client_revenue.select(*REVENUE_COLUMNS).distinct()


def revenue_latest_version(client_revenue: DataFrame) -> DataFrame:
    """The latest delivered version of each account-month.

    The winner is the greatest (loaded_at, revenue, client_id, product_id), nulls
    lowest, found with a max over a struct: an aggregate with a map-side partial
    step, so a heavy account does not load one task with all of its rows.
    """
    best = F.max(F.struct("loaded_at", "revenue", "client_id", "product_id")).alias("best")
    out = client_revenue.groupBy("account_id", "reporting_date").agg(
        best, F.count_distinct("loaded_at").alias("versions"))
    return out.select("account_id", "reporting_date", "best.client_id", "best.product_id", "best.revenue",
                      "best.loaded_at", "versions")


def is_late(lag_days: int = DEFAULT_LAG_DAYS):
    """Loaded at or after midnight UTC of the next month's first day plus ``lag_days``."""
    due = F.date_add(F.add_months(month_start("reporting_date"), 1), lag_days)
    return utc_micros("loaded_at") >= utc_midnight_micros(due)


def late_revenue_rows(client_revenue: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Rows, late rows and late revenue per reporting month."""
    late = is_late(lag_days)
    return (client_revenue.where(F.col("reporting_date").isNotNull())
            .groupBy("reporting_date").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(late).alias("late_rows"),
                F.sum(F.when(late, F.col("revenue"))).cast(TOTAL_TYPE).alias("late_revenue")))


def as_utc(moment: dt.datetime) -> dt.datetime:
    """``moment`` with a time zone: UTC when it has none."""
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def loaded_by(client_revenue: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rows loaded at or before ``cutoff`` (UTC when naive)."""
    return client_revenue.where(F.col("loaded_at") <= F.lit(as_utc(cutoff)))


def revenue_as_of(client_revenue: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Client-month totals as known at ``cutoff``."""
    return period_totals(loaded_by(client_revenue, cutoff))


def growth_flags_as_of(client_revenue: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The growth-flag mart as a run at ``cutoff`` would have computed it."""
    return marts.growth_flags(loaded_by(client_revenue, cutoff))


def revenue_run_reconciliation(client_revenue: DataFrame, earlier: dt.datetime = EARLIER_RUN,
                               later: dt.datetime = LATER_RUN) -> DataFrame:
    """Why each month's revenue differs between two runs, with one cause for every row that only the later knows.

    ``repeated``: a copy of a row that is already counted.  ``restated``: the earlier run knew revenue of the
    same account and month.  ``new``: everything else.  Null revenue is 0, and the causes add up exactly.  Identical rows
    are counted first and account-months next, so no step gathers the rows of a month or an account.
    """
    known = F.coalesce(F.col("loaded_at") <= F.lit(as_utc(earlier)), F.lit(False))
    amount = F.coalesce("revenue", F.lit(0))
    copies = loaded_by(client_revenue, later).groupBy(*REVENUE_COLUMNS).agg(F.count("*").alias("copies"))
    sums = copies.groupBy("account_id", "reporting_date").agg(
        F.max(known).alias("was_known"),
        F.sum(F.when(known, amount * F.col("copies")).otherwise(0)).alias("earlier"),
        F.sum(F.when(known, 0).otherwise(amount)).alias("first"),
        F.sum(F.when(known, 0).otherwise(amount * (F.col("copies") - 1))).alias("repeated"))
    total = lambda value, name: F.sum(value).cast(TOTAL_TYPE).alias(name)
    return sums.groupBy("reporting_date").agg(
        total(F.col("earlier"), "revenue_earlier"), total(F.col("earlier") + F.col("first") + F.col("repeated"), "revenue_later"),
        total(F.when(F.col("was_known"), 0).otherwise(F.col("first")), "new_revenue"),
        total(F.when(F.col("was_known"), F.col("first")).otherwise(0), "restated_revenue"), total(F.col("repeated"), "repeated_revenue"))


QUALITY_CHECKS = ["null_client_id", "null_reporting_date", "not_month_start", "null_product_id",
                  "unknown_product", "null_revenue", "negative_revenue", "repeated_row"]


def _known_products(product_dict: DataFrame) -> DataFrame:
    ids = product_dict.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return ids.withColumn("_known", F.lit(True))


def revenue_quality_report(client_revenue: DataFrame, product_dict: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, with their share of all rows."""
    rows = client_revenue.select(*REVENUE_COLUMNS).join(_known_products(product_dict), "product_id", "left")
    d = F.col("reporting_date")
    counts = rows.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("client_id").isNull()).alias("null_client_id"),
        F.count_if(d.isNull()).alias("null_reporting_date"),
        F.count_if(d.isNotNull() & (F.dayofmonth(d) != 1)).alias("not_month_start"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_known").isNull()).alias("unknown_product"),
        F.count_if(F.col("revenue").isNull()).alias("null_revenue"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue"))
    copies = (client_revenue.groupBy(*REVENUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row")))
    wide = counts.select("*", copies.select("repeated_row").scalar().alias("repeated_row"))
    stacked = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in QUALITY_CHECKS)
    long = wide.selectExpr("all_rows", f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check_name, row_count)")
    return long.select("check_name", "row_count", safe_ratio("row_count", "all_rows").alias("share"))


def quarantine_reason():
    return (F.when(F.col("client_id").isNull(), F.lit("null_client_id"))
            .when(F.col("reporting_date").isNull(), F.lit("null_reporting_date"))
            .when(F.col("product_id").isNull() | F.col("_known").isNull(), F.lit("unknown_product")))


def revenue_quarantine(client_revenue: DataFrame, product_dict: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into clean rows and quarantined rows with a reason.

    Returns ``(clean, quarantined)``; together they are the input, each row once.
    """
    tagged = (client_revenue.select(*REVENUE_COLUMNS)
              .join(_known_products(product_dict), "product_id", "left")
              .withColumn("reason", quarantine_reason()))
    clean = tagged.where(F.col("reason").isNull()).select(*REVENUE_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*REVENUE_COLUMNS, "reason")
    return clean, quarantined


# --------------------------------------------------------------------------- client activity

def _active_rows(client_revenue: DataFrame) -> DataFrame:
    return client_revenue.where(F.col("client_id").isNotNull() & F.col("reporting_date").isNotNull())


def client_tenure(client_revenue: DataFrame) -> DataFrame:
    """First and last month, active months, span and lifetime revenue per client."""
    out = _active_rows(client_revenue).groupBy("client_id").agg(
        F.min("reporting_date").alias("first_date"),
        F.max("reporting_date").alias("last_date"),
        F.count_distinct("reporting_date").cast("int").alias("active_months"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"))
    span = (month_number("last_date") - month_number("first_date") + 1).cast("int")
    return out.select("client_id", "first_date", "last_date", "active_months", span.alias("span_months"),
                      "total_revenue")


def _client_months(client_revenue: DataFrame) -> DataFrame:
    """Distinct active (client, month number) pairs."""
    return _active_rows(client_revenue).select(
        "client_id", month_number("reporting_date").alias("m")).distinct()


def _month_calendar(client_revenue: DataFrame) -> DataFrame:
    """One row per calendar month from the first to the last in which a client has revenue rows."""
    bounds = _active_rows(client_revenue).agg(
        month_start(F.min("reporting_date")).alias("lo"), month_start(F.max("reporting_date")).alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("reporting_date"))
    return months.withColumn("m", month_number("reporting_date"))


def client_flow_monthly(client_revenue: DataFrame) -> DataFrame:
    """Active, new and lost clients per calendar month."""
    cm = _client_months(client_revenue)
    spans = cm.groupBy("client_id").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    active = cm.groupBy("m").agg(F.count(F.lit(1)).alias("active_clients"))
    new = spans.groupBy(F.col("first_m").alias("m")).agg(F.count(F.lit(1)).alias("new_clients"))
    lost = spans.groupBy((F.col("last_m") + 1).alias("m")).agg(F.count(F.lit(1)).alias("lost_clients"))
    cal = _month_calendar(client_revenue)
    out = cal.join(active, "m", "left").join(new, "m", "left").join(lost, "m", "left")
    return out.select("reporting_date",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("active_clients", "new_clients", "lost_clients")])


def retention_cohorts(client_revenue: DataFrame) -> DataFrame:
    """Share of each first-revenue-month cohort active exactly k months later."""
    cm = _client_months(client_revenue)
    first = cm.groupBy("client_id").agg(F.min("m").alias("cohort_m"))
    activity = cm.join(first, "client_id").select("cohort_m", (F.col("m") - F.col("cohort_m")).alias("k"))
    retained = activity.groupBy("cohort_m", "k").agg(F.count(F.lit(1)).alias("retained"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_m = _active_rows(client_revenue).select(F.max(month_number("reporting_date"))).scalar()
    grid = sizes.select("cohort_m", "cohort_size",
                        F.explode(F.sequence(F.lit(0), last_m - F.col("cohort_m"))).alias("k"))
    out = grid.join(retained, ["cohort_m", "k"], "left")
    cohort_month = F.make_date((F.col("cohort_m") - 1) / 12, (F.col("cohort_m") - 1) % 12 + 1, F.lit(1))
    return out.select(
        cohort_month.alias("cohort_month"), F.col("k").cast("int").alias("months_since"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        safe_ratio(F.coalesce("retained", F.lit(0)), "cohort_size").alias("retention"))


def _client_totals(client_revenue: DataFrame) -> DataFrame:
    return period_totals(_active_rows(client_revenue))


def yoy_revenue_growth(client_revenue: DataFrame) -> DataFrame:
    """Each client-month total against the client's total 12 calendar months earlier."""
    totals = _client_totals(client_revenue)
    prior = totals.select("client_id", F.col("reporting_date").alias("prior_date"),
                          F.col("total_revenue").alias("prior_year_revenue"))
    # Counting back from the later date, as 28 and 29 February have the same date a year after.
    out = (totals.withColumn("prior_date", F.add_months("reporting_date", -12))
           .join(prior, ["client_id", "prior_date"], "left"))
    growth = F.when(F.col("prior_year_revenue") != 0,
                    (F.col("total_revenue") - F.col("prior_year_revenue")).cast("double")
                    / F.abs(F.col("prior_year_revenue")).cast("double"))
    return out.select("client_id", "reporting_date", "total_revenue", "prior_year_revenue",
                      growth.alias("yoy_growth"))


def rolling_12m_revenue(client_revenue: DataFrame) -> DataFrame:
    """Each client's revenue over the 12 calendar months ending at every month it has a total.

    The 12-month frame is the difference of two cumulative month frames, so
    each row costs O(1) however long the client's history is.
    """
    totals = _client_totals(client_revenue)
    w = Window.partitionBy("client_id").orderBy(month_number("reporting_date"))
    upto = {k: w.rangeBetween(Window.unboundedPreceding, -k) for k in (0, 12)}
    value = F.coalesce(F.col("total_revenue"), F.lit(0))
    sums = {k: F.coalesce(F.sum(value).over(f), F.lit(0)) for k, f in upto.items()}
    filled = {k: F.coalesce(F.count("total_revenue").over(f), F.lit(0)) for k, f in upto.items()}
    rows = {k: F.coalesce(F.count(F.lit(1)).over(f), F.lit(0)) for k, f in upto.items()}
    rolling = F.when(filled[0] - filled[12] > 0, sums[0] - sums[12])
    return totals.select("client_id", "reporting_date", rolling.cast(TOTAL_TYPE).alias("rolling_12m"),
                         (rows[0] - rows[12]).cast("int").alias("months_present"))


def revenue_12m(client_revenue: DataFrame, keep_null: bool = False) -> DataFrame:
    """Per client, exact revenue over the 12 calendar months ending at ``revenue_date``.

    Clients whose revenue in that range is all null are left out unless ``keep_null``.
    """
    rows = last_months(client_revenue.where(F.col("client_id").isNotNull()), revenue_date(client_revenue), 12)
    out = rows.groupBy("client_id").agg(F.sum("revenue").cast(TOTAL_TYPE).alias("revenue_12m"))
    return out if keep_null else out.where(F.col("revenue_12m").isNotNull())


def top_clients_revenue(client_revenue: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients with the most revenue over the last 12 months, ranked.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    those small lists, so no task sorts all clients; the rank is then numbered
    over the ``k`` rows that remain, which is the only data in that window.
    """
    top = revenue_12m(client_revenue).orderBy(F.desc("revenue_12m"), F.asc("client_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue_12m"), F.asc("client_id")))
    return top.select(rank.cast("int").alias("rank"), "client_id", "revenue_12m")


def revenue_concentration(client_revenue: DataFrame, fractions=(0.01, 0.1, 0.5)) -> DataFrame:
    """Share of last-12-month revenue earned by the top 1, 10 and 50 percent of clients.

    The client count of each fraction is ``ceil(fraction * n)`` in exact decimal
    arithmetic, so 10 % of 30 clients is 3, never 4 from a floating-point excess.
    """
    clients = revenue_12m(client_revenue).withColumn("_all", F.lit(1))
    ranked = positions(clients, ["_all"], [F.desc("revenue_12m"), F.asc("client_id")])
    counted = ranked.withColumn("_n", clients.select(F.count(F.lit(1))).scalar())
    sums = counted.agg(
        F.coalesce(F.first("_n"), F.lit(0)).alias("n"), F.sum("revenue_12m").alias("total"),
        *[F.sum(F.when(F.col("position") <= F.ceil(F.lit(Decimal(str(f))) * F.col("_n")), F.col("revenue_12m")))
          .alias(f"top_{i}") for i, f in enumerate(fractions)])
    rows = ", ".join(f"CAST({f} AS DOUBLE), CAST(ceil({f} * n) AS BIGINT), top_{i}" for i, f in enumerate(fractions))
    long = sums.selectExpr("total", f"stack({len(fractions)}, {rows}) AS (top_fraction, clients, top_sum)")
    share = F.when(F.col("total") != 0, F.col("top_sum").cast("double") / F.col("total").cast("double"))
    return long.select("top_fraction", "clients", share.alias("revenue_share"))
