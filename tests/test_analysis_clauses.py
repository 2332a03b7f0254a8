"""Clauses of single analyses on hand-sized tables with literal results."""

from __future__ import annotations

from decimal import Decimal

from client_marts.plans import churn, clv, revenue, segments
from tests.helpers import money, month, table


def feed(spark, *rows):
    values = ", ".join(f"({c}, {d}, {r})" for c, d, r in rows)
    return spark.sql("select cast(c as bigint) client_id, 1L account_id, cast(d as date) reporting_date, 1 product_id, "
                     f"cast(r as decimal(18,2)) revenue, timestamp'2024-01-01' loaded_at from values {values} t(c, d, r)")


def test_correlation_is_null_without_variance(spark):
    scores = spark.sql("select c client_id, date'2024-01-01' reporting_date, s sample_id, m model_id, "
                       "case when s = 1 and m = 1 then 0.3D else c / 10D end score, 0 flag "
                       "from values (1L), (2L), (4L) a(c), values (1), (2) b(s), values (1), (2) d(m)")
    found = {r.sample_id: r.correlation for r in churn.score_model_correlation(scores).collect()}
    assert found[1] is None and abs(found[2] - 1) < 1e-9


def test_year_on_year_keeps_one_row_for_each_total(spark):
    rows = feed(spark, (1, "'2023-02-28'", 5), (1, "'2024-02-28'", 10), (1, "'2024-02-29'", 20), (1, "'2025-02-28'", 40))
    found = {str(r.reporting_date): r.prior_year_revenue for r in revenue.yoy_revenue_growth(rows).collect()}
    assert {d: None if v is None else int(v) for d, v in found.items()} == {
        "2023-02-28": None, "2024-02-28": 5, "2024-02-29": 5, "2025-02-28": 10}
    assert revenue.yoy_revenue_growth(rows).count() == 4


def test_product_names_lose_all_white_space_at_their_ends(spark):
    products = spark.createDataFrame([(1, "\t Loan plus\u00a0\n")], "product_id int, product_name string")
    assert revenue.product_names(products).first().product_name == "Loan plus"


def test_months_without_a_known_client_are_left_out(spark):
    rows = feed(spark, (1, "'2024-01-01'", 1), (1, "'2024-02-01'", 1), ("null", "'2023-11-01'", 1), ("null", "'2024-05-01'", 1))
    assert revenue.client_flow_monthly(rows).count() == 2
    assert sorted(r.months_since for r in revenue.retention_cohorts(rows).collect()) == [0, 1]


def test_concentration_of_an_empty_feed(spark):
    found = revenue.revenue_concentration(feed(spark, (1, "'2024-01-01'", 1)).limit(0)).collect()
    assert [(r.clients, r.revenue_share) for r in found] == [(0, None)] * 3


def test_load_time_cutoff_reaches_the_scan(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/client_revenue.parquet")
    plan = revenue.revenue_as_of(rows)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(loaded_at" in plan


def test_drivers_explain_the_whole_change_of_clv(spark):
    """Client 1 stays, 2 leaves, 3 joins and 4 has no rate at first; retention 0 is worth one month's margin."""
    rows = [(1, 0, "10", "0"), (2, 0, "5", "0"), (4, 0, "9", None), (1, 2, "12", "0"), (3, 2, "7", "0"), (4, 2, "1", "0"), (1, 2, "12", "0")]
    drivers = table(spark, "clv_drivers", [(c, month(m), Decimal(margin), rate and Decimal(rate)) for c, m, margin, rate in rows])
    found = clv.clv_change_drivers(drivers).collect()
    assert [tuple(r) for r in found] == [(month(2), 15.0, 8.0, -5.0, 2.0, 0.0, 20.0)]


def test_a_cluster_leads_in_what_it_does_most_above_the_run(spark):
    seg = table(spark, "segmentation", [(c, month(0), 1, c % 2) for c in range(4)] + [(9, month(0), 1, None), (0, month(0), 1, 0)])
    acts = table(spark, "client_activity", [(c, month(0), 10 if c % 2 else 2, 4, 4, 0, None, 1, money(8)) for c in range(3)])
    found = {r.cluster_id: r for r in segments.segment_dictionary(seg, acts).collect()}
    assert (found[0].client_months, found[0].share, found[0].avg_app_logins, found[0].leading_activity) == (2, 0.5, 2.0, None)
    assert (found[1].client_months, found[1].avg_app_logins, found[1].avg_branch_visits, found[1].leading_activity) == (2, 10.0, None, "app_logins")
