"""Triggers, offers, campaigns, run differences and coverage on tables small enough to work out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from client_marts.plans import actions, quality, revenue
from tests.helpers import collect_sorted, loaded, money, month, revenue_rows, table


def _found(df):
    return {(r.client_id, r.reporting_date, r.trigger_type): (r.from_value, r.to_value) for r in df.collect()}


@pytest.fixture
def inputs(spark):
    """The four empty inputs of the triggers; each test fills one."""
    return {name: table(spark, name, []) for name in ("scores", "clv_projection", "business_segment", "client_revenue")}


def test_churn_risk_trigger_needs_a_rise_over_the_line(spark, inputs):
    risks = [(1, [0.4, 0.5, 0.9, 0.1, None, 0.7]), (2, [0.9, 0.8]), (3, [0.2, 1.5, 0.3]), (4, [0.1, float("nan"), 0.6])]
    rows = [(client, month(k), 1, 2, score, 0) for client, scores in risks for k, score in enumerate(scores)]
    other = [(5, month(k), sample, model, float(k), 0) for k in range(2) for sample, model in ((1, 1), (2, 2))]
    inputs["scores"] = table(spark, "scores", [*rows, rows[1], *other])
    assert _found(actions.client_triggers(*inputs.values())) == {
        (1, month(1), "churn_risk"): (0.4, 0.5), (1, month(5), "churn_risk"): (0.1, 0.7), (4, month(2), "churn_risk"): (0.1, 0.6)}


def test_cohort_trigger_compares_actual_months_only(spark, inputs):
    rows = [(1, month(0), "Historical", 2, None), (1, month(3), "Historical", 3, None), (1, month(4), "Historical", None, None),
            (1, month(5), "Historical", 3, None), (1, month(6), "historical", 5, None), (1, month(7), "Future", 4, None)]
    inputs["clv_projection"] = table(spark, "clv_projection", [*rows, rows[1]])
    assert _found(actions.client_triggers(*inputs.values())) == {(1, month(3), "cohort_change"): (2.0, 3.0)}


def test_segment_trigger_passes_over_conflicts(spark, inputs):
    rows = [(1, month(0), 1), (1, month(1), 1), (1, month(1), 2), (1, month(2), 2), (1, month(3), None), (1, month(4), 2), (1, month(5), 1)]
    inputs["business_segment"] = table(spark, "business_segment", rows)
    assert _found(actions.client_triggers(*inputs.values())) == {
        (1, month(2), "segment_change"): (1.0, 2.0), (1, month(5), "segment_change"): (2.0, 1.0)}


def test_growth_trigger_fires_once_when_growth_ends(spark, inputs):
    inputs["client_revenue"] = table(spark, "client_revenue", revenue_rows({1: ([1, 1, 1, 5, 5, 5, 1, 1, 1], 1)}))
    # Sums of 3 months minus the 3 before: from the fourth month 4, 8, 12, 4, -4, -12; month 11 is the last.
    assert _found(actions.client_triggers(*inputs.values())) == {(1, month(10), "growth_lost"): (1.0, 0.0)}


def test_triggers_spread_clients_over_all_partitions(spark, inputs):
    inputs["client_revenue"] = table(spark, "client_revenue", revenue_rows({c: ([1, 1, 1, 5, 5, 5, 1, 1, 1], 1) for c in range(200)}))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        found = actions.client_triggers(*inputs.values()).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == 200 and len({row.task for row in found}) == 16


def _plain_offers(held: dict[int, set[int]]) -> dict:
    out = {}
    for client, own in held.items():
        best = {}
        for q in own:
            having = [h for h in held.values() if q in h]
            for p in set().union(*having) - own:
                best[p] = max(best.get(p, 0), sum(p in h for h in having) / len(having))
        for k, (p, c) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:3]):
            out[client, k + 1] = p, pytest.approx(c)
    return out


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(1, 9), st.sets(st.integers(1, 6), min_size=1), min_size=1))
def test_offers_match_a_plain_loop(spark, held):
    rows = [(client, client, month(5), p, money(1), loaded(month(5))) for client, own in held.items() for p in own]
    more = [(99, 99, month(4), 7, money(1), loaded(month(4))), (None, 5, month(5), 8, None, loaded(month(5))), (98, 98, month(5), None, None, loaded(month(5)))]
    found = actions.next_best_product(table(spark, "client_revenue", [*rows, *rows[:2], *more])).collect()
    assert {(r.client_id, r.product_rank): (r.product_id, r.confidence) for r in found} == _plain_offers(held)


def test_campaign_gains_and_ranks(spark):
    clv = table(spark, "clv_projection", [(1, month(1), "Historical", 1, money(100)), (2, month(1), "Historical", 1, money(300)),
                                          (3, month(1), "Historical", 2, money(1000)), (4, month(1), "Historical", 4, None)])
    cell = lambda campaign, a, b, before, after: (campaign, a, b, before and Decimal(before), after and Decimal(after))
    matrix = table(spark, "transition_matrix", [
        cell(1, 1, 1, "0.9", "0.5"), cell(1, 1, 2, "0.1", "0.5"), cell(2, 1, 2, "0.1", None), cell(3, 1, 3, "0.1", "0.9"),
        cell(3, 1, 4, "0.1", "0.9"), cell(4, 1, 2, "0.5", "0.4"), cell(1, 3, 2, "0.0", "0.1")])
    found = {(r.campaign_id, r.cohort_from): tuple(r)[2:] for r in actions.campaign_clv_gain(matrix, clv).collect()}
    near = pytest.approx
    assert found == {(1, 1): (2, near(320), near(640), 1), (2, 1): (2, 0, 0, 2), (3, 1): (2, 0, 0, 3), (4, 1): (2, near(-100), near(-200), 4),
                     (1, 3): (0, near(100), 0, 1)}


def test_causes_of_a_difference_between_runs(spark):
    early, late, too_late = (dt.datetime(2024, m, 14, tzinfo=dt.timezone.utc) for m in (6, 7, 8))
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    row = lambda account, day, amount, at: (1, account, day, 1, money(amount), at)
    rows = [row(1, may, 10, early), row(1, may, 10, early), row(1, may, 12, late), row(1, may, 12, late), row(2, may, 5, late),
            row(2, june, 7, late), row(3, june, None, late), row(2, june, 100, too_late), row(4, None, 1, early), row(4, None, 2, late)]
    found = collect_sorted(revenue.revenue_run_reconciliation(table(spark, "client_revenue", rows)), "reporting_date", "revenue_earlier",
                           "revenue_later", "new_revenue", "restated_revenue", "repeated_revenue")
    assert found == [(may, 20, 49, 5, 12, 12), (june, 0, 7, 7, 0, 0), (None, 1, 3, 0, 2, 0)]


def test_causes_add_up_on_odd_rows(spark, odd_dir):
    from client_marts.sources.readers import read_input
    found = revenue.revenue_run_reconciliation(read_input(spark, odd_dir, "client_revenue"))
    assert found.count() > 60
    assert found.where("revenue_later != revenue_earlier + new_revenue + restated_revenue + repeated_revenue").count() == 0


def test_coverage_shows_months_without_rows(spark):
    rev = table(spark, "client_revenue", [(c, 1, month(m), 1, None, loaded(month(m))) for m in range(4) for c in (1, 2, 2)]
                + [(None, 1, month(4), 1, None, loaded(month(4)))])
    seg = table(spark, "business_segment", [(1, month(1), None), (1, month(1), 2), (7, month(1), 1), (2, month(3), 1), (1, month(9), 1)])
    found = collect_sorted(quality.input_coverage(rev, {"segments": seg, "none": seg.limit(0)}), "input_name", "reporting_date",
                           "active_clients", "covered_clients", "inactive_clients", "coverage")
    assert found == [("segments", month(1), 2, 1, 1, 0.5), ("segments", month(2), 2, 0, 0, 0.0), ("segments", month(3), 2, 1, 0, 0.5),
                     ("segments", month(4), 0, 0, 0, None)]
