"""Hand-sized tables covering the marts' null, gap, tie and anchor rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from client_marts.plans import marts
from client_marts.plans import revenue as revenue_plans
from tests.helpers import DEC, JAN, NOV, collect_sorted, money, month, revenue_rows, table


@pytest.fixture(scope="module")
def growth_revenue(spark):
    series = {
        1: ([10, 10, 10, 20, 20, 20], 1),    # growth
        2: ([20, 20, 20, 10, 10, 10], 1),    # decline
        3: ([10, 10, 10, 10, 10, 10], 1),    # a tie is not growth
        4: ([10, 20, 30], 1),                # empty previous frame
        5: ([25, 10, 10, 10], 1),            # partial previous frame
        6: ([30, 30, 30, 10, 10, 50], 2),    # every second month
        8: ([None, None, None, 10, 10, 10], 1),  # all-null previous frame
        9: ([10, 10, 10, None, 40, None], 1),    # nulls are skipped
    }
    rows = revenue_rows(series)
    rows += revenue_rows({7: ([10, 10, 10, 20, 20, 20], 1)}, last=10)  # ends a month early
    rows.append((None, 99, month(11), 1, money(5), rows[0][5]))         # null client is one client
    rows.append((1, 1001, None, 1, money(1000), rows[0][5]))            # null month is left out
    return table(spark, "client_revenue", rows)


def test_growth_flags_rows(growth_revenue):
    got = {r.client_id: (r.sum_revenue, r.flag_3m) for r in marts.growth_flags(growth_revenue).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 8, 9, None}
    assert got[1][1] == 1 and got[2][1] == 0 and got[3][1] == 0
    assert got[4][1] is None and got[5][1] == 1 and got[6][1] == 0
    assert got[8][1] is None and got[9] == (None, 1)
    assert got[None] == (Decimal("5.00"), None)


def test_growth_flags_calendar(growth_revenue):
    got = {r.client_id: r.flag_3m for r in marts.growth_flags(growth_revenue, frame="calendar").collect()}
    assert got[6] == 1  # months 7, 9, 11 -> trailing 60, previous 10
    assert got[1] == 1 and got[2] == 0 and got[4] is None


def test_rows_and_calendar_agree_without_gaps(growth_revenue):
    gap_free = growth_revenue.where("client_id <> 6 OR client_id IS NULL")
    rows = collect_sorted(marts.growth_flags(gap_free), "client_id", "flag_3m", "flag_6m", "flag_12m")
    cal = collect_sorted(marts.growth_flags(gap_free, frame="calendar"), "client_id", "flag_3m", "flag_6m", "flag_12m")
    assert rows == cal


def test_churn_current_clients(spark):
    scores = table(spark, "scores", [
        (1, NOV, 1, 2, 0.1, 0), (1, DEC, 1, 2, 0.2, 1), (1, DEC, 1, 2, 0.2, 1),  # repeated row kept
        (2, NOV, 1, 2, 0.3, 0),
        (3, NOV, 1, 2, 0.4, None), (3, DEC, 1, 1, 0.5, 0),
        (4, JAN, 2, 2, 0.6, 0),
    ])
    got = collect_sorted(marts.churn_scores(scores), "client_id", "reporting_date", "churn_score")
    assert got == [(1, NOV, 0.1), (1, DEC, 0.2), (1, DEC, 0.2), (3, NOV, 0.4)]
    flags = collect_sorted(marts.churn_flags(scores), "client_id", "reporting_date", "churn_flag")
    assert flags == [(1, NOV, 0), (1, DEC, 1), (1, DEC, 1), (3, NOV, None)]


@pytest.fixture(scope="module")
def clv_case(spark):
    clv = table(spark, "clv_projection", [
        (1, NOV, "Historical", 1, money(100)), (1, DEC, "Historical", 2, money(110)),
        (1, JAN, "Future", 2, money(120)), (2, NOV, "Historical", 1, money(50)),
        (2, JAN, "Future", 1, money(55)), (3, DEC, "Historical", 2, money(70)),
        (3, DEC, "historical ", 2, money(70)),  # other spelling: not an actual label
    ])
    business = table(spark, "business_segment", [
        (1, NOV, 7), (1, DEC, 8), (1, DEC, 8), (1, JAN, 6), (2, NOV, 9)])
    seg = table(spark, "segmentation", [(1, DEC, 1, 3), (1, DEC, 2, 4), (3, DEC, 1, 5)])
    revenue = table(spark, "client_revenue", [
        (1, 11, NOV, 1, money(10), None), (1, 11, DEC, 1, money(20), None),
        (1, 11, DEC, 2, money(30), None), (2, 12, NOV, 1, money(40), None)])
    address = table(spark, "client_address", [(1, 5, 100, "a", None), (1, 3, 900, "b", None)])
    return clv, business, seg, revenue, address


def test_clv_timeline(clv_case):
    clv, business, seg, _, _ = clv_case
    got = collect_sorted(marts.clv_timeline(clv, business, seg), *marts.TIMELINE_COLUMNS)
    assert got == [
        (1, NOV, 1, money(100), 7, None), (1, DEC, 2, money(110), 8, 3), (1, JAN, 2, money(120), 8, 3),
        (2, NOV, 1, money(50), 9, None), (2, JAN, 1, money(55), None, None), (3, DEC, 2, money(70), None, 5)]
    assert marts.clv_timeline(clv, business, seg, seg_id=None).count() == 8
    assert marts.clv_timeline(clv.where("observation_type <> 'Future'"), business, seg).count() == 0


def test_client_snapshot(clv_case):
    clv, business, seg, revenue, address = clv_case
    snap = marts.client_snapshot(clv, business, seg, address, revenue)
    rows = snap.collect()
    assert len(rows) == 6  # client 1: 2 segment rows x 2 products; client 3 twice (two labels at t0)
    c1 = [r for r in rows if r.client_id == 1]
    assert {(r.state_id, r.zip_id) for r in c1} == {(5, 900)}
    assert sorted((r.product_1, r.product_2) for r in c1) == [(0, 1), (0, 1), (1, 0), (1, 0)]
    c3 = [r for r in rows if r.client_id == 3]
    assert all(r.state_id is None and r.product_1 == 0 and r.product_2 == 0 for r in c3)
    collapsed = marts.client_snapshot(clv, business, seg, address, revenue, collapse=True).collect()
    assert len(collapsed) == 2
    assert {(r.client_id, r.product_1, r.product_2) for r in collapsed} == {(1, 1, 1), (3, 0, 0)}


def test_synthetic_geo_is_a_function_of_the_client(clv_case):
    clv, business, seg, revenue, _ = clv_case
    a = marts.client_snapshot(clv, business, seg, None, revenue, geo="synthetic").collect()
    b = marts.client_snapshot(clv.repartition(3), business, seg, None, revenue.repartition(2), geo="synthetic").collect()
    geo = {(r.client_id, r.state_id, r.zip_id) for r in a}
    assert geo == {(r.client_id, r.state_id, r.zip_id) for r in b}
    assert len({g[0] for g in geo}) == len(geo)
    assert all(1 <= s <= 50 and 1 <= z <= 42999 for _, s, z in geo)


def test_cohort_averages(clv_case):
    clv, business, seg, revenue, _ = clv_case
    timeline = marts.clv_timeline(clv, business, seg)
    avg_rev = {r.clv_cohort: r.average_revenue for r in marts.cohort_avg_revenue(timeline, revenue).collect()}
    assert avg_rev == {1: 25.0, 2: 50.0}
    avg_clv = {r.clv_cohort: r.avg_clv for r in marts.cohort_avg_clv(timeline, revenue).collect()}
    assert avg_clv == {2: 90.0}


def test_transitions_and_profit(spark):
    tm = table(spark, "transition_matrix", [
        (1, 1, 2, Decimal("0.2"), None), (2, 1, 2, Decimal("0.4"), None), (3, 1, 2, None, None),
        (1, 1, 1, Decimal("0.5"), None), (1, 2, 1, None, None)])
    got = {(r.cohort_from, r.cohort_to): r.probability for r in marts.cohort_transitions(tm).collect()}
    assert got == {(1, 2): pytest.approx(0.3), (1, 1): 0.5, (2, 1): None}
    revenue = table(spark, "client_revenue", [
        (1, 1, NOV, 6, money(100), None), (1, 1, NOV, None, money(-10), None), (1, 1, NOV, 1, None, None)])
    products = table(spark, "product_dict", [(1, "A", None), (1, "a", None)])
    got = collect_sorted(marts.product_revenue(revenue, products), "product", "profit")
    assert got == [(1, None), (6, Decimal("30.000")), (None, Decimal("-3.000"))]


def test_revenue_concentration_counts_exactly(spark):
    # 30 clients with revenue 1..30 in the latest month; a null-revenue client is left out.
    rows = [(c, c, month(11), 1, money(c), None) for c in range(1, 31)] + [(99, 99, month(11), 1, None, None)]
    got = {r.top_fraction: (r.clients, r.revenue_share)
           for r in revenue_plans.revenue_concentration(table(spark, "client_revenue", rows)).collect()}
    total = sum(range(1, 31))
    assert got[0.01] == (1, pytest.approx(30 / total))
    assert got[0.1] == (3, pytest.approx((30 + 29 + 28) / total))
    assert got[0.5] == (15, pytest.approx(sum(range(16, 31)) / total))
