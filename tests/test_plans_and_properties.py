"""Plan shape checks and randomized properties of the window marts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from client_marts.plans import marts, pipeline
from client_marts.sources.readers import read_input, read_inputs
from tests.helpers import money, month, table
from tests.oracle import assert_same_rows



def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_growth_flags_one_sort_no_join(spark, small_dir):
    df = marts.growth_flags(read_input(spark, small_dir, "client_revenue"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    physical = _plan(df)
    assert physical.count("Sort [") == 1
    assert physical.count("Exchange hashpartitioning") == 2


def test_no_python_evaluation_in_marts(spark, small_dir):
    built = pipeline.build_marts(read_inputs(spark, small_dir))
    built["growth_flags_calendar"] = marts.growth_flags(read_input(spark, small_dir, "client_revenue"), frame="calendar")
    for name, df in built.items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    scan = _plan(marts.churn_scores(read_input(spark, small_dir, "scores")))
    assert "EqualTo(sample_id,1)" in scan and "EqualTo(model_id,2)" in scan
    flags = _plan(marts.growth_flags(read_input(spark, small_dir, "client_revenue")))
    assert "ReadSchema: struct<client_id:bigint,reporting_date:date,revenue:decimal(18,2)>" in flags or \
        "struct<client_id:bigint,reporting_date:date,revenue:decimal(18,2)>" in flags


amounts = st.one_of(st.none(), st.integers(min_value=-50, max_value=200))
histories = st.dictionaries(st.integers(min_value=1, max_value=6),
                            st.lists(amounts, min_size=1, max_size=30), min_size=1, max_size=5)


def _gap_free_rows(hist, last=40):
    rows = []
    for client, values in hist.items():
        for k, v in enumerate(values):
            d = month(last - len(values) + 1 + k)
            rows.append((client, 1, d, 1, money(v), dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)))
    return rows


@settings(max_examples=8, deadline=None)
@given(histories)
def test_rows_equal_calendar_without_gaps(spark, hist):
    df = table(spark, "client_revenue", _gap_free_rows(hist))
    rows = marts.growth_flags(df).toPandas()
    assert_same_rows(marts.growth_flags(df, frame="calendar"), rows)


@settings(max_examples=6, deadline=None)
@given(histories, st.integers(min_value=1, max_value=7))
def test_independent_of_partitioning(spark, hist, parts):
    df = table(spark, "client_revenue", _gap_free_rows(hist))
    base = marts.revenue_period_over_period(df).toPandas()
    assert_same_rows(marts.revenue_period_over_period(df.repartition(parts)), base)


def test_mart_invariants(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        inputs = read_inputs(spark, folder)
        built = pipeline.build_marts(inputs)
        timeline = built["clv_timeline"]
        assert timeline.count() == timeline.distinct().count()
        keys = ["client_id", "reporting_date"]
        assert built["churn_scores"].select(*keys).exceptAll(built["churn_flags"].select(*keys)).count() == 0
        assert built["churn_scores"].count() == built["churn_flags"].count()
        snap = built["client_snapshot"]
        indicators = [c for c in snap.columns if c.startswith("product_")]
        total = sum((F.col(c) for c in indicators), F.lit(0))
        assert snap.where(total > 1).count() == 0
        collapsed = marts.client_snapshot(inputs["clv_projection"], inputs["business_segment"],
                                          inputs["segmentation"], inputs["client_address"],
                                          inputs["client_revenue"], collapse=True)
        others = [c for c in collapsed.columns if c not in indicators]
        assert collapsed.count() == collapsed.select(*others).distinct().count()
