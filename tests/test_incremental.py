"""Merged tables: batches in any order, re-applied batches and resumed runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyspark.sql.functions as F
import pytest

from client_marts.plans import address, incremental, marts
from client_marts.sources.sinks import Release
from tests.helpers import loaded, money, table
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/client_revenue.parquet")


def _parts(feed, parts: int, seed: int):
    """The feed cut by load day, in random order."""
    number = F.pmod(F.xxhash64(F.lit(seed), F.to_date("loaded_at")), F.lit(parts))
    return [feed.where(number == k) for k in range(parts)]


def test_totals_merge_in_any_order_with_repeats(spark, feed, scratch):
    totals = incremental.RevenueTotals(spark, tempfile.mkdtemp(dir=scratch))
    parts = _parts(feed, 3, seed=3)
    sizes = [part.count() for part in parts]
    assert [totals.merge(parts[k]) for k in (2, 0, 2, 1)] == [sizes[2], sizes[0], 0, sizes[1]]
    assert_same_rows(totals.read(), marts.client_period_totals(feed).toPandas())
    assert totals.merge(feed) == 0


def test_a_stopped_merge_is_done_again(spark, feed, scratch, monkeypatch):
    totals = incremental.RevenueTotals(spark, tempfile.mkdtemp(dir=scratch))
    first, rest = _parts(feed, 2, seed=5)
    totals.merge(first)
    with monkeypatch.context() as patch:
        patch.setattr(Release, "publish", lambda release: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            totals.merge(rest)
    assert_same_rows(totals.read(), marts.client_period_totals(first).toPandas())
    totals.merge(feed)
    assert_same_rows(totals.read(), marts.client_period_totals(feed).toPandas())


def test_latest_score_merge_never_goes_back(spark, odd_dir, scratch):
    scores = spark.read.parquet(f"{odd_dir}/scores.parquet")
    stored = incremental.scores_table(spark, tempfile.mkdtemp(dir=scratch))
    months = sorted(r[0] for r in scores.select("reporting_date").distinct().collect())
    for m in reversed(months):
        incremental.merge_score_loads(stored, scores.where(F.col("reporting_date") == m))
    best = scores.groupBy("client_id", "sample_id", "model_id").agg(
        F.max(F.struct("reporting_date", "score", "flag")).alias("b"))
    expected = best.select("client_id", "sample_id", "model_id", "b.reporting_date", "b.score", "b.flag")
    assert_same_rows(stored.read(), expected.toPandas())


def test_address_merge_matches_latest(spark, odd_dir, scratch):
    rows = spark.read.parquet(f"{odd_dir}/client_address.parquet")
    stored = incremental.address_table(spark, tempfile.mkdtemp(dir=scratch))
    days = F.to_date(F.from_utc_timestamp("updated_at", "UTC"))
    later = rows.where(days >= F.lit("2023-01-01"))
    incremental.merge_address_loads(stored, later)
    incremental.merge_address_loads(stored, rows)
    got = stored.read().select(*address.ADDRESS_COLUMNS)
    assert_same_rows(got, address.client_address_latest(rows).toPandas())


@pytest.mark.parametrize("parts", [["am", "pm"], ["pm", "am"], ["am", "day"], ["pm", "day", "am"], ["day", "day"]])
def test_a_load_day_may_arrive_in_parts(spark, scratch, parts):
    day, later = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    am, pm = ((1, 1, dt.date(2024, 1, 1), 1, money(v), loaded(day, hour)) for v, hour in ((5, 8), (7, 17)))
    rows = {"am": [am, am], "pm": [pm], "day": [am, pm, am]}  # the morning's row counts twice
    merged = incremental.RevenueTotals(spark, tempfile.mkdtemp(dir=scratch))
    for part in parts:
        merged.merge(table(spark, "client_revenue", rows[part]))
    assert [r.total_revenue for r in merged.read().collect()] == [17]
    before = merged.totals.parts()
    merged.merge(table(spark, "client_revenue", [(1, 1, day, 1, None, loaded(later)), (None, 1, None, 1, money(3), loaded(later))]))
    after = merged.totals.parts()
    assert set(after) == {"2024-01", "2024-02", "none"} and after["2024-01"] == before["2024-01"]
    assert {(r.client_id, r.total_revenue) for r in merged.read().collect()} == {(1, 17), (1, None), (None, 3)}


def test_scores_of_another_model_for_a_seen_month_are_merged(spark, scratch):
    scores = spark.sql("select 5L client_id, date'2024-01-01' reporting_date, 1 sample_id, m model_id, 0.5D score, 0 flag "
                       "from values (1), (2) t(m)")
    stored = incremental.scores_table(spark, tempfile.mkdtemp(dir=scratch))
    for model in (1, 2):
        incremental.merge_score_loads(stored, scores.where(F.col("model_id") == model))
    assert {r.model_id for r in stored.read().collect()} == {1, 2}


def test_another_client_updated_on_a_seen_day_is_merged(spark, scratch):
    rows = spark.sql("select c client_id, 1 state_id, 2 zip_id, 'x' address_line, timestamp'2024-01-01 10:00:00' updated_at "
                     "from values (1L), (2L) t(c)")
    stored = incremental.address_table(spark, tempfile.mkdtemp(dir=scratch))
    for client in (1, 2):
        incremental.merge_address_loads(stored, rows.where(F.col("client_id") == client))
    assert {r.client_id for r in stored.read().collect()} == {1, 2}
