"""Distributed ordering against brute force, sketch error bounds and model quality."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from client_marts import jobs
from client_marts.operators.ordering import positions, running_totals
from client_marts.plans import churn, clv, segments
from client_marts.sources.readers import read_input
from tests.helpers import table


def test_running_totals_match_pandas(spark):
    rng = random.Random(11)
    # A heavy group holding most rows, a null group and ties broken by the id.
    rows = [(rng.choice(["a"] * 6 + ["b", None]), rng.randint(0, 20), i, rng.randint(-3, 9)) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, v int, id int, x int").repartition(7)
    got = running_totals(df, ["g"], [F.desc("v"), F.asc("id")], {"pos": F.lit(1), "cum": F.col("x")},
                         partitions=5).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id", "x"]).fillna({"g": "<null>"})
    pdf = pdf.sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    pdf["cum"] = pdf.groupby("g")["x"].cumsum()
    got["g"] = got["g"].fillna("<null>")
    merged = got.merge(pdf, on=["g", "v", "id", "x"], suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    assert (merged["pos"] == merged["pos_exp"]).all() and (merged["cum"] == merged["cum_exp"]).all()


def test_positions_single_group(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("v"), F.col("id"), F.lit(1).alias("k"))
    got = positions(df, ["k"], [F.asc("v"), F.asc("id")]).orderBy("position").select("v", "id").collect()
    assert [(r.v, r.id) for r in got] == sorted(((i % 37, i) for i in range(500)))


def test_auc_matches_pairwise_brute_force(spark, small_dir):
    scores = read_input(spark, small_dir, "scores")
    got = {(r.sample_id, r.model_id): r.auc for r in churn.churn_model_auc(scores).collect()}
    pdf = scores.where("score IS NOT NULL AND flag IN (0, 1)").distinct().toPandas()
    for (s, m), grp in pdf.groupby(["sample_id", "model_id"]):
        pos = grp.loc[grp.flag == 1, "score"].to_numpy()
        neg = grp.loc[grp.flag == 0, "score"].to_numpy()
        if len(pos) and len(neg):
            wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
            assert got[(s, m)] == pytest.approx(wins / (len(pos) * len(neg)))


def test_distinct_estimate_within_bound(spark, medium_dir):
    est = {r.reporting_date: r.clients_estimate
           for r in jobs.approx_distinct_clients_monthly(spark, medium_dir).collect()}
    rev = read_input(spark, medium_dir, "client_revenue").where("reporting_date IS NOT NULL")
    exact = {r.reporting_date: r.n for r in rev.groupBy("reporting_date").agg(
        F.count_distinct("client_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _rank_ok(values, q, v, tol):
    s = np.sort(values)
    n = len(s)
    lo = np.searchsorted(s, v, side="left")
    hi = np.searchsorted(s, v, side="right")
    return v in set(s.tolist()) and (lo - tol * n <= q * n <= hi + tol * n)


def test_revenue_quantiles_within_rank_error(spark, medium_dir):
    got = jobs.approx_revenue_quantiles(spark, medium_dir).toPandas()
    rev = read_input(spark, medium_dir, "client_revenue").where("revenue IS NOT NULL").toPandas()
    rev["product_id"] = rev["product_id"].astype("float")
    for _, row in got.iterrows():
        pid = row["product_id"]
        grp = rev[rev.product_id.isna()] if pd.isna(pid) else rev[rev.product_id == pid]
        vals = grp["revenue"].astype(float).to_numpy()
        assert row["rows"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, float(row[col]), 0.01)


def test_score_quantiles_within_rank_error(spark, small_dir):
    got = jobs.approx_score_quantiles(spark, small_dir).toPandas()
    sc = read_input(spark, small_dir, "scores").where("score IS NOT NULL").toPandas()
    for _, row in got.iterrows():
        grp = sc[(sc.sample_id == row.sample_id) & (sc.model_id == row.model_id)
                 & (sc.reporting_date == row.reporting_date)]["score"].to_numpy()
        assert row["rows"] == len(grp)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(grp, q, row[col], 0.01)


def test_heavy_hitters_bounds(spark, medium_dir):
    got = {r.client_id: r.row_share_estimate for r in jobs.heavy_hitter_clients(spark, medium_dir).collect()}
    rev = read_input(spark, medium_dir, "client_revenue")
    n = rev.count()
    shares = {r.client_id: r.c / n for r in rev.where("client_id IS NOT NULL").groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    assert all(c in got for c, s in shares.items() if s >= 0.011)
    assert all(shares[c] >= 0.009 and abs(shares[c] - v) <= 0.001 for c, v in got.items())
    assert got  # the corporate client holds about a tenth of the rows


def test_cohort_projection_matches_numpy(spark, small_dir):
    clv_rows = read_input(spark, small_dir, "clv_projection")
    tm = read_input(spark, small_dir, "transition_matrix")
    got = clv.cohort_projection(clv_rows, tm).toPandas()
    pooled = tm.groupBy("cohort_from", "cohort_to").agg(F.avg(F.col("probability_before").cast("double")).alias("p"))
    cohorts = sorted(set(got.cohort))
    idx = {c: i for i, c in enumerate(cohorts)}
    P = np.zeros((len(cohorts), len(cohorts)))
    for r in pooled.collect():
        if r.cohort_from is not None and r.cohort_to is not None:
            P[idx[r.cohort_from], idx[r.cohort_to]] = r.p or 0.0
    v = got[got.step == 0].set_index("cohort").loc[cohorts, "expected_clients"].to_numpy()
    for k in range(13):
        step = got[got.step == k].set_index("cohort").loc[cohorts, "expected_clients"].to_numpy()
        assert np.allclose(step, v, rtol=1e-9, atol=1e-9)
        v = v @ P


def test_stationary_mix_is_fixed_point(spark, small_dir):
    tm = read_input(spark, small_dir, "transition_matrix")
    got = clv.stationary_cohort_mix(tm).toPandas().set_index("cohort")["share"]
    pooled = tm.groupBy("cohort_from", "cohort_to").agg(F.avg(F.col("probability_before").cast("double")).alias("p"))
    cohorts = list(got.index)
    idx = {c: i for i, c in enumerate(cohorts)}
    P = np.zeros((len(cohorts), len(cohorts)))
    for r in pooled.collect():
        P[idx[r.cohort_from], idx[r.cohort_to]] = r.p or 0.0
    sums = P.sum(axis=1)
    Q = np.where(sums[:, None] > 0, P / np.where(sums[:, None] > 0, sums[:, None], 1), np.eye(len(cohorts)))
    s = np.full(len(cohorts), 1 / len(cohorts))
    for _ in range(20000):
        s = s @ Q
    assert abs(got.sum() - 1) < 1e-9
    assert np.allclose(got.to_numpy(), s, atol=1e-6)


def test_cohort_moves_of_a_small_matrix(spark):
    """Cohort 3 is only moved to, and cohort 4 has no chance of any move: both keep their clients."""
    schema = ("campaign_id long, cohort_from int, cohort_to int, "
              "probability_before decimal(9,6), probability_after decimal(9,6)")
    cells = [(1, 1, 0.5), (1, 3, 0.5), (4, 1, 0.0), (None, 1, 0.7)]
    matrix = spark.createDataFrame([(1, a, b, Decimal(str(p)), None) for a, b, p in cells], schema)
    shares = {r.cohort: r.share for r in clv.stationary_cohort_mix(matrix).collect()}
    assert shares == {1: pytest.approx(0, abs=1e-9), 3: pytest.approx(2 / 3), 4: pytest.approx(1 / 3)}
    assert clv.stationary_cohort_mix(matrix.limit(0)).count() == 0


def test_calibration_monotone_and_close(spark, medium_dir):
    got = jobs.churn_score_calibration(spark, medium_dir).orderBy("decile").toPandas()
    assert list(got.decile) == list(range(1, 11))
    assert (np.diff(got.calibrated.to_numpy()) <= 1e-12).all()
    assert (abs(got.calibrated - got.churn_rate) <= 0.03).all()


def test_retrained_churn_model_holdout(spark, medium_dir):
    scored = jobs.churn_model_train(spark, medium_dir)
    held = scored.where("holdout AND flag IN (0, 1)")
    auc = churn.churn_model_auc(held.select(
        "client_id", "reporting_date", F.lit(1).alias("sample_id"), "model_id", "score", "flag")).first()
    assert auc.positives >= 20 and auc.auc > 0.75  # 0.5 is chance
    assert scored.where("score < 0 OR score > 1").count() == 0


def test_clustering_is_deterministic_and_sized(spark, small_dir):
    a = jobs.behavioral_clustering(spark, small_dir)
    b = jobs.behavioral_clustering(spark, small_dir)
    seg = read_input(spark, small_dir, "segmentation")
    run1 = seg.where("seg_id = 1")
    assert a.count() == run1.select("client_id", "reporting_date").distinct().count()
    assert a.select("seg_id").distinct().first()[0] == seg.agg(F.max("seg_id")).first()[0] + 1
    assert sorted(a.collect()) == sorted(b.collect())


def test_clusters_agree_with_the_delivered_run(spark, medium_dir):
    """The clusters' numbers differ, their groups hardly; chance would give about 0."""
    seg = read_input(spark, medium_dir, "segmentation")
    found = jobs.behavioral_clustering(spark, medium_dir)
    run = found.first().seg_id
    assert segments.adjusted_rand_index(seg.unionByName(found), 1, run).first().agreement > 0.8


def test_adjusted_rand_index_of_known_groups(spark):
    day = dt.date(2024, 1, 1)
    of = lambda a, b: segments.adjusted_rand_index(table(spark, "segmentation", [
        *((i, day, 1, x) for i, x in enumerate(a)), *((i, day, 2, x) for i, x in enumerate(b))]), 1, 2).first()
    assert of([1, 1, 2, 2], [7, 7, 5, 5]) == (4, 1.0)
    assert of([0, 0, 1, 1], [0, 0, 1, 2]).agreement == pytest.approx(4 / 7)
    assert of([0, 0, 0, 1, 1, 1], [0, 1, 2, 0, 1, 2]).agreement < 0
    assert of([1], [1]) == (1, None) and of([], []) == (None, None)
