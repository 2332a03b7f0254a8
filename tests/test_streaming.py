"""Streaming jobs: any batching, late rows and restarts give the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from client_marts import jobs
from client_marts.plans import marts, revenue
from client_marts.streaming import revenue_stream
from tests.oracle import assert_same_rows


def _write_chunks(source: str, folder: str, chunks: int) -> list[str]:
    """Split the feed into files in load-time order, as it would arrive."""
    t = pq.read_table(source)
    t = t.take(pc.sort_indices(t, sort_keys=[("loaded_at", "ascending")]))
    size = -(-t.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(folder, f"load_{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="feed-")
    _write_chunks(os.path.join(odd_dir, "client_revenue.parquet"), folder, 6)
    batch = spark.read.parquet(os.path.join(odd_dir, "client_revenue.parquet"))
    return folder, batch


def test_totals_stream_equals_batch(spark, feed, scratch):
    folder, batch = feed
    work = tempfile.mkdtemp(dir=scratch)
    got = revenue_stream.period_totals_stream(spark, folder, "*.parquet", f"{work}/out", f"{work}/ckpt",
                                              max_files_per_trigger=2)
    expected = marts.client_period_totals(batch).toPandas()
    assert_same_rows(got, expected)


def test_restart_counts_each_row_once(spark, odd_dir, scratch):
    source = os.path.join(odd_dir, "client_revenue.parquet")
    staged = tempfile.mkdtemp(prefix="feed-all-")
    paths = _write_chunks(source, staged, 4)
    live = tempfile.mkdtemp(prefix="feed-live-")
    work = tempfile.mkdtemp(dir=scratch)
    for p in paths[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    revenue_stream.period_totals_stream(spark, live, "*.parquet", f"{work}/out", f"{work}/ckpt")
    # A second run with nothing new changes nothing, then the rest arrives.
    revenue_stream.period_totals_stream(spark, live, "*.parquet", f"{work}/out", f"{work}/ckpt")
    for p in paths[2:]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    got = revenue_stream.period_totals_stream(spark, live, "*.parquet", f"{work}/out", f"{work}/ckpt")
    expected = marts.client_period_totals(spark.read.parquet(source)).toPandas()
    assert_same_rows(got, expected)


def test_growth_flags_stream_equals_batch(spark, feed, scratch):
    folder, batch = feed
    work = tempfile.mkdtemp(dir=scratch)
    got = revenue_stream.growth_flags_stream(spark, folder, "*.parquet", f"{work}/out", f"{work}/ckpt",
                                             max_files_per_trigger=3)
    assert_same_rows(got, marts.growth_flags(batch).toPandas())


def test_late_rows_stream_equals_batch(spark, feed, scratch):
    folder, batch = feed
    work = tempfile.mkdtemp(dir=scratch)
    got = revenue_stream.late_rows_stream(spark, folder, "*.parquet", f"{work}/out", f"{work}/ckpt",
                                          max_files_per_trigger=1)
    assert_same_rows(got, revenue.late_revenue_rows(batch).toPandas())


def test_feed_stored_as_a_folder_and_new_progress_over_an_old_table(spark, odd_dir, scratch):
    source = os.path.join(odd_dir, "client_revenue.parquet")
    data_dir, work = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    os.mkdir(f"{data_dir}/client_revenue.parquet")
    paths = _write_chunks(source, f"{data_dir}/client_revenue.parquet", 3)
    expected = marts.client_period_totals(spark.read.parquet(source)).toPandas()
    assert_same_rows(jobs.period_totals_stream(spark, data_dir), expected)
    part = tempfile.mkdtemp(dir=scratch)
    os.link(paths[0], f"{part}/a.parquet")
    revenue_stream.period_totals_stream(spark, part, "*", f"{work}/out", f"{work}/first")
    got = revenue_stream.period_totals_stream(spark, f"{data_dir}/client_revenue.parquet", "*", f"{work}/out", f"{work}/second")
    assert_same_rows(got, expected)
