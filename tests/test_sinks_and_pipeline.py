"""Input checks, table sinks (Parquet and JDBC) and the monthly publisher."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from client_marts import jobs
from client_marts.plans import marts, pipeline, revenue
from client_marts.sources.readers import input_sizes, read_input, read_inputs
from client_marts.sources.schema import InputSchemaError, conform
from client_marts.sources.sinks import CatalogTableStore, JdbcTableStore, ReleaseStore, conform_to
from tests.oracle import assert_same_rows


def test_missing_column_names_table_and_column(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/client_revenue.parquet").drop("revenue")
    with pytest.raises(InputSchemaError) as err:
        conform(raw, "client_revenue")
    assert err.value.table == "client_revenue" and err.value.column == "revenue"


def test_unreadable_type_is_rejected(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/scores.parquet").withColumn("score", F.lit("x"))
    with pytest.raises(InputSchemaError, match="scores.*score"):
        conform(raw, "scores")


def test_dates_read_as_dates_and_sizes(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    assert dict(inputs["client_revenue"].dtypes)["reporting_date"] == "date"
    sizes = {r.table_name: r.row_count for r in input_sizes(inputs).collect()}
    assert sizes == {name: spark.read.parquet(f"{small_dir}/{name}.parquet").count() for name in inputs}


def test_jdbc_replace_twice_round_trip(spark, small_dir):
    url = f"jdbc:derby:memory:marts_{uuid.uuid4().hex[:8]};create=true"
    store = JdbcTableStore(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    flags = marts.growth_flags(read_input(spark, small_dir, "client_revenue"))
    back = pipeline.replace_twice_and_read(flags, store, "GROWTH_FLAGS")
    back = conform_to(back.toDF(*[c.lower() for c in back.columns]), flags)
    assert back.schema == flags.schema
    assert_same_rows(back, flags.toPandas())


def test_catalog_table_is_replaced_and_read_by_name(spark, small_dir, scratch):
    store = CatalogTableStore(spark, f"db_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(dir=scratch))
    flags = marts.growth_flags(read_input(spark, small_dir, "client_revenue"))
    back = pipeline.replace_twice_and_read(flags, store, "growth_flags")
    assert back.schema == flags.schema
    assert_same_rows(spark.sql(f"SELECT * FROM {store.database}.growth_flags"), flags.toPandas())
    store.replace("growth_flags", flags.limit(1))
    assert store.read("growth_flags").count() == 1 and back.count() == flags.count()


def test_release_switches_all_its_tables_at_once(spark, scratch):
    store = ReleaseStore(spark, tempfile.mkdtemp(dir=scratch))
    number = lambda n: spark.createDataFrame([(n,)], "n int")
    store.replace("a", number(1))
    store.replace("b", number(1))
    before = store.read("a")
    release = store.draft()
    assert release.write("a", number(2)).first().n == 2
    release.write("c", number(2))
    assert store.read("a").first().n == 1 and set(store.paths()) == {"a", "b"}
    release.publish()
    assert {name: store.read(name).first().n for name in store.paths()} == {"a": 2, "b": 1, "c": 2}
    assert before.first().n == 1  # what was read earlier is still there


def test_jobs_that_publish_at_the_same_time(spark, scratch):
    store = ReleaseStore(spark, tempfile.mkdtemp(dir=scratch))
    names = [f"table_{n}" for n in range(24)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda name: store.replace(name, spark.range(1)), names))
    assert set(store.paths()) == set(names)


def test_publish_marts_counts_and_rerun(spark, small_dir, scratch):
    inputs = read_inputs(spark, small_dir)
    store = ReleaseStore(spark, tempfile.mkdtemp(dir=scratch))
    first = {r.mart: r.row_count for r in pipeline.publish_marts(spark, inputs, store).collect()}
    expected = {name: df.count() for name, df in pipeline.build_marts(inputs).items()}
    assert first == expected
    second = {r.mart: r.row_count for r in pipeline.publish_marts(spark, inputs, store).collect()}
    assert second == expected
    assert_same_rows(store.read("clv_timeline"), pipeline.build_marts(inputs)["clv_timeline"].toPandas())
    written = [r.path for r in store.releases().collect()]
    assert len(written) == len(set(written)) == 18  # each run writes each mart once


def test_failed_run_leaves_tables(spark, small_dir, scratch):
    inputs = read_inputs(spark, small_dir)
    store = ReleaseStore(spark, tempfile.mkdtemp(dir=scratch))
    pipeline.publish_marts(spark, inputs, store)
    before = store.paths()
    broken = dict(inputs)
    # Fails while the marts are being computed, after some may already be done.
    broken["client_revenue"] = inputs["client_revenue"].where(F.expr("assert_true(client_id IS NULL) IS NULL"))
    with pytest.raises(Exception):
        pipeline.publish_marts(spark, broken, store)
    assert store.paths() == before


def test_register_views(spark, small_dir):
    inputs = read_inputs(spark, small_dir, ["client_revenue"])
    names = pipeline.register_views(spark, {"rev_view": inputs["client_revenue"]})
    assert names == ["rev_view"]
    assert spark.sql("SELECT COUNT(*) AS n FROM rev_view").first().n == inputs["client_revenue"].count()


def test_mart_job_replaces_its_table(spark, small_dir):
    earlier = jobs.cohort_transitions(spark, small_dir)
    first = earlier.count()
    again = jobs.cohort_transitions(spark, small_dir)
    assert again.count() == earlier.count() == first == marts.cohort_transitions(read_input(spark, small_dir, "transition_matrix")).count()
    assert jobs.mart_store(spark, small_dir).read("cohort_transitions").count() == first


def test_monthly_run_with_other_ids_and_a_relocated_input(spark, small_dir, scratch):
    moved = f"{tempfile.mkdtemp(dir=scratch)}/scores"
    read_input(spark, small_dir, "scores").where("sample_id = 2").write.parquet(moved)
    counts = {r.mart: r.row_count for r in jobs.publish_marts(
        spark, small_dir, {"scores": moved}, sample_id=2, seg_id=2, model_id=1, margin=Decimal("0.5")).collect()}
    inputs = read_inputs(spark, small_dir, locations={"scores": moved})
    assert counts == {name: df.count() for name, df in pipeline.build_marts(inputs, 2, 2, 1).items()}
    store = jobs.mart_store(spark, small_dir)
    assert [r.model_id for r in store.read("churn_scores").select("model_id").distinct().collect()] == [1]
    assert store.read("product_revenue").where("profit * 2 != revenue").count() == 0


def test_publish_all_marts_over_jdbc(spark, small_dir, scratch):
    url = f"jdbc:derby:memory:publish_{uuid.uuid4().hex[:8]};create=true"
    database = JdbcTableStore(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    store = ReleaseStore(spark, tempfile.mkdtemp(dir=scratch))
    inputs = read_inputs(spark, small_dir)
    expected = {name: df.count() for name, df in pipeline.build_marts(inputs).items()}
    for _ in range(2):
        assert {r.mart: r.row_count for r in pipeline.publish_marts(spark, inputs, store, database=database).collect()} == expected


def test_quarantine_partitions_the_feed(spark, odd_dir):
    rev = read_input(spark, odd_dir, "client_revenue")
    clean, quarantined = revenue.revenue_quarantine(rev, read_input(spark, odd_dir, "product_dict"))
    both = clean.unionByName(quarantined.drop("reason"))
    assert both.count() == rev.count()
    assert both.exceptAll(rev).count() == 0 and rev.exceptAll(both).count() == 0
    assert clean.where("client_id IS NULL OR reporting_date IS NULL OR product_id IS NULL").count() == 0
