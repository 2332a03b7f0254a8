"""Small operators checked against brute force."""

from __future__ import annotations

from collections import Counter

from client_marts.functions.expressions import growth_flag, indicator, synthetic_id
from client_marts.operators.features import category_values, one_hot
from client_marts.operators.relational import expand_counts


def test_expand_counts_spreads_chunks_and_keeps_counts(spark):
    rows = [("hot", 10), ("one", 1), ("zero", 0), ("none", None), ("mid", 7)]
    df = spark.createDataFrame(rows, "k string, n int")
    out = expand_counts(df, "n", chunk=3).groupBy("k").count().collect()
    assert dict((r.k, r["count"]) for r in out) == {"hot": 10, "one": 1, "zero": 1, "none": 1, "mid": 7}


def test_category_values_are_sorted_with_null_last(spark):
    df = spark.createDataFrame([(3,), (1,), (None,), (2,), (1,)], "v int")
    assert category_values(df, "v") == [1, 2, 3, None]


def test_a_catalogue_of_thousands_gets_a_column_each(spark):
    df = spark.range(1500).selectExpr("cast(id as int) product_id")
    assert len(one_hot(df, "product_id", category_values(df, "product_id")).columns) == 1500


def test_one_hot_and_indicator_null_matching(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "p int")
    out = one_hot(df, "p", [1, 2, None]).collect()
    assert [tuple(r) for r in out] == [(1, 0, 0), (0, 0, 1), (0, 1, 0)]
    assert df.select(indicator("p", 5).alias("x")).distinct().collect()[0].x == 0


def test_growth_flag_null_and_ties(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-2.0,), (None,)], "d double")
    assert [r.f for r in df.select(growth_flag("d").alias("f")).collect()] == [1, 0, 0, None]


def test_synthetic_id_spread(spark):
    ids = spark.range(0, 20000).select(synthetic_id("id", "state", 50).alias("s")).collect()
    counts = Counter(r.s for r in ids)
    assert set(counts) == set(range(1, 51))
    assert max(counts.values()) < 1.3 * 20000 / 50 and min(counts.values()) > 0.7 * 20000 / 50
    again = spark.range(0, 20000).repartition(7).select("id", synthetic_id("id", "state", 50).alias("s"))
    first = spark.range(0, 20000).select("id", synthetic_id("id", "state", 50).alias("s"))
    assert again.exceptAll(first).count() == 0
