"""Trained operators: held-out accuracy, odd rows and missing labels."""

import os

import numpy as np
from pyspark.sql import functions as F

from client_marts.llm import language, toxicity, urls
from client_marts.llm.tables import read_table, sampled

from tests.llm.texts import odd_texts, prose, table


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).where("held_out")
    docs = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    assert found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    docs = table(spark, odd_texts())
    model = language.train(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("fr")))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 11}
    assert all(0 <= r.score <= 1 and r.key == "x" for r in found.values())
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.train(docs.withColumn("lang", F.lit(None).cast("string"))) is None


def test_samples_hold_their_share_whatever_repeats(spark):
    copies = spark.range(40_000).selectExpr("id as doc_id", "'the same text' as text")
    count = lambda share: copies.where(sampled(share, "doc_id", "text")).count()
    assert count(1.0) == 40_000 and 300 < count(0.01) < 500 and count(1e-12) == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = toxicity.document_toxicity(spark, folder).where("held_out")
    labels = read_table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic").distinct()
    rates = dict(found.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect())
    assert rates[1] > 0.8 and rates[0] < 0.02


def test_pairs_of_terms_count_beyond_their_sum():
    texts = ["alpha beta", "alpha", "beta", "gamma"] * 60
    toxic = [1.0, 0.0, 0.0, 0.0] * 60
    model = toxicity.fit([toxicity.term_buckets(t) for t in texts], np.array(toxic))
    assert model.score("Beta, ALPHA!") > 0.7 and max(map(model.score, ["alpha", "beta", "gamma", "", None])) < 0.3


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = table(spark, odd_texts())
    labels = spark.createDataFrame([(6, 1), (7, 0), (None, 1), (8, None)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.scored(docs, toxicity.train(docs, labels)).collect()]
    assert len(scores) == len(odd_texts()) and all(0 <= s <= 1 for s in scores)
    assert toxicity.train(docs, labels.limit(0)) is None


def test_url_rules_and_parts(spark):
    cases = [  # url, host, path, rule, verdict (None: the trees')
        ("http://A.Example.NET/en/1?x=/y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"), ("http://net/", "net", "/", "net/", "block"),
        ("http://sub.net", "sub.net", "", None, None), ("x://b.example.com/de/#a?b", "b.example.com", "/de/", "example.com/de/", "block"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, None), ("http://w.org/fr/?q", "w.org", "/fr/", "org/fr/", "allow"),
        ("no address", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("http://h?u=http://net/", "h", "", None, None)]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    found = {r.page_id: r for r in urls.judged(pages).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert urls.judged(pages.limit(0)).count() == 0


def test_url_trees_find_unlisted_hosts(spark):
    names = [prose(i, 3).split() for i in range(360)]  # made-up hosts, of which those with hyphens are unwanted
    good = ["http://" + "".join(name) + f".example.com/en/{i}" for i, name in enumerate(names[:300])]
    bad = [f"http://{name[0]}-{urls.UNWANTED[i % 8]}.example.com/en/{i}" for i, name in enumerate(names[300:])]
    pages = spark.createDataFrame(list(enumerate([*good, *bad, "http://lotto-win.example.com/en/9"])), "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judged(pages).collect()}
    assert found[360] == "block" and [found[i] for i in range(300)] == ["allow"] * 300


def test_url_trees_learn_given_labels(spark):
    hosts = ["".join(prose(i, 3).split()) for i in range(300)]  # made-up hosts; long queries are labelled as unwanted
    rows = [(i, f"http://{host}.example.com/en/" + ("?a=1&b=2&c=3" if i % 3 == 0 else ""), None if i % 10 == 9 else i % 3 == 0)
            for i, host in enumerate(hosts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label boolean")
    found = {r.page_id: r.verdict for r in urls.judged(pages, unwanted=F.col("label")).collect()}
    assert found == {i: "block" if i % 3 == 0 else "allow" for i in range(300)}
    unlabelled = urls.judged(pages, unwanted=F.lit(None).cast("boolean"))
    assert {r.verdict for r in unlabelled.collect()} == {"allow"}
