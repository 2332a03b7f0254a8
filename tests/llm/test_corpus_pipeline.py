"""The corpus pipeline end to end on a small corpus."""

import os

import corpus_pipeline

from tests.llm.texts import odd_texts, prose, table


def test_stages_drop_what_they_should(spark, scratch):
    item = prose(70, 40, "klmnopqrst")
    clean = [prose(100 + k, 150) for k in range(20)]
    passage = prose(71, 120, "klmnopqrst")
    texts = [*clean, clean[0] + " more", f"{prose(72, 60)} {item}", *(f"{prose(80 + k, 300)} {passage}" for k in range(3)), None, "!!"]
    folder = os.path.join(scratch, "corpus")
    table(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(20), 22, 23, 24}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs.where("doc_id > 21"), folder).collect()}
    assert all(passage not in cut[k] and cut[k].startswith(texts[k][:500]) for k in (22, 23, 24))


def test_a_shared_passage_of_fifty_words_is_cut(spark, scratch):
    passage = prose(73, 55)
    assert 256 <= len(passage) < 320
    docs = table(spark, [f"{prose(90 + k, 200)} {passage} {prose(95 + k, 200)}" for k in range(2)] + [prose(99, 300)])
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, scratch).collect()}
    assert [passage[20:-20] in cut[k] for k in range(2)] == [False, False] and [len(cut[k]) > 1500 for k in range(3)] == [True] * 3


def test_stages_take_odd_rows(spark, scratch):
    docs = table(spark, [*odd_texts(), "again", "again"], [*range(len(odd_texts())), 50, 50])
    folder = os.path.join(scratch, "odd-corpus")
    spark.createDataFrame([(1, prose(1, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        stage(spark, docs, folder).count()
    assert corpus_pipeline.drop_near_duplicates(spark, docs, folder).where("doc_id = 50").count() == 1
