"""Shared benchmark windows against a scan of every window."""

import re

from client_marts.llm.decontamination import contaminated_texts, contamination, words

from tests.llm.texts import odd_texts, prose, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    found = {}
    for text in filter(None, texts):
        have, hit, named = split(text), set(), set()
        for item, content in items:
            want = split(content)
            n = min(13, len(want))
            for k in range(len(want) - n + 1 if n else 0):
                for i in range(len(have) - n + 1):
                    if have[i : i + n] == want[k : k + n]:
                        hit.update(range(i, i + n))
                        named.add(item)
        if hit:
            found[text] = (len(hit), sorted(str(i) for i in named if i is not None))
    return found


def test_windows_match_every_position(spark):
    item, short = prose(41, 30), prose(42, 5)
    items = [(1, item), (10, item), (2, short), (3, "word"), (4, None), (5, ""), (6, "two Ünits"), (None, prose(43, 20)), (7, "?!")]
    texts = [*odd_texts()[:10], item, item.upper(), f"{prose(44, 50)} {short}, {short}; {prose(45, 9)}", "TWO; Ünits", "two ünits",
             item.replace(" ", "-"), " ".join(item.split()[3:16]), " ".join(item.split()[3:15]), prose(43, 20), "word word"]
    docs, table_of_items = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    keyed = {r.text_key: r.text for r in docs.selectExpr("xxhash64(text) text_key", "text").collect()}
    found = {keyed[r.text_key]: (r.n_hit, r["items"]) for r in contamination(docs, table_of_items).collect()}
    assert found == expected(texts, items)
    bad = {keyed[r.text_key] for r in contaminated_texts(docs, table_of_items).collect()}
    assert bad == {text for text, (n, _) in found.items() if 20 * n >= len(split(text))}


def test_empty_tables(spark):
    docs, items = table(spark, [prose(1, 20)]), spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).count() == 0


def test_words_keep_case_beyond_ascii(spark):
    row = spark.createDataFrame([("Ab-ÉÀ9 c_D",)], "text string").select(words("text").alias("w")).first()
    assert row.w == ["ab", "ÉÀ9", "c", "d"]


def test_plan_has_no_python(spark):
    items = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    plan = contamination(table(spark, odd_texts()), items)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
