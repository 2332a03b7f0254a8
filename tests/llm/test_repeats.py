"""Removal of repeated strings against a scan of every position."""

from collections import Counter

import pytest

from client_marts.llm.repeats import LENGTH, without_repeats

from tests.llm.texts import odd_texts, prose, table


def expected(texts, length=LENGTH):
    contents = [(text or "").encode() for text in texts]
    starts = Counter(c[i : i + length] for c in contents for i in range(len(c) - length + 1))
    for content in contents:
        removed = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if starts[content[i : i + length]] > 1:
                removed[i : i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(removed) if x and not (i and removed[i - 1]))
        yield len(content), sum(removed), runs, bytes(b for b, x in zip(content, removed) if not x)


@pytest.mark.parametrize("length", [256, 300, 400, 512])
def test_spans_match_every_position(spark, length):
    passage = prose(11, 120)
    texts = [*odd_texts()[:10], *odd_texts()[11:], prose(3, 4000), "é" * 700, "ab" * 450,
             *(f"{prose(20 + k, 60)} {passage[k:]} {prose(60 + k, 60)}" for k in range(6)),
             passage[: length - 1], passage[:length], prose(99, 90) + passage[150:549], f"{passage} {prose(5, 50)} {passage}"]
    found = without_repeats(table(spark, texts), length).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == list(expected(texts, length))
    assert found[0].key == "x"


def test_long_text_crosses_blocks(spark):
    long = prose(31, 40_000)
    found = without_repeats(table(spark, [long, "start " + long[120_000:140_000] + " end"])).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans) for r in found] == [(20_000, 1), (20_000, 1)] or \
        [(r.n_removed, r.n_spans) for r in found] == [(20_001, 1), (20_001, 1)]


def test_empty_table(spark):
    assert without_repeats(table(spark, ["x"]).limit(0)).count() == 0
