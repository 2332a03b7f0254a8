"""Shared lines against a plain search, while documents come and go."""

import random

import numpy as np

from client_marts.llm import line_index

from tests.llm.texts import odd_texts, prose, table


def _plain(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """What is left of each document, by the first holder of every key."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(line_index.BLANK))
    first = {}
    for doc in sorted(docs):
        for line in (docs[doc] or "").split("\n"):
            first.setdefault(key(line), doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < line_index.LEAST_LENGTH or first[key(line)] == doc]
        out[doc] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def _found(index, docs) -> dict:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in index.deduplicated(docs).collect()}


def test_filter_finds_all_it_holds_and_forgets_what_is_removed():
    hashes = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 90_000))
    held = line_index.CuckooFilter()
    assert held.add(hashes[:50_000]).mean() < 0.001
    held = line_index.CuckooFilter(bytes(held))
    there = held.add(hashes[50_000:])
    assert len(held.tables) == 2 and held.holds(hashes).all() and held.add(hashes).all()
    taken = hashes[50_000:][~there]
    held.remove(taken)
    assert held.holds(hashes[:50_000]).all() and held.holds(taken).mean() < 0.002


def test_lines_return_when_their_first_holder_leaves(spark, scratch):
    pick = random.Random(5)
    common = [prose(k, 4) for k in range(60)] + ["short", "", "  Ünïcode LINE of words \t", " ünïcode line of words"]
    texts = [*odd_texts(), *["\n".join(pick.choices(common, k=pick.randint(1, 9)) + [prose(100 + k, 5)]) for k in range(150)]]
    docs = dict(enumerate(texts))
    frame = table(spark, texts)
    index = line_index.LineIndex(spark, f"{scratch}/lines")
    index.add(frame.where("doc_id % 3 = 0"))
    index.add(frame.where("doc_id % 3 > 0"))
    assert _found(index, frame) == _plain(docs)
    gone = set(range(10, 100))
    index.remove(frame.where("doc_id between 10 and 99 or doc_id is null"))
    left = frame.where("doc_id not between 10 and 99")
    assert _found(index, left) == _plain({k: v for k, v in docs.items() if k not in gone})
    index.add(frame.where("doc_id between 10 and 99"))
    assert _found(index, frame) == _plain(docs)
    counts = {r.first_doc: r.references for r in index.repeated().collect()}
    assert counts and min(counts.values()) >= 2


def test_filters_hold_each_live_key_once(spark, scratch):
    """Removing everything empties the filters, so no mark was lost or left behind."""
    frame = table(spark, [f"the same line\nline number {k % 50}\nonly in {k} here" for k in range(300)])
    index = line_index.LineIndex(spark, f"{scratch}/emptied")
    index.add(frame.where("doc_id < 200"))
    index.add(frame.where("doc_id >= 200"))
    marks = lambda: sum(int((t > 0).sum()) for r in spark.read.parquet(f"{index._changes()[-1][2]}/filters").where("filter is not null").collect()
                        for t in line_index.CuckooFilter(r["filter"]).tables)
    assert 350 <= marks() <= 351
    index.remove(frame.where("doc_id % 2 = 0"))
    index.remove(frame)
    assert marks() == 0


def test_rows_without_an_id_and_with_shared_ids(spark, scratch):
    frame = table(spark, ["one line here\nx", "one line here", "ONE line here\nsecond line", "one line here"], [None, 5, 5, 7])
    index = line_index.LineIndex(spark, f"{scratch}/shared-ids")
    index.add(frame)
    found = sorted((r.doc_id or 0, r.n_dropped) for r in index.deduplicated(frame).collect())
    assert found == [(0, 0), (5, 0), (5, 0), (7, 1)]
    empty = line_index.LineIndex(spark, f"{scratch}/no-lines")
    empty.add(frame.limit(0))
    assert empty.deduplicated(frame.limit(0)).count() == 0
