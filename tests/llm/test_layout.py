"""Shards, neighbours and web archives against plain computations."""

import hashlib
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from client_marts.llm import archives, neighbours, sharding

from tests.llm.texts import odd_texts, prose, table


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9), st.integers(1, 5))
def test_smallest_capacity_is_the_best_of_all_cuts(sizes, shards):
    best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes))))
               for k in range(shards) for cut in combinations(range(len(sizes) + 1), k))
    assert sharding.smallest_capacity(np.array(sizes), shards) == best
    found = sharding.contiguous_shards(np.array(sizes), shards)
    assert len(found) == len(sizes) and (np.diff(found) >= 0).all()
    assert np.bincount(found, sizes).max() == best


def test_shards_keep_equal_texts_and_number_rows(spark):
    texts = [*odd_texts(), *[prose(k, 30) for k in range(400)], *["the same"] * 300]
    found = sharding.sharded(table(spark, texts, [*range(len(texts) - 2), None, None]), 8).collect()
    assert len(found) == len(texts)
    by_text = {}
    for row in found:
        by_text.setdefault((row.text_crc32, row.size), set()).add(row.shard)
    assert all(len(shards) == 1 for shards in by_text.values())
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.sharded(table(spark, ["x"]).limit(0)).count() == 0


def test_one_huge_group_leaves_the_others_even():
    sizes = np.array([10] * 50 + [1000] + [10] * 50)
    loads = np.bincount(sharding.balanced_shards(sizes, 11), sizes)
    assert loads.max() == 1000 and sorted(loads)[0] == sorted(loads)[-2] == 100


def test_neighbours_match_all_distances(spark):
    pick = np.random.default_rng(2)
    rows = [(i, (pick.normal(size=16) * 10.0 ** (i % 3)).tolist()) for i in range(300)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [float("inf")] + [1.0] * 15), (304, [None] * 16),
           (None, [1.0] * 16), (100, rows[100][1]), (305, rows[100][1]), (400, [1.0, 2.0])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_rows(frame, frame.where("vec_id % 100 = 0"), 5).collect()
    usable = [*rows, odd[6], odd[7]]
    for query in (0, 100, 200):
        rest = usable.copy()
        rest.remove(rows[query])
        best = sorted((float(np.linalg.norm(np.subtract(v, rows[query][1]))), i) for i, v in rest)[:5]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[:2] for g in got] == [(k + 1, i) for k, (_, i) in enumerate(best)]
        assert np.allclose([g[2] for g in got], [d for d, _ in best])
    assert {r.query_id for r in found} == {0, 100, 200}
    assert neighbours.nearest_rows(frame.limit(0), frame.limit(0)).count() == 0


def test_archives_give_back_every_payload_in_chunks(spark, scratch):
    texts = odd_texts()
    pages = spark.createDataFrame([*((i, f"http://h/{i}\r\nX: 1", t) for i, t in enumerate(texts)), (None, None, texts[6])],
                                  "page_id long, url string, html string")
    files = archives.write_archives(pages, f"{scratch}/archives", chunk=1000)
    chunks = archives.read_archives(files, chunk=700).collect()
    ends = {r.page_id: r for r in chunks if r.last}
    for page, text in enumerate(texts):
        content = (text or "").encode()
        assert (ends[page].payload_bytes, ends[page].payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        stored = sorted((r.chunk, bytes(r.data)) for r in chunks if r.page_id == page)
        assert b"".join(data for _, data in stored) == (b"" if page == 7 else content)
        assert (ends[page].record_type, ends[page].refers_to) == (("revisit", 6) if page == 7 else ("response", None))
    assert len(ends) == len(texts) + 1 and ends[None].record_type == "response"
