"""Near-duplicate groups against links found by comparing all pairs."""

import random

import numpy as np

from client_marts.llm.components import connected_components
from client_marts.llm.near_duplicates import SIGNATURE, candidates, near_duplicates

from tests.llm.texts import odd_texts, prose, table


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(texts, ids, width):
    groups = {i: {i} for i in ids if i is not None}
    sets = [shingles(text, width) for text in texts]
    for i, one in zip(ids, sets):
        for j, other in zip(ids, sets):
            if None not in (i, j) and one and 100 * len(one & other) >= 80 * len(one | other) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    return sorted((str(i), len(s), str(None if i is None else min(groups[i]))) for i, s in zip(ids, sets))


def test_groups_match_all_pairs(spark):
    base = prose(7, 120).split()
    edited = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 110, 3)]
    texts = [*odd_texts(), *edited, *edited[:5], "same", "same text twice", "Same TEXT twice"]
    ids = [*range(100, 100 + len(texts) - 3), None, 3, 3]
    for width in (2, 5):
        found = near_duplicates(table(spark, texts, ids), width).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected(texts, ids, width)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_separately_edited_copies_are_linked_through_their_original(spark):
    base = prose(11, 200).split()
    texts = [" ".join(base)]
    for copy in range(400):
        words, picked = list(base), random.Random(copy)
        for place in picked.sample(range(1, 199), 9):
            words[place] = f"edit{copy}x{place}"
        texts.append(" ".join(words))
    ids = list(range(len(texts)))
    found = near_duplicates(table(spark, texts), 2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected(texts, ids, 2)
    assert sum(r.kept for r in found) < 20


def test_pairs_among_many_texts_with_a_common_template(spark):
    template, texts = prose(12, 130), []
    for k in range(500):
        own = [f"own{k}x{i}" for i in range(30)]
        texts.append(" ".join([template, *own]))
        if k % 10 == 0:
            texts.append(" ".join([template, *own[:22], *(f"new{k}x{i}" for i in range(8))]))
    found = near_duplicates(table(spark, texts), 2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected(texts, range(len(texts)), 2)
    assert sum(r.kept for r in found) == 500


def test_low_estimates_are_still_checked(spark):
    one = np.arange(SIGNATURE, dtype=">u4")
    other = np.where(np.arange(SIGNATURE) < 36, one, one + 100).astype(">u4")
    sets = spark.createDataFrame([(1, one.tobytes()), (2, other.tobytes())], "text_key long, signature binary")
    assert [tuple(pair) for pair in candidates(sets, 0.8, 2).collect()] == [(1, 2)]


def test_empty_table(spark):
    assert near_duplicates(table(spark, ["x"]).limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (300, 300), (500, 400), (None, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 400: 400, 500: 400}
