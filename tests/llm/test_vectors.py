"""Hard negatives and whitening against plain computations."""

import numpy as np
import pytest

from client_marts.llm import hard_negatives, whitening

ODD = [(900, 1, None), (901, 1, [1, None, 3, 4]), (902, None, [1, 2, 3, 4]), (None, 2, [1, 2, 3, 4]), (904, 0, [0, 0, 0, 0]), (905, 1, [7, 7])]


def _plain_negatives(rows, anchors, positives, negatives):
    """All pairs, in plain Python; rows of each length only meet each other."""
    rows = {i: (label, v) for i, label, v in rows if None not in (i, label, v) and None not in v}
    found = {}
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor and len(v) == len(vector))
        for score, positive in [x for x in scored if rows[x[1]][0] == label][:positives]:
            fit = [x for x in scored if rows[x[1]][0] != label and -30 * score <= -100 * x[0] <= -90 * score][:negatives]
            found.update({(anchor, positive, k + 1): (i, -score, -s) for k, (s, i) in enumerate(fit)})
    return found


@pytest.mark.parametrize("spread", [3, 300])
def test_hard_negatives_match_all_pairs(spark, spread):
    pick = np.random.default_rng(spread)
    centres = pick.normal(size=(6, 4)) * spread
    rows = [(i, int(pick.integers(0, 3)), (centres[i % 6] + pick.normal(size=4) * spread / 4).astype(int).tolist()) for i in range(600)]
    rows = [*rows, *ODD, *[(1000 + i, 1, [spread, spread, 0, 1]) for i in range(300)]]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<int>").selectExpr("*", "0 as block", "'x' as score")
    asked = frame.where("vec_id % 50 = 0 or vec_id in (904, 905)")
    found = hard_negatives.hard_negatives(frame.unionByName(frame.where("vec_id % 9 = 0")), asked.unionByName(asked), 4, 7).collect()
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in found}
    anchors = [r[0] for r in rows if r[0] is not None and (r[0] % 50 == 0 and r[0] != 900 or r[0] in (904, 905))]
    assert len(got) == len(found) and got == _plain_negatives(rows, anchors, 4, 7)


def test_hard_negatives_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(frame, frame).count() == 0


def test_lists_end_early():
    """Rows whose bound is too low are never scored."""
    vectors = np.random.default_rng(1).normal(size=(52_000, 8))
    vectors[:, 0] += np.where(np.arange(len(vectors)) < 2000, 40, -40)
    bounds = np.linalg.norm(vectors, axis=1) * np.where(vectors[:, 0] > 0, 1, -0.5)
    order, read = np.argsort(-bounds), []

    class Counted(hard_negatives.Rows):
        def take(self, some):
            read.append(some)
            return super().take(some)

    rows = Counted(order, np.zeros(len(vectors), int), vectors[order])
    anchor = hard_negatives.Rows(np.array([-1]), np.array([0]), vectors[:1])
    found = list(hard_negatives.walk(rows, bounds[order], anchor, [[(-np.inf, np.inf)]], True, 5, np.float64))
    assert found[0][2].tolist() == np.argsort(-(vectors @ vectors[0]))[:5].tolist()
    assert len(read) == 1


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [7, 7, 7, 1, 1, 1], [1e9, 1, 1 - 1e-9, 1e-3, 0, 0], [3], [2, 2]])
def test_leading_components_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    symmetric = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = whitening.leading_components((symmetric + symmetric.T) / 2, 4)
    assert np.allclose(found, [v for v in values if v > 0][:4], rtol=1e-6 if max(values) > 1e6 else 1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(symmetric @ vectors.T, vectors.T * found, atol=1e-12 * max(values))


def test_whitening_matches_a_full_decomposition(spark):
    pick = np.random.default_rng(4)
    whole = (pick.normal(size=(400, 12)) * np.arange(1, 13) * 5).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(whole)]
    odd = [(900, None), (901, [None] * 12), (902, []), (903, [5, 5]), (904, [5, 5]), (905, [5, 8, 1]), (906, [5, 9, 2])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<long>").selectExpr("*", "1 as width", "1 as n")
    found = whitening.whitened(frame, 5).collect()
    assert {r.vec_id for r in found} == {*range(400), 905, 906}
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (whole - whole.mean(axis=0)) @ vectors / np.sqrt(values)
    got = np.zeros((400, 5))
    sums = whole.sum(axis=0)
    for r in found:
        if r.vec_id < 400:
            got[r.vec_id, r.component - 1] = r.whitened
            assert (r.n, r.deviation) == (400, int(((400 * whole[r.vec_id] - sums) ** 2).sum()))
            assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    signs = np.sign((got * expected[:, :5]).sum(axis=0))
    assert np.allclose(got * signs, expected[:, :5], atol=1e-9)
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in found if r.vec_id > 900) == [(905, 1, 1.0), (906, 1, 1.0)]
    assert whitening.whitened(frame.limit(0)).count() == 0
