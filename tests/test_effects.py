"""Paired tests and doubly robust effects against plain NumPy on the same scores."""

import math

import numpy as np
import pytest
from cohortlift.plans import studies


def brute_signed_ranks(differences):
    d = np.array([x for x in differences if x])
    size = abs(d)
    rank = np.array([(size < s).sum() + ((size == s).sum() + 1) / 2 for s in size])
    n, v = len(d), rank[d > 0].sum()
    ties = sum(t**3 - t for t in np.unique(size, return_counts=True)[1])
    sigma = math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - ties / 48)
    off = v - n * (n + 1) / 4
    z = (off - 0.5 * np.sign(off)) / sigma
    return n, v, sigma, z, math.erfc(abs(z) / math.sqrt(2))


def test_pairs_of_the_study_are_tested(spark, sf001):
    scored = {r.unit_id: r for r in studies._scored_outcomes(spark, sf001).collect()}
    controls = sorted((r.score, r.unit_id) for r in scored.values() if not r.treated)
    scores = np.array([s for s, _ in controls])
    nearest = lambda r: scored[controls[int(np.argmin(abs(scores - r.score)))][1]]
    pairs = [(r, nearest(r)) for r in scored.values() if r.treated]
    got = {r.outcome: r for r in studies.matched_pair_rank_test(spark, sf001).collect()}
    assert set(got) == set(studies.PAIR_OUTCOMES)
    for outcome, r in got.items():
        n, v, *_ = brute_signed_ranks([float(a[outcome]) - float(b[outcome]) for a, b in pairs])
        assert (r.pairs, r.nonzero_pairs) == (len(pairs), n) and r.v == pytest.approx(v)


def test_doubly_robust_effects(spark, sf001):
    rows = studies._scored_outcomes(spark, sf001).collect()
    features = {r.unit_id: r.features for r in studies.design_matrix(spark, sf001).collect()}
    x = np.array([features[r.unit_id] for r in rows], float)
    t, e = np.array([r.treated for r in rows]), np.array([r.score for r in rows])
    got = {r.outcome: r for r in studies.doubly_robust_effect(spark, sf001).collect()}
    assert set(got) == set(studies.PAIR_OUTCOMES)
    for outcome, r in got.items():
        y = np.array([float(u[outcome]) for u in rows])
        centre, mean = x[~t].mean(axis=0), y[~t].mean()
        a = np.vstack([x[~t] - centre, np.eye(x.shape[1])])
        w = np.linalg.lstsq(a, np.concatenate([y[~t] - mean, np.zeros(x.shape[1])]), rcond=None)[0]
        left = y - mean - (x - centre) @ w
        share = np.where(t, left, -left * e / (1 - e))
        effect = share.sum() / t.sum()
        assert (r.n_treated, r.n_control) == (t.sum(), (~t).sum()) and r.mean_treated == pytest.approx(y[t].mean())
        assert r.effect == pytest.approx(effect, rel=1e-5, abs=1e-7)
        assert r.std_error == pytest.approx(np.sqrt(np.square(share - t * effect).sum()) / t.sum(), rel=1e-5)
