"""Whitening against numpy's eigendecomposition, on small invented vectors."""

import numpy as np
import pytest

from cohortlift.llm import whitening

SCHEMA = "vec_id long, embedding array<{}>, component string, cells int"


def vectors(spark, rows, kind="float"):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA.format(kind))


@pytest.mark.parametrize("kind", ["float", "double"])
def test_components_equal_those_of_the_covariance(spark, kind):
    draw = np.random.default_rng(1)
    made = (draw.normal(size=(300, 9)) @ draw.normal(size=(9, 9)) + 3).astype(np.float32).astype(float)
    made[:, 8] = made[:, 7]  # one dimension says nothing new
    rows = [(i, x.tolist()) for i, x in enumerate(made)]
    rows += [(900, rows[5][1]), (5, rows[5][1]), (None, rows[6][1])]
    odd = [(901, None), (902, []), (903, [1.0, None] + [0.0] * 7), (904, [float("nan")] * 9), (905, [float("inf")] * 9), (906, [1.0] * 4)]
    got = whitening.whiten(vectors(spark, rows + odd, kind)).toPandas()
    assert len(got) == 4 * len(rows)

    x = {i: np.floor(256 * np.array(v)) for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-10
    for k in range(4):
        mine = got[got.component == k + 1]
        value, axis = values[-1 - k], axes[:, -1 - k]
        want = np.array([(x[None if i != i else int(i)] - total / n) @ axis for i in mine.vec_id]) / np.sqrt(value)
        assert min(np.abs(mine.whitened - want).max(), np.abs(mine.whitened + want).max()) < 1e-9
        assert np.allclose(mine.explained, value / values.sum())
    deviation = got[(got.vec_id == 17) & (got.component == 1)].deviation.item()
    assert deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[17], total))


def test_components_without_variance_are_left_out(spark):
    line = [(i, [i / 256, 2 * i / 256, 1.0]) for i in range(5)]
    got = whitening.whiten(vectors(spark, line)).collect()
    assert len(got) == 5 and {r.component for r in got} == {1} and got[0].explained == pytest.approx(1)
    assert whitening.whiten(vectors(spark, line[:1] * 3)).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, None), (2, [])])).count() == 0


def test_deviations_are_exact_over_many_partitions(spark):
    x = np.random.default_rng(3).integers(-150, 150, (3000, 8))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = whitening.whiten(vectors(spark, [(i, (v / 256).tolist()) for i, v in enumerate(x)]), components=1).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    n, total = len(x), x.sum(0)
    assert {r.n for r in got} == {n}
    assert {r.vec_id: r.deviation for r in got} == dict(enumerate(((n * x - total) ** 2).sum(1).tolist()))


def test_deviation_beyond_a_long_is_null(spark):
    got = whitening.whiten(vectors(spark, [(1, [0.0]), (2, [1e9])], "double")).collect()
    assert [r.deviation for r in got] == [None, None]


def test_factor_and_rotations_keep_the_matrix():
    draw = np.random.default_rng(2)
    half = draw.normal(size=(7, 4)) * [1, 1e-3, 1, 1e3]
    v = half @ half.T
    factor = whitening.pivoted_cholesky(v)
    assert factor.shape == (7, 4) and np.allclose(factor @ factor.T, v, rtol=1e-12)
    columns = whitening.jacobi_columns(factor)
    assert np.allclose(columns @ columns.T, v, rtol=1e-12)
    lengths = np.linalg.norm(columns, axis=0)
    assert np.allclose((columns / lengths).T @ (columns / lengths), np.eye(4), atol=1e-12)
    assert (np.diff(lengths) <= 0).all()
