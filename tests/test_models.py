"""Propensity fits compared with a Newton solution of the same objective,
computed here with NumPy on the collected design (small data only)."""

import numpy as np
import pytest

from cohortlift.operators import propensity as PS
from cohortlift.plans import studies as SS
from cohortlift.plans.study_tables import CATEGORICAL_COVARIATES, NUMERIC_COVARIATES


def newton(x, y, penalty):
    """Minimise sum of log-losses + 0.5 * penalty * |w|^2 (intercept free),
    in column-scaled coordinates for conditioning."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-12)
    xs = np.column_stack([np.ones(len(x)), x / scale])
    pen = np.concatenate([[0.0], penalty / scale**2])
    beta = np.zeros(xs.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-xs @ beta))
        grad = xs.T @ (p - y) + pen * beta
        hess = (xs * (p * (1 - p))[:, None]).T @ xs + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta[0], beta[1:] / scale


def collected(spark, data_dir, drop_first):
    filled = SS._prepared(spark, data_dir)
    design = PS.build_design(filled, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES, drop_first=drop_first)
    rows = filled.select("treated", *[t.alias(f"x{i}") for i, t in enumerate(design.terms())]).collect()
    x = np.array([[r[f"x{i}"] for i in range(len(design.names))] for r in rows], dtype=float)
    y = np.array([1.0 if r["treated"] else 0.0 for r in rows])
    return filled, design, x, y


def test_glm_matches_newton(spark, sf001):
    filled, design, x, y = collected(spark, sf001, drop_first=True)
    fit = PS.fit_logistic_mle(filled, design, "treated")
    b0, w = newton(x, y, np.zeros(x.shape[1]))
    assert fit.intercept == pytest.approx(b0, rel=1e-6, abs=1e-9)
    assert np.allclose(fit.coefficients, w, rtol=1e-6, atol=1e-12)


def test_l2_matches_newton(spark, sf001):
    filled, design, x, y = collected(spark, sf001, drop_first=False)
    fit = PS.fit_logistic_l2(filled, design, "treated")
    b0, w = newton(x, y, np.ones(x.shape[1]))
    p_spark = 1 / (1 + np.exp(-(fit.intercept + x @ np.array(fit.coefficients))))
    p_newton = 1 / (1 + np.exp(-(b0 + x @ w)))
    assert np.abs(p_spark - p_newton).max() < 1e-6
    assert np.allclose(fit.coefficients, w, rtol=1e-3, atol=1e-6)


def test_scores_strictly_inside_unit_interval(spark, sf001):
    scores = [r["propensity_score"] for r in SS.propensity_score(spark, sf001).collect()]
    assert all(0 < s < 1 for s in scores)


def test_collinear_design_is_refused(spark):
    rows = [(float(i % 3), float(2 * (i % 3)), i % 2 == 0) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, treated boolean")
    with pytest.raises(PS.ModelError):
        PS.fit_logistic_mle(df, PS.Design(["a", "b"]), "treated")


def test_separated_data_is_refused(spark):
    rows = [(float(i), i >= 20) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, treated boolean")
    with pytest.raises(PS.ModelError):
        PS.fit_logistic_mle(df, PS.Design(["a"]), "treated")


def test_category_levels_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("a",)], "c string")
    assert PS.category_levels(df, ["c"]) == {"c": ["B", "a", "b"]}


def test_separated_level_gives_limiting_scores(spark):
    # Level "z" occurs only among controls: its coefficient has no finite maximum.
    rows = [(float(i % 7), "z" if i < 4 else ("a" if i % 2 else "b"), (i * 7) % 5 < 2 and i >= 4) for i in range(80)]
    df = spark.createDataFrame(rows, "x double, c string, treated boolean")
    design = PS.build_design(df, ["x"], ["c"], drop_first=True)
    with pytest.raises(PS.ModelError):
        PS.fit_logistic_mle(df, design, "treated")
    fit = PS.fit_logistic_mle(df, design, "treated", allow_separation=True)
    scores = {r["c"]: r["s"] for r in df.select("c", fit.score().alias("s")).collect()}
    assert 0 < scores["z"] < 1e-6
