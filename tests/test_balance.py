"""Covariate balance against NumPy on small rows built here (NULLs, a constant
term, a one-value arm) and, end to end, against brute-force matching on the
scored units."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlift.operators import balance as B
from cohortlift.plans import studies as SS
from tests.test_studies import brute_nearest_np


def np_smd(t, c):
    t = np.array([v for v in t if v is not None], dtype=float)
    c = np.array([v for v in c if v is not None], dtype=float)
    if len(t) < 2 or len(c) < 2:
        return None
    pooled = np.sqrt((t.var(ddof=1) + c.var(ddof=1)) / 2)
    return None if pooled == 0 else (t.mean() - c.mean()) / pooled


def test_standardized_differences_small(spark):
    rows = [
        (True, 1.0, 5.0, 2.0, "a"),
        (True, 3.0, 5.0, None, "b"),
        (True, None, 5.0, None, "a"),
        (False, 2.0, 5.0, 4.0, "b"),
        (False, 6.0, 5.0, None, "b"),
        (False, 7.0, 5.0, None, None),
    ]
    df = spark.createDataFrame(rows, "treated boolean, x double, k double, y double, g string")
    terms = [("x", F.col("x")), ("k", F.col("k")), ("y", F.col("y")), ("g=a", (F.col("g") == "a").cast("int"))]
    got = {r["covariate"]: r for r in B.standardized_differences(df, "treated", terms).collect()}
    assert [got[n]["position"] for n in ("x", "k", "y", "g=a")] == [1, 2, 3, 4]
    x = got["x"]
    assert (x["n_treated"], x["n_control"]) == (2, 3)
    assert x["mean_treated"] == pytest.approx(2.0) and x["mean_control"] == pytest.approx(5.0)
    assert x["smd"] == pytest.approx(np_smd([1.0, 3.0, None], [2.0, 6.0, 7.0]))
    assert got["k"]["smd"] is None
    assert got["y"]["smd"] is None and got["y"]["var_treated"] is None
    ga = got["g=a"]
    assert (ga["n_treated"], ga["n_control"]) == (3, 2)
    assert ga["smd"] == pytest.approx(np_smd([1, 0, 1], [0, 0]))


def test_standardized_differences_weights_repeated_rows(spark):
    df = spark.createDataFrame(
        [(True, 1.0), (True, 2.0), (False, 0.0), (False, 0.0), (False, 3.0)], "treated boolean, x double"
    )
    r = B.standardized_differences(df, "treated", [("x", F.col("x"))]).collect()[0]
    assert r["smd"] == pytest.approx(np_smd([1.0, 2.0], [0.0, 0.0, 3.0]))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_covariate_balance_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r["stage"], r["covariate"]): r for r in SS.covariate_balance(spark, data_dir).collect()}
    scored = SS.propensity_score(spark, data_dir).collect()
    filled = {r["unit_id"]: r for r in SS._prepared(spark, data_dir).collect()}
    t = [r for r in scored if r["treated"]]
    c = [r for r in scored if not r["treated"]]
    nearest = brute_nearest_np(
        [r["unit_id"] for r in t], np.array([r["propensity_score"] for r in t]),
        [r["unit_id"] for r in c], np.array([r["propensity_score"] for r in c]),
    )
    matched_c = [filled[cid] for cid, _ in nearest.values()]
    raw_t = [filled[r["unit_id"]] for r in t]
    raw_c = [filled[r["unit_id"]] for r in c]
    for name in ["q2b_density", "replacement_amount_number", "square_footage", "year_built"]:
        for stage, cs in (("raw", raw_c), ("matched", matched_c)):
            r = got[(stage, name)]
            want = np_smd([u[name] for u in raw_t], [u[name] for u in cs])
            assert (r["n_treated"], r["n_control"]) == (len(raw_t), len(cs))
            assert r["smd"] == pytest.approx(want, rel=1e-6, abs=1e-9)
    levels = sorted({u["device_type"] for u in filled.values()}, key=lambda s: s.encode("utf-8"))
    for lv in levels:
        r = got[("matched", f"device_type={lv}")]
        want = np_smd([int(u["device_type"] == lv) for u in raw_t], [int(u["device_type"] == lv) for u in matched_c])
        assert r["smd"] == pytest.approx(want, rel=1e-6, abs=1e-9) if want is not None else r["smd"] is None
