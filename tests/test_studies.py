"""The two full studies, checked step by step against brute force on the
tables each run saves (scored units and pairs)."""

import math

import numpy as np
import pytest

from cohortlift.config import job_dir
from cohortlift.functions.text import threshold_code
from cohortlift.plans import studies as SS
from tests.test_inference import brute_rank_test


def brute_nearest_np(t_ids, t_s, c_ids, c_s):
    out = {}
    for tid, ts in zip(t_ids, t_s):
        d = np.abs(c_s - ts)
        best = d.min()
        cand = np.flatnonzero(d == best)
        k = min(cand, key=lambda i: (c_s[i], c_ids[i]))
        out[tid] = (c_ids[k], best)
    return out


def saved(spark, data_dir, job):
    out = job_dir(spark, job, data_dir)
    return spark.read.parquet(f"{out}/scored_units"), spark.read.parquet(f"{out}/pairs")


def test_study_with_replacement(spark, sf001):
    result = {(r["stage"], r["outcome"]): r for r in SS.study_with_replacement(spark, sf001).collect()}
    scored, pairs = saved(spark, sf001, "study_with_replacement")
    units = {r["unit_id"]: r for r in scored.collect()}
    t = [u for u in units.values() if u["treated"]]
    c = [u for u in units.values() if not u["treated"]]
    want = brute_nearest_np(
        [u["unit_id"] for u in t], np.array([u["propensity_score"] for u in t]),
        [u["unit_id"] for u in c], np.array([u["propensity_score"] for u in c]),
    )
    got = {r["treated_id"]: (r["control_id"], r["distance"]) for r in pairs.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)

    exact = {"link click", "Not link click"}
    raw_t = [u["total_rpa"] for u in t]
    raw_c = [u["total_rpa"] for u in c if u["cohort_type"] == "Not link click"]
    u_raw, z_raw, _ = brute_rank_test(raw_t, raw_c)
    assert result[("raw", "total_rpa")]["u"] == pytest.approx(u_raw)
    assert result[("raw", "total_rpa")]["z"] == pytest.approx(z_raw)
    used = [units[cid] for cid, _ in got.values() if units[cid]["cohort_type"] in exact]
    for outcome in ["total_rpa", "total_rpu", "unique_purchase_clicks", "total_revenue", "site_applicant_num"]:
        r = result[("matched", outcome)]
        tv = [float(u[outcome]) for u in t]
        cv = [float(u[outcome]) for u in used]
        u_stat, z, p = brute_rank_test(tv, cv)
        assert (r["n_treated"], r["n_control"]) == (len(tv), len(cv))
        assert r["distinct_controls"] == len({u["unit_id"] for u in used})
        assert r["u"] == pytest.approx(u_stat) and r["z"] == pytest.approx(z)
        assert r["p_value"] == pytest.approx(p, rel=1e-6)
        assert r["mean_control"] == pytest.approx(sum(cv) / len(cv))
