"""Nearest controls, imputation and whole studies against plain Python on the same rows."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from cohortlift.operators.imputation import Imputation, fit_imputation
from cohortlift.operators.neighbours import nearest_controls
from cohortlift.operators.propensity import Design, FittedModel
from cohortlift.operators.saved_models import load_model, save_model
from cohortlift.plans import exports, extraction, matched_studies, studies
from cohortlift.plans.study_tables import CATEGORICAL_COVARIATES, NUMERIC_COVARIATES
from cohortlift.sources import tables


@pytest.mark.parametrize("k, buckets", [(1, 3), (5, 7), (40, 4)])
def test_nearest_controls_with_ties_equal_brute_force(spark, k, buckets):
    draw = random.Random(k)
    controls = [(draw.randrange(40) / 8, i, float(i % 7)) for i in range(30)] + [(None, 90, 1.0), (math.nan, 91, 1.0)]
    treated = [(draw.randrange(-80, 480) / 64,) for _ in range(60)] + [(1.0,)] * 20 + [(None,)]
    near = nearest_controls(
        spark.createDataFrame(treated, "score double"), spark.createDataFrame(controls, "score double, id long, value double"), k, buckets
    )
    got = {r.score: [tuple(x) for x in r.near] for r in near.collect()}
    assert set(got) == {s for (s,) in treated if s is not None}
    for score, found in got.items():
        assert found == sorted((abs(score - c[0]), *c) for c in controls[:30])[:k]


def test_no_controls_no_neighbours(spark):
    some = spark.createDataFrame([(1.0, 1)], "score double, id long")
    assert nearest_controls(some, some.limit(0)).count() == 0
    assert nearest_controls(some.limit(0), some).count() == 0


def test_imputation_is_kept_for_later_rows(spark):
    schema = "x int, y double, s string, other string"
    fitted = fit_imputation(spark.createDataFrame([(1, None, "b", None), (4, math.nan, "a", None), (None, None, None, None)], schema), ["x", "y"], ["s"])
    later = fitted.apply(spark.createDataFrame([(None, None, None, None), (7, math.nan, "c", "d")], schema)).collect()
    assert [tuple(r) for r in later] == [(2.5, 0.0, "a", None), (7.0, 0.0, "c", "d")]


def penalised_scores(x, treated, others=None):
    """Probabilities minimising half the squared weights plus all log-losses, by Newton's method;
    of the rows in ``others``, if given."""
    others = np.column_stack([np.ones(len(x if others is None else others)), x if others is None else others])
    x, y = np.column_stack([np.ones(len(x)), x]), np.asarray(treated, float)
    scale = np.maximum(abs(x).max(axis=0), 1)  # only for the solver's sake
    x, penalty = x / scale, np.diag([0.0, *(1 / scale[1:] ** 2)])
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if abs(step).max() < 1e-12:
            break
    return 1 / (1 + np.exp(-others / scale @ w))


def design(rows, numbers, categories):
    return pd.concat([rows[numbers].astype(float), pd.get_dummies(rows[categories]).astype(float)], axis=1).to_numpy()


def test_sensitivity_to_the_matching_strategy(spark, sf001):
    revenue = {r.unit_id: r.total_revenue for r in tables.distinct_units(spark, sf001).collect()}
    revenue = {i: 0.0 if v is None or math.isnan(v) else v for i, v in revenue.items()}
    units = studies.propensity_score_l2(spark, sf001).collect()
    treated = [(u.propensity_score, revenue[u.unit_id]) for u in units if u.treated]
    controls = [(u.propensity_score, u.unit_id, revenue[u.unit_id]) for u in units if not u.treated]
    near = [sorted((abs(s - c[0]), *c) for c in controls)[:5] for s, _ in treated]
    width = 0.2 * np.std([u.propensity_score for u in units], ddof=1)
    kept = [i for i, n in enumerate(near) if n[0][0] <= width]
    all_treated = np.mean([v for _, v in treated])
    odds = [c[0] / (1 - c[0]) for c in controls]
    want = {
        "none": (len(treated), all_treated, np.mean([c[2] for c in controls])),
        "nearest": (len(treated), all_treated, np.mean([n[0][3] for n in near])),
        "five_nearest": (len(treated), all_treated, np.mean([np.mean([c[3] for c in n]) for n in near])),
        "caliper": (len(kept), np.mean([treated[i][1] for i in kept]), np.mean([near[i][0][3] for i in kept])),
        "weighting": (len(treated), all_treated, np.average([c[2] for c in controls], weights=odds)),
    }
    got = {r.strategy: tuple(r)[1:] for r in matched_studies.matching_sensitivity(spark, sf001).collect()}
    assert set(got) == set(want)
    for strategy, row in got.items():
        assert row == pytest.approx(want[strategy], rel=1e-9), strategy


def test_study_from_exports(spark, sf001):
    lines = tables.export_lines(spark, sf001).toPandas().query("line_no > 1").sort_values("line_no")
    first = lines.drop_duplicates(["file_name", "line"]).line_id
    rows = exports.load_cohort_exports(spark, sf001).toPandas()
    assert not rows.line_id.isin(first).all()
    rows = rows[rows.line_id.isin(first)].sort_values("line_id").reset_index(drop=True)
    for c in NUMERIC_COVARIATES:
        rows[c] = rows[c].astype(float).fillna(rows[c].median())
    for c in CATEGORICAL_COVARIATES:
        rows[c] = rows[c].fillna(rows[c].mode().min())
    rows["site_applicant_num"] = rows.is_site_applicant.str.lower().eq("yes").astype(float)
    treated = rows.cohort_type.eq("link click").to_numpy()
    score = penalised_scores(design(rows, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES), treated)
    got = {(r.stage, r.outcome): r for r in matched_studies.study_from_exports(spark, sf001).collect()}
    assert len(got) == 2 * len(studies.PAIR_OUTCOMES)
    order = sorted(np.flatnonzero(~treated), key=lambda i: (score[i], rows.line_id[i]))
    near = [order[int(np.argmin(abs(score[order] - score[i])))] for i in np.flatnonzero(treated)]
    for outcome in studies.PAIR_OUTCOMES:
        y = rows[outcome].astype(float).fillna(0).to_numpy()
        for stage, control in (("raw", y[~treated]), ("matched", y[near])):
            r = got[stage, outcome]
            assert (r.n_treated, r.n_control) == (treated.sum(), len(control))
            assert r.mean_treated == pytest.approx(y[treated].mean())
            # Fits agree to some digits only, so a few pairs may be decided the other way.
            close = {"rel": 1e-9} if stage == "raw" else {"rel": 0.02, "abs": 0.02}
            assert r.mean_control == pytest.approx(control.mean(), **close)
            above = (y[treated][:, None] > control).sum() + (y[treated][:, None] == control).sum() / 2
            assert r.u == pytest.approx(above, **close)


def test_study_from_clickstream(spark, sf001):
    rows = extraction.cohorts(spark, sf001).toPandas()
    numbers, categories = matched_studies.CLICKSTREAM_NUMBERS, matched_studies.CLICKSTREAM_CATEGORIES
    rows[numbers] = rows[numbers].astype(float).fillna(0)
    rows[categories] = rows[categories].fillna("0")
    rows["applicant"] = rows.is_site_applicant.eq("Yes")
    treated = rows.cohort.eq("exposed").to_numpy()
    score = penalised_scores(design(rows, numbers, categories), treated).round(9)
    got = {r.outcome: r for r in matched_studies.study_from_clickstream(spark, sf001).collect()}
    assert set(got) == set(matched_studies.CLICKSTREAM_OUTCOMES)
    for outcome, r in got.items():
        y = rows[outcome].astype(float).to_numpy()
        means = pd.Series(y[~treated]).groupby(score[~treated]).mean()
        at = np.array([np.argmin(abs(means.index - s)) for s in score[treated]])
        assert (r.n_treated, r.n_control) == (treated.sum(), (~treated).sum())
        assert (r.mean_treated, r.mean_control) == pytest.approx((y[treated].mean(), y[~treated].mean()))
        assert r.mean_matched_control == pytest.approx(means.to_numpy()[at].mean(), rel=0.02)


def test_gap_intervals_take_the_units_of_one_control_together(spark, sf001):
    units = studies._scored_outcomes(spark, sf001).toPandas().set_index("unit_id")
    pairs = studies.M.match_nearest(studies._scored_outcomes(spark, sf001), "unit_id", "score", "treated").toPandas()
    assert pairs.control_id.duplicated().any()
    got = {r.outcome: r for r in matched_studies.matched_gap_interval(spark, sf001).collect()}
    assert set(got) == set(studies.PAIR_OUTCOMES)
    for outcome, r in got.items():
        treated, control = (units.loc[pairs[side], outcome].to_numpy(float) for side in ("treated_id", "control_id"))
        off = pd.Series(treated - control - (treated - control).mean()).groupby(pairs.control_id).sum()
        error = math.sqrt((off**2).sum()) / len(pairs)
        gap = (treated - control).mean()
        want = (len(pairs), treated.mean(), control.mean(), gap, error, gap - 1.959964 * error, gap + 1.959964 * error)
        assert tuple(r)[1:] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_new_visitors_are_scored_as_the_cohorts_were(spark, sf001):
    numbers, categories = matched_studies.CLICKSTREAM_NUMBERS, matched_studies.CLICKSTREAM_CATEGORIES
    known = extraction.cohorts(spark, sf001).toPandas()
    fills = {c: known[c].astype(float).median() for c in numbers} | {c: known[c].mode().min() for c in categories}
    late = tables.site_sessions(spark, sf001).where("is_site_user and replacement_amount_number is not null and session_ts >= timestamp_ntz'2020-12-01 06:00:00'")
    late = late.select("session_id", *numbers, *categories).distinct().toPandas()
    treated = known.cohort.eq("exposed").to_numpy()
    both = pd.concat([known, late], ignore_index=True)
    for c, fill in fills.items():
        both[c] = (both[c].astype(float) if c in numbers else both[c]).fillna(fill)
    n = len(known)
    x = design(both, numbers, categories)
    x = x[:, x[:n].any(axis=0)]  # levels that only new visitors have say nothing
    want = dict(zip(late.session_id, penalised_scores(x[:n], treated, x[n:])))
    got = {r.session_id: r.score for r in matched_studies.score_new_visitors(spark, sf001).collect()}
    assert got and got == pytest.approx(want, rel=1e-4)


def test_a_saved_model_scores_as_before(spark, tmp_path):
    fills = Imputation({"x": 0.1 + 0.2}, {"s": "b", "empty": "0"})
    model = FittedModel(Design(["x"], {"s": ["", "b", "é"], "empty": []}), -0.1, [1 / 3, 0.7, -2e-17, 5.0])
    save_model(spark, str(tmp_path / "model"), fills, model)
    assert load_model(spark, str(tmp_path / "model")) == (fills, model)


def test_an_empty_arm_gives_no_rows(spark, sf0001, tmp_path):
    units = tables.study_units(spark, sf0001)
    for name, rows in (("none", units.limit(0)), ("controls", units.where("cohort_type = 'Not link click'"))):
        folder = str(tmp_path / name)
        rows.write.parquet(f"{folder}/study_units.parquet")
        for job in (matched_studies.matching_sensitivity, matched_studies.matched_gap_interval, matched_studies.effect_by_subgroup, studies.caliper_matching, studies.matched_pair_rank_test, studies.doubly_robust_effect, studies.propensity_pairs):
            assert job(spark, folder).count() == 0, (name, job)
