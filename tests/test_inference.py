"""Rank tests, proportion tests, skewness, box statistics and quantiles on
small rows built here, checked against values worked out by hand and against
brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F
from cohortlift.operators.ordering import exact_quantiles
from cohortlift.plans import study_tables as ST


def brute_rank_test(treated, control):
    n1, n0 = len(treated), len(control)
    u = sum((1.0 if t > c else 0.5 if t == c else 0.0) for t in treated for c in control)
    values = treated + control
    ties = sum(values.count(v) ** 3 - values.count(v) for v in set(values))
    n = n1 + n0
    sigma = math.sqrt(n1 * n0 / 12 * (n + 1 - ties / (n * (n - 1))))
    d = u - n1 * n0 / 2
    z = (d - 0.5 * (d > 0) + 0.5 * (d < 0)) / sigma
    return u, z, math.erfc(abs(z) / math.sqrt(2))


def frame(spark, treated, control, name="y"):
    rows = [(True, float(v)) for v in treated] + [(False, float(v)) for v in control]
    return spark.createDataFrame(rows, f"treated boolean, {name} double")


def test_rank_test_on_study_units_matches_brute_force(spark, sf001):
    rows = ST.mann_whitney_u(spark, sf001).collect()
    arms = ST._arms(spark, sf001, ST.RANK_OUTCOMES).select("treated", *ST.RANK_OUTCOMES).collect()
    for r in rows:
        t = [float(a[r["outcome"]]) for a in arms if a["treated"] and a[r["outcome"]] is not None]
        c = [float(a[r["outcome"]]) for a in arms if not a["treated"] and a[r["outcome"]] is not None]
        u, z, p = brute_rank_test(t, c)
        assert r["u"] == pytest.approx(u)
        assert r["z"] == pytest.approx(z, rel=1e-9)
        assert r["p_value"] == pytest.approx(p, rel=1e-6)


def test_midranks_sum(spark, sf001):
    ranks = [r["rank"] for r in ST.midranks(spark, sf001).collect()]
    n = len(ranks)
    assert sum(ranks) == pytest.approx(n * (n + 1) / 2)


def counts(spark, x1, n1, x0, n0):
    return spark.createDataFrame([(x1, n1, x0, n0)], "x1 bigint, n1 bigint, x0 bigint, n0 bigint")


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_exact_quantiles_independent_of_buckets(spark, buckets):
    rnd = random.Random(7)
    vals = [float(rnd.randint(0, 40)) for _ in range(301)] + [None]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    _, q = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], buckets)
    s = sorted(v for v in vals if v is not None)
    def lin(p):
        pos = p * (len(s) - 1)
        lo = int(pos)
        return s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (pos - lo)
    assert q[("g",)] == [pytest.approx(lin(p)) for p in (0.25, 0.5, 0.75)]


def test_median_of_even_count(spark):
    df = spark.createDataFrame([("c", float(v)) for v in [1, 2, 3, 4]] + [("c", None)], "g string, v double")
    _, q = exact_quantiles(df, ["g"], "v", [0.5])
    assert q[("c",)] == [2.5]


def test_approx_box_stats_rank_error(spark, sf001):
    rows = {r["cohort_type"]: r for r in ST.approx_box_stats(spark, sf001).collect()}
    arms = ST._arms(spark, sf001, ["total_revenue"]).select("cohort_type", "total_revenue").where(F.col("total_revenue").isNotNull()).collect()
    for label, r in rows.items():
        s = sorted(a["total_revenue"] for a in arms if a["cohort_type"] == label)
        n = len(s)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(s) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        lo, hi = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        inside = [v for v in s if lo <= v <= hi]
        assert (r["lower_whisker"], r["upper_whisker"]) == (min(inside), max(inside))


def test_bucket_is_count_of_cuts_below(spark):
    import bisect
    import random

    from cohortlift.operators.ordering import bucket_of

    rng = random.Random(3)
    for n in [1, 2, 3, 7, 255]:
        cuts = sorted({rng.uniform(-5, 5) for _ in range(n)})
        vals = [rng.uniform(-6, 6) for _ in range(200)] + cuts + [float("nan"), -1e300, 1e300]
        df = spark.createDataFrame([("g", v) for v in vals] + [("h", 0.0)], "g string, v double")
        got = df.select("g", "v", bucket_of(["g"], "v", {("g",): cuts}).alias("b")).collect()
        for r in got:
            v = r["v"]
            want = 0 if r["g"] == "h" else (len(cuts) if v != v else bisect.bisect_left(cuts, v))
            assert r["b"] == want
