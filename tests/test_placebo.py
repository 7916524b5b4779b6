"""Seeded placebo columns: repeatable under any partitioning, with the
stated distributions, and a study that recovers a planted effect."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlift.operators import placebo as G
from cohortlift.plans import placebo as PL


def draws(spark, n, parts):
    base = spark.range(n).repartition(parts)
    return G.add_random_columns(
        base,
        "id",
        7,
        {
            "c": G.Choice(["a", "b", "c"], [0.5, 0.3, 0.2]),
            "k": G.RandInt(3, 7),
            "z": G.Normal(10.0, 2.0),
        },
    ).withColumn("p", G.poisson(7, "p", F.col("id"), F.lit(4.0)))


def test_draws_do_not_depend_on_partitioning(spark):
    a = sorted(map(tuple, draws(spark, 2000, 1).collect()))
    b = sorted(map(tuple, draws(spark, 2000, 13).collect()))
    assert a == b


def test_distributions(spark):
    rows = draws(spark, 40000, 8).collect()
    n = len(rows)
    share = {lv: sum(r["c"] == lv for r in rows) / n for lv in "abc"}
    assert share["a"] == pytest.approx(0.5, abs=0.01) and share["c"] == pytest.approx(0.2, abs=0.01)
    assert {r["k"] for r in rows} == {3, 4, 5, 6}
    zs = [r["z"] for r in rows]
    mean = sum(zs) / n
    sd = math.sqrt(sum((z - mean) ** 2 for z in zs) / (n - 1))
    assert mean == pytest.approx(10.0, abs=0.05) and sd == pytest.approx(2.0, abs=0.05)
    ps = [r["p"] for r in rows]
    pm = sum(ps) / n
    assert pm == pytest.approx(4.0, abs=0.05)
    assert sum((p - pm) ** 2 for p in ps) / (n - 1) == pytest.approx(4.0, abs=0.15)


def test_effect_recovery(spark, sf001):
    rows = {r["planted_effect"]: r for r in PL.placebo_effect_recovery(spark, sf001).collect()}
    for effect, r in rows.items():
        # Matching must remove most of the selection bias of the raw gap.
        assert abs(r["matched_gap"] - effect) < abs(r["raw_gap"] - effect)
        assert abs(r["matched_gap"] - effect) < 4 * r["matched_se"]


def test_random_twins_follow_the_covariates_but_not_the_units(spark, sf001):
    rows = PL.add_random_columns(spark, sf001).collect()
    share = lambda column, level: sum(r[column] == level for r in rows) / sum(r[column] is not None for r in rows)
    assert share("device_type_placebo", "Mobile") == pytest.approx(share("device_type", "Mobile"), abs=0.03)
    years = [r["year_built"] for r in rows if r["year_built"] is not None]
    assert min(years) <= min(r["year_built_placebo"] for r in rows) <= max(r["year_built_placebo"] for r in rows) <= max(years)
    same = sum(r["device_type_placebo"] == r["device_type"] for r in rows) / len(rows)
    assert same < 0.95 * max(share("device_type", x) for x in {r["device_type"] for r in rows} - {None}) + 0.05


def test_treatment_follows_its_score_and_outcomes_its_effect(spark, sf001):
    treated = PL.assign_treatment(spark, sf001)
    high, low = (treated.where(f"exposure_score {x} 0").agg(F.avg(F.col("placebo_treated").cast("int"))).first()[0] for x in "><")
    assert high > 0.5 > low
    mean = lambda effect: PL.inject_outcomes(spark, sf001, effect).where("placebo_treated").agg(F.avg(F.log("revenue_placebo"))).first()[0]
    assert mean(0.5) - mean(0.0) == pytest.approx(0.5)
