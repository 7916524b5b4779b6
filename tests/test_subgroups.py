"""Subgroups with effects of their own, on rows with and without a planted one."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlift.config import job_dir
from cohortlift.operators.subgroups import Condition, find_subgroups, measured_effects, subgroup_number
from cohortlift.plans import matched_studies, studies


def made_up_units(spark, seed, effect):
    draw, n = np.random.default_rng(seed), 3000
    rows = pd.DataFrame({
        "unit_id": range(n), "treated": draw.random(n) < 0.4, "half": np.where(draw.random(n) < 0.5, "choose", "measure"),
        "age": draw.integers(18, 90, n), "flat": 1.0, "device": draw.choice(["desktop", "mobile", "tablet"], n), "w": draw.uniform(0.5, 1.5, n),
    })
    rows["y"] = draw.exponential(10, n) + rows.treated * effect(rows)
    return rows, spark.createDataFrame(rows)


def subgroups_of(df):
    return find_subgroups(df, "y", F.col("w"), ["age", "flat"], ["device"])


def test_a_category_with_an_effect_is_set_apart(spark):
    rows, df = made_up_units(spark, 1, lambda r: 30 * (r.device == "mobile"))
    found = subgroups_of(df)
    assert found == [(Condition("device", "mobile"),), (Condition("device", "mobile", False),)]
    effects = {r.subgroup: r.effect for r in measured_effects(df.withColumn("subgroup", subgroup_number(found)), "y", F.col("w")).collect()}
    for number, inside in ((1, rows.device == "mobile"), (2, rows.device != "mobile")):
        t, c = (rows[inside & (rows.half == "measure") & (rows.treated == arm)] for arm in (True, False))
        assert effects[number] == pytest.approx(np.average(t.y, weights=t.w) - np.average(c.y, weights=c.w))


def test_numbers_divide_near_the_planted_border(spark):
    _, df = made_up_units(spark, 2, lambda r: 40 * (r.age > 60))
    first = subgroups_of(df)[0][0]
    assert first.covariate == "age" and 54 <= first.value <= 66


def test_the_same_effect_everywhere_gives_one_group(spark):
    divided = sum(subgroups_of(made_up_units(spark, seed, lambda r: 20)[1]) != [()] for seed in range(10, 16))
    assert divided == 0


def test_study_units_by_subgroup(spark, sf001):
    rows = matched_studies.effect_by_subgroup(spark, sf001).toPandas()
    units = studies._scored_outcomes(spark, sf001).toPandas()
    both = units.merge(rows, on="unit_id")
    assert len(both) == len(units) == len(rows) and 0.4 < (both.half == "choose").mean() < 0.6
    assert both.groupby(["subgroup", "half", "treated"]).size().min() >= 20
    for _, group in both.groupby("subgroup"):
        t, c = (group[(group.half == "measure") & (group.treated == arm)] for arm in (True, False))
        want = t.total_revenue.mean() - np.average(c.total_revenue, weights=c.score / (1 - c.score))
        assert group.effect.tolist() == pytest.approx([want] * len(group))
    saved = spark.read.parquet(f"{job_dir(spark, 'effect_by_subgroup', sf001)}/subgroups").toPandas()
    assert set(saved.subgroup) == set(both.subgroup) and saved.conditions.str.len().min() > 0
