"""Whole studies from the data as it arrives, and how far a finding depends on the matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage, job_dir
from cohortlift.operators import matching as M
from cohortlift.operators import propensity as PS
from cohortlift.operators import ranks as R
from cohortlift.operators import subgroups as G
from cohortlift.operators.cleaning import is_treated
from cohortlift.operators.cohorts import FACT_WINDOW
from cohortlift.operators.imputation import fit_imputation
from cohortlift.operators.neighbours import nearest_controls
from cohortlift.operators.saved_models import load_model, save_model
from cohortlift.plans import extraction, studies
from cohortlift.plans.study_tables import CATEGORICAL_COVARIATES, NUMERIC_COVARIATES
from cohortlift.sources import csv_exports as X
from cohortlift.functions.timeparse import utc_bound
from cohortlift.sources import tables

CLICKSTREAM_NUMBERS = ["year_built", "replacement_amount_number", "square_footage"]
CLICKSTREAM_CATEGORIES = ["purchase_status", "device_type", "user_visit_type", "residence_type", "construction_type"]
CLICKSTREAM_OUTCOMES = ["total_rpu", "applicant", "other_purchase_link_click_count"]


def matching_sensitivity(spark: SparkSession, data_dir: str, width: float = 0.2, neighbours: int = 5) -> DataFrame:
    """Does the revenue gap depend on how controls are chosen?  Mean revenue of treated units and
    of what they are compared with: all controls, the nearest by score, the nearest few, the nearest
    within ``width`` standard deviations of all scores, and all controls weighted by their odds of
    treatment.  No rows if an arm is empty."""
    filled = studies._prepared(spark, data_dir)
    schema = "strategy string, n_treated bigint, mean_treated double, mean_control double"
    if not studies.has_both_arms(filled):
        return spark.createDataFrame([], schema)
    value, score, t = F.col("total_revenue"), F.col("score"), F.col("treated")
    units = cut_lineage(filled.select("unit_id", "treated", "total_revenue", studies._l2(filled).score().alias("score")))
    odds = F.when(~t, score / (1 - score))
    whole = units.agg(
        F.count_if(t).alias("n"), F.avg(F.when(t, value)).alias("treated"), F.avg(F.when(~t, value)).alias("control"),
        (F.sum(odds * value) / F.sum(odds)).alias("weighted"), F.stddev_samp("score").alias("spread"),
    ).first()
    near = nearest_controls(units.where(t), units.where(~t).select("score", F.col("unit_id").alias("id"), value.alias("value")), neighbours)
    # Units with one score share their controls, so sums are by score.
    by_score = units.where(t).groupBy("score").agg(F.count("*").alias("n"), F.sum(value).alias("total")).join(near, "score")
    first, n = F.element_at("near", 1), F.col("n")
    few = F.aggregate("near", F.lit(0.0), lambda total, x: total + x["value"]) / F.size("near")
    inside = first["distance"] <= width * whole.spread
    found = by_score.agg(
        (F.sum(n * first["value"]) / F.sum(n)).alias("nearest"), (F.sum(n * few) / F.sum(n)).alias("few"),
        F.coalesce(F.sum(F.when(inside, n)), F.lit(0)).alias("n_inside"),
        (F.sum(F.when(inside, F.col("total"))) / F.sum(F.when(inside, n))).alias("treated_inside"),
        (F.sum(F.when(inside, n * first["value"])) / F.sum(F.when(inside, n))).alias("nearest_inside"),
    ).first()
    rows = [
        ("none", whole.n, whole.treated, whole.control),
        ("nearest", whole.n, whole.treated, found.nearest),
        ("five_nearest", whole.n, whole.treated, found.few),
        ("caliper", found.n_inside, found.treated_inside, found.nearest_inside),
        ("weighting", whole.n, whole.treated, whole.weighted),
    ]
    return spark.createDataFrame(rows, schema)


def study_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched study on cohort exports as they come: lines are parsed, lines of a retried export
    dropped, missing covariates imputed, and outcomes tested before and after matching on a
    penalised-model score.  Malformed lines go to the table ``quarantine`` with a reason.
    Without units in both arms nothing is matched."""
    parsed = cut_lineage(X.parse_export_lines(tables.export_lines(spark, data_dir)))
    studies.save_table(X.malformed_lines(parsed), f"{job_dir(spark, 'study_from_exports', data_dir)}/quarantine")
    repeat = F.row_number().over(Window.partitionBy("file_name", "line").orderBy("line_no"))
    units = X.valid_rows(parsed.withColumn("repeat", repeat).where("repeat = 1"))
    units = units.withColumns({"treated": is_treated(F.col("cohort_type")), "site_applicant_num": (F.lower("is_site_applicant") == "yes").cast("double")})
    units = PS.prepare(units, studies.PAIR_OUTCOMES)
    units = cut_lineage(fit_imputation(units, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES).apply(units))
    both = studies.has_both_arms(units)
    scored = cut_lineage(units.withColumn("score", studies._l2(units).score())) if both else units.withColumn("score", F.lit(None).cast("double"))
    matched = M.matched_table(scored, M.match_nearest(scored, "line_id", "score", "treated"), "line_id")
    stage = lambda df, name: R.rank_test(df, "treated", studies.PAIR_OUTCOMES).select(
        F.lit(name).alias("stage"), "outcome", "n_treated", "n_control", "mean_treated", "mean_control", "u", "z", "p_value"
    )
    return stage(scored, "raw").unionByName(stage(matched, "matched"))


def study_from_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are exposed users worth more than similar unexposed ones?  Cohorts are extracted from the click
    stream and site facts and scored, and each exposed row is compared with the mean of all unexposed
    rows that share the score nearest to its own.  No rows if an arm is empty."""
    rows = extraction.cohorts(spark, data_dir).withColumns({
        "treated": F.col("cohort") == "exposed",
        "applicant": (F.col("is_site_applicant") == "Yes").cast("double"),
        **{c: F.col(c).cast("double") for c in ("total_rpu", "other_purchase_link_click_count")},
    })
    rows = cut_lineage(PS.prepare(rows.select("treated", *CLICKSTREAM_NUMBERS, *CLICKSTREAM_CATEGORIES, *CLICKSTREAM_OUTCOMES), CLICKSTREAM_NUMBERS + CLICKSTREAM_CATEGORIES))
    if not studies.has_both_arms(rows):
        return spark.createDataFrame([], "outcome string, n_treated bigint, n_control bigint, mean_treated double, mean_control double, mean_matched_control double")
    design = PS.build_design(rows, CLICKSTREAM_NUMBERS, CLICKSTREAM_CATEGORIES, drop_first=False)
    score = PS.fit_logistic_l2(rows, design, "treated").score()
    by_score = cut_lineage(rows.groupBy("treated", score.alias("score")).agg(F.count("*").alias("n"), *[F.sum(o).alias(o) for o in CLICKSTREAM_OUTCOMES]))
    t, n = F.col("treated"), F.col("n")
    controls = by_score.where(~t).select("score", F.lit(0).alias("id"), *[(F.col(o) / n).alias(o) for o in CLICKSTREAM_OUTCOMES])
    near = nearest_controls(by_score.where(t), controls).select("score", F.element_at("near", 1).alias("near"))
    compared = by_score.join(near.withColumn("treated", F.lit(True)), ["treated", "score"], "left")
    long = compared.select("treated", "n", F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).alias("total"), F.col("near")[o].alias("matched")) for o in CLICKSTREAM_OUTCOMES
    ])).alias("x")).select("treated", "n", "x.*")
    of = lambda arm, x: F.sum(F.when(arm, x))
    return long.groupBy("outcome").agg(
        of(t, n).alias("n_treated"), of(~t, n).alias("n_control"), (of(t, F.col("total")) / of(t, n)).alias("mean_treated"),
        (of(~t, F.col("total")) / of(~t, n)).alias("mean_control"), (of(t, n * F.col("matched")) / of(t, n)).alias("mean_matched_control"),
    )


def matched_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain are the matched gaps when controls are reused?  Standard errors and 95 % intervals
    that take all treated units of one control together.  No rows if an arm is empty."""
    scored = studies._scored_outcomes(spark, data_dir)
    outcomes = studies.PAIR_OUTCOMES
    side = lambda name: scored.select(F.col("unit_id").alias(f"{name}_id"), *[F.col(o).cast("double").alias(o) for o in outcomes])
    pairs = M.match_nearest(scored, "unit_id", "score", "treated")
    # One row for each control, however many treated units share it.
    shared = pairs.join(side("treated"), "treated_id").groupBy("control_id").agg(F.count("*").alias("n"), *[F.sum(o).alias(f"of_{o}") for o in outcomes])
    long = cut_lineage(shared.join(side("control"), "control_id").select("n", F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"of_{o}").alias("treated"), (F.col("n") * F.col(o)).alias("control")) for o in outcomes
    ])).alias("x")).select("n", "x.*"))
    n = F.sum("n")
    gaps = long.groupBy("outcome").agg(n.alias("n_treated"), (F.sum("treated") / n).alias("mean_treated"), (F.sum("control") / n).alias("mean_control"))
    gaps = gaps.withColumn("gap", F.col("mean_treated") - F.col("mean_control"))
    off = F.col("treated") - F.col("control") - F.col("n") * F.col("gap")
    # One row for each outcome is broadcast.
    errors = long.join(F.broadcast(gaps.select("outcome", "gap")), "outcome").groupBy("outcome").agg((F.sqrt(F.sum(off * off)) / n).alias("std_error"))
    reach = 1.959964 * F.col("std_error")
    return gaps.join(errors, "outcome").withColumns({"lower": F.col("gap") - reach, "upper": F.col("gap") + reach})


def score_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely were visitors who came after the study to use the feature?  The model is fitted on
    the study's cohorts, saved with its fills and levels, and new sessions are scored with what was
    loaded.  No rows if a cohort is empty."""
    rows = cut_lineage(extraction.cohorts(spark, data_dir, revenue_only=True).select((F.col("cohort") == "exposed").alias("treated"), *CLICKSTREAM_NUMBERS, *CLICKSTREAM_CATEGORIES))
    if not studies.has_both_arms(rows):
        return spark.createDataFrame([], "session_id bigint, account_id bigint, score double")
    fills = fit_imputation(rows, CLICKSTREAM_NUMBERS, CLICKSTREAM_CATEGORIES)
    filled = cut_lineage(fills.apply(rows))
    design = PS.build_design(filled, CLICKSTREAM_NUMBERS, CLICKSTREAM_CATEGORIES, drop_first=False)
    path = f"{job_dir(spark, 'score_new_visitors', data_dir)}/model"
    save_model(spark, path, fills, PS.fit_logistic_l2(filled, design, "treated"))
    fills, model = load_model(spark, path)
    late = (F.col("is_site_user") == F.lit(True)) & F.col("replacement_amount_number").isNotNull() & (F.col("session_ts") >= utc_bound(FACT_WINDOW.end, FACT_WINDOW.zone))
    sessions = tables.site_sessions(spark, data_dir).where(late).select("session_id", "account_id", *CLICKSTREAM_NUMBERS, *CLICKSTREAM_CATEGORIES)
    return fills.apply(tables.copies_once(sessions, "session_id")).select("session_id", "account_id", model.score().alias("score"))


def effect_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users does the feature affect differently?  Every unit with its subgroup and the effect on
    revenue measured there.  The conditions that bound each subgroup are saved as the table
    ``subgroups``.  No rows if an arm is empty."""
    scored = studies._scored_outcomes(spark, data_dir)
    if not studies.has_both_arms(scored):
        return spark.createDataFrame([], "unit_id bigint, half string, subgroup int, effect double")
    half = F.when(F.pmod(F.xxhash64("unit_id"), F.lit(2)) == 0, "choose").otherwise("measure")
    units = scored.withColumn("half", half)
    weight = F.when(F.col("treated"), 1.0).otherwise(F.col("score") / (1 - F.col("score")))
    found = G.find_subgroups(units, "total_revenue", weight, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES)
    units = units.withColumn("subgroup", G.subgroup_number(found))
    effects = G.measured_effects(units, "total_revenue", weight)
    named = spark.createDataFrame([(i, " and ".join(map(str, c)) or "all units") for i, c in enumerate(found, 1)], "subgroup int, conditions string")
    effects = studies.save_table(named.join(effects, "subgroup", "left"), f"{job_dir(spark, 'effect_by_subgroup', data_dir)}/subgroups")
    # One row for each of at most eight subgroups is broadcast.
    return units.join(F.broadcast(effects), "subgroup").select("unit_id", "half", "subgroup", "effect")
