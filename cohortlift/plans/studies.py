"""Propensity jobs over the study population: design matrices, model fits,
scores, match pairs, matched tables, and the two full studies (the one that
reuses controls and the one that matches one-to-one without reuse)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage, job_dir
from cohortlift.functions.text import threshold_code, yes_no_flag
from cohortlift.operators import balance as B
from cohortlift.operators import cleaning as K
from cohortlift.operators import matching as M
from cohortlift.operators import proportions as P
from cohortlift.operators import propensity as PS
from cohortlift.operators import ranks as R
from cohortlift.operators import summaries as S
from cohortlift.plans.study_tables import CATEGORICAL_COVARIATES, NUMERIC_COVARIATES, _arms, units

STUDY_OUTCOMES = ["total_rpa", "total_rpu", "unique_purchase_clicks", "total_revenue"]
PAIR_OUTCOMES = [*STUDY_OUTCOMES, "site_applicant_num"]

# Reference SQL (DuckDB): nearest control on q2b_density by brute force over
# all (treated, control) pairs, ties to lower control score then lower id.
MATCH_NEAREST_SQL = """
WITH u AS (SELECT DISTINCT * FROM study_units WHERE q2b_density IS NOT NULL AND NOT isnan(q2b_density)),
t AS (SELECT unit_id, q2b_density AS s FROM u WHERE cohort_type = 'link click'),
c AS (SELECT unit_id, q2b_density AS s FROM u WHERE cohort_type = 'Not link click'),
r AS (
  SELECT t.unit_id AS treated_id, c.unit_id AS control_id, abs(t.s - c.s) AS distance,
         row_number() OVER (PARTITION BY t.unit_id ORDER BY abs(t.s - c.s), c.s, c.unit_id) AS k
  FROM t, c
)
SELECT treated_id, control_id, distance FROM r WHERE k = 1
"""

MATCHED_TABLE_SQL = (
    "WITH p AS ("
    + MATCH_NEAREST_SQL
    + """), u AS (SELECT DISTINCT * FROM study_units),
rows AS (
  SELECT treated_id AS pair_id, 'treated' AS role, treated_id AS unit_id FROM p
  UNION ALL
  SELECT treated_id, 'control', control_id FROM p
)
SELECT pair_id, role, rows.unit_id, total_revenue FROM rows JOIN u ON rows.unit_id = u.unit_id
"""
)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing an earlier run) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units, treated when the label is exactly the treated label,
    with every missing value filled by type.  The table is read by the level
    scan, the rank check, every solver pass and the scoring, so it is
    materialised once instead of repeating the scan and the de-duplication
    shuffle for each of them."""
    u = units(spark, data_dir).withColumn("treated", K.is_treated(F.col("cohort_type")))
    return cut_lineage(K.fill_missing_by_type(u))


def _glm(filled: DataFrame, allow_separation: bool = True) -> PS.FittedModel:
    """Unpenalised model with first levels dropped.  For scoring, separated
    units take their limiting scores; the coefficient report refuses them."""
    design = PS.build_design(filled, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES, drop_first=True)
    return PS.fit_logistic_mle(filled, design, "treated", allow_separation=allow_separation)


def _l2(filled: DataFrame) -> PS.FittedModel:
    design = PS.build_design(filled, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES, drop_first=False)
    return PS.fit_logistic_l2(filled, design, "treated")


def has_both_arms(units: DataFrame) -> bool:
    """Whether there are both treated and other units, without which no model can be fitted."""
    return units.select("treated").distinct().count() == 2


def _score(filled: DataFrame, fit: Callable[[DataFrame], PS.FittedModel]) -> Column:
    """Scores by the model that ``fit`` finds; missing where an arm is empty, so nothing is matched."""
    return fit(filled).score() if has_both_arms(filled) else F.lit(None).cast("double")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity design per unit: four numeric covariates, then one 0/1
    entry per level of each categorical covariate, with the term names."""
    filled = _prepared(spark, data_dir)
    design = PS.build_design(filled, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES, drop_first=False)
    return filled.select(
        "unit_id",
        "treated",
        F.array(*design.terms()).alias("features"),
        F.array(*[F.lit(n) for n in design.names]).alias("feature_names"),
    )


def fit_propensity_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2-penalised logistic propensity model."""
    return _l2(_prepared(spark, data_dir)).coefficient_table(spark)


def fit_propensity_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the unpenalised binomial logit propensity model."""
    return _glm(_prepared(spark, data_dir), allow_separation=False).coefficient_table(spark)


def propensity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's probability of exposure under the unpenalised model."""
    filled = _prepared(spark, data_dir)
    return filled.select("unit_id", "treated", _glm(filled).score().alias("propensity_score"))


def propensity_score_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's probability of exposure under the penalised model."""
    filled = _prepared(spark, data_dir)
    return filled.select("unit_id", "treated", _l2(filled).score().alias("propensity_score"))


def propensity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-propensity pairs (controls reusable) under the unpenalised
    model; the scored units and the pairs are saved as tables."""
    filled = _prepared(spark, data_dir)
    scored = filled.select("unit_id", "treated", _score(filled, _glm).alias("propensity_score"))
    out = job_dir(spark, "propensity_pairs", data_dir)
    scored = save_table(scored, f"{out}/scored_units")
    pairs = M.match_nearest(scored, "unit_id", "propensity_score", "treated")
    return save_table(pairs, f"{out}/pairs")


def caliper_matching(spark: SparkSession, data_dir: str, width: float = 0.2) -> DataFrame:
    """Nearest control by penalised-model score for each treated unit, or none if
    it is farther than ``width`` standard deviations of all scores.  The caliper and
    the numbers of matched and dropped units are saved as the table ``report``."""
    filled = _prepared(spark, data_dir)
    scored = cut_lineage(filled.select("unit_id", "treated", _score(filled, _l2).alias("score")))
    caliper = width * (scored.agg(F.stddev_samp("score")).first()[0] or 0.0)
    pairs = M.match_nearest(scored, "unit_id", "score", "treated")
    near = pairs.select("treated_id", F.when(F.col("distance") <= caliper, F.col("control_id")).alias("control_id"))
    side = lambda name: scored.select(F.col("unit_id").alias(f"{name}_id"), F.col("score").alias(f"{name}_score"))
    out = job_dir(spark, "caliper_matching", data_dir)
    result = save_table(
        near.join(side("treated"), "treated_id").join(side("control"), "control_id", "left").select("treated_id", "control_id", "treated_score", "control_score"),
        f"{out}/pairs",
    )
    save_table(
        result.agg(F.lit(caliper).alias("caliper"), F.count("control_id").alias("matched"), F.count_if(F.col("control_id").isNull()).alias("dropped")),
        f"{out}/report",
    )
    return result


def _scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled units with their penalised-model ``score`` and the outcomes of PAIR_OUTCOMES."""
    filled = _prepared(spark, data_dir).withColumn("site_applicant_num", yes_no_flag(F.col("is_site_applicant")))
    return cut_lineage(filled.withColumn("score", _score(filled, _l2)))


def matched_pair_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do treated units differ from their own nearest-scored control?  Signed-rank test of the
    outcome differences within pairs, which tests of independent samples ignore."""
    scored = _scored_outcomes(spark, data_dir)
    pairs = M.match_nearest(scored, "unit_id", "score", "treated")
    side = lambda name: scored.select(F.col("unit_id").alias(f"{name}_id"), *[F.col(o).cast("double").alias(f"{name}_{o}") for o in PAIR_OUTCOMES])
    both = pairs.join(side("treated"), "treated_id").join(side("control"), "control_id")
    return R.signed_rank_test(both.select(*[(F.col(f"treated_{o}") - F.col(f"control_{o}")).alias(o) for o in PAIR_OUTCOMES]), PAIR_OUTCOMES)


def doubly_robust_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect on treated units that is right if either the propensity model or the model of the
    outcome among controls is.  Outcomes are compared by what the outcome model leaves over, with
    controls weighted by their odds of treatment.  No rows if an arm is empty."""
    scored = _scored_outcomes(spark, data_dir)
    t, odds = F.col("treated"), F.col("score") / (1 - F.col("score"))
    arms = scored.agg(F.count_if(t).alias("n_treated"), F.count_if(~t).alias("n_control")).first()
    if not (arms.n_treated and arms.n_control):
        return spark.createDataFrame([], "outcome string, n_treated bigint, n_control bigint, mean_treated double, effect double, std_error double")
    controls = scored.where(~t)
    design = PS.build_design(scored, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES, drop_first=False)
    left_over = {o: F.col(o) - PS.fit_ridge(controls, design, o).linear_predictor() for o in PAIR_OUTCOMES}
    # Each unit's share of the effect: what is left over, weighted and signed by its arm.
    shares = scored.select("treated", *PAIR_OUTCOMES, *[(r * F.when(t, 1.0).otherwise(-odds)).alias(f"_{o}") for o, r in left_over.items()])
    long = shares.select("treated", F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("value"), F.col(f"_{o}").alias("share")) for o in PAIR_OUTCOMES
    ])).alias("x")).select("treated", "x.*")
    effects = cut_lineage(long.groupBy("outcome").agg(
        F.count_if(t).alias("n_treated"), F.count_if(~t).alias("n_control"), F.avg(F.when(t, F.col("value"))).alias("mean_treated"),
        (F.sum("share") / F.count_if(t)).alias("effect"),
    ))
    off = F.col("share") - F.when(t, F.col("effect")).otherwise(0.0)
    errors = long.join(F.broadcast(effects), "outcome").groupBy("outcome").agg((F.sqrt(F.sum(off * off)) / F.count_if(t)).alias("std_error"))
    return effects.join(errors, "outcome")


def _density_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arms(spark, data_dir, ["q2b_density", "total_revenue"])


def match_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest control on q2b_density for every exposed unit (reuse allowed)."""
    return M.match_nearest(_density_arms(spark, data_dir), "unit_id", "q2b_density", "treated")


def match_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy one-to-one pairs on q2b_density without reuse of controls."""
    return M.match_greedy(_density_arms(spark, data_dir), "unit_id", "q2b_density", "treated")


def matched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-score pairs on q2b_density expanded to treated and control
    rows with their total revenue."""
    arms = _density_arms(spark, data_dir)
    pairs = M.match_nearest(arms, "unit_id", "q2b_density", "treated")
    return M.matched_table(arms.select("unit_id", "total_revenue"), pairs).select(
        "pair_id", "role", "unit_id", "total_revenue"
    )


def matched_table_without_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of the greedy one-to-one sample on q2b_density, each once, with
    their original columns and no pair id or score."""
    arms = _density_arms(spark, data_dir)
    pairs = M.match_greedy(arms, "unit_id", "q2b_density", "treated")
    ids = M.pair_rows(pairs).select("unit_id")
    return arms.join(ids, "unit_id", "left_semi").select("unit_id", "cohort_type", "q2b_density", "total_revenue")


def _gap_row(df: DataFrame, stage: str) -> DataFrame:
    t = F.col("treated")
    return df.agg(
        F.count_if(t).alias("n_treated"),
        F.count_if(~t).alias("n_control"),
        F.avg(F.when(t, F.col("total_revenue"))).alias("mean_treated"),
        F.avg(F.when(~t, F.col("total_revenue"))).alias("mean_control"),
    ).select(
        F.lit(stage).alias("stage"),
        "n_treated",
        "n_control",
        "mean_treated",
        "mean_control",
        (F.col("mean_treated") - F.col("mean_control")).alias("gap"),
    )


def matched_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do exposed units still earn more after propensity matching?  Mean
    total revenue of the arms before matching and over the matched table
    (treated units plus one control row per use)."""
    filled = _prepared(spark, data_dir)
    scored = cut_lineage(filled.withColumn("propensity_score", _glm(filled).score()))
    pairs = M.match_nearest(scored, "unit_id", "propensity_score", "treated")
    matched = M.matched_table(scored, pairs)
    return _gap_row(scored, "raw").unionByName(_gap_row(matched, "matched"))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did matching balance the arms?  Standardised mean differences of
    every propensity term (the four numeric covariates and one indicator per
    level of each categorical covariate) before matching and over the
    matched table of the unpenalised-model, reuse-allowed match."""
    filled = _prepared(spark, data_dir)
    scored = cut_lineage(filled.withColumn("propensity_score", _glm(filled).score()))
    pairs = M.match_nearest(scored, "unit_id", "propensity_score", "treated")
    matched = M.matched_table(scored, pairs)
    design = PS.build_design(filled, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES, drop_first=False)
    terms = list(zip(design.names, design.terms()))
    return (
        B.standardized_differences(scored, "treated", terms)
        .withColumn("stage", F.lit("raw"))
        .unionByName(B.standardized_differences(matched, "treated", terms).withColumn("stage", F.lit("matched")))
        .select("stage", "position", "covariate", "n_treated", "n_control", "mean_treated", "mean_control",
                "var_treated", "var_control", "smd")
    )


def _stage(tests: DataFrame, stage: str) -> DataFrame:
    return tests.withColumn("stage", F.lit(stage))


def study_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full study with the penalised model and nearest-control matching with
    reuse.  Returns one row per (stage, outcome): arm sizes, distinct
    controls used (matched stage), arm means and the rank test.  Also saves
    the scored units, the pairs and the matched summaries (applicant z-test,
    adjusted skewness, box statistics, per-arm histogram) as tables."""
    out = job_dir(spark, "study_with_replacement", data_dir)
    filled = _prepared(spark, data_dir).withColumn("site_applicant_num", yes_no_flag(F.col("is_site_applicant")))
    scored = save_table(filled.withColumn("propensity_score", _l2(filled).score()), f"{out}/scored_units")
    pairs = save_table(M.match_nearest(scored, "unit_id", "propensity_score", "treated"), f"{out}/pairs")
    matched = M.matched_table(scored, pairs)
    raw_arms = K.two_arms(scored)
    matched_arms = cut_lineage(K.two_arms(matched.drop("treated")))
    outcomes = STUDY_OUTCOMES + ["site_applicant_num"]
    raw = R.rank_test(raw_arms, "treated", ["total_rpa"])
    after = R.rank_test(matched_arms, "treated", outcomes)
    # Distinct controls among the counted control rows (exact control label).
    distinct_controls = (
        matched_arms.where(~F.col("treated")).agg(F.count_distinct("unit_id").alias("n")).collect()[0]["n"]
    )
    cols = ["stage", "outcome", "n_treated", "n_control", "distinct_controls", "mean_treated", "mean_control", "u", "z", "p_value"]
    result = _stage(raw, "raw").withColumn("distinct_controls", F.lit(None).cast("bigint")).select(*cols).unionByName(
        _stage(after, "matched").withColumn("distinct_controls", F.lit(distinct_controls).cast("bigint")).select(*cols)
    )
    save_table(P.two_proportion_z(P.success_counts(matched_arms, "treated", "site_applicant_num")), f"{out}/applicant_ztest")
    save_table(S.skewness(matched_arms, ["site_applicant_num"], adjusted=True), f"{out}/applicant_skewness")
    save_table(S.box_stats(matched_arms, "cohort_type", "total_rpa"), f"{out}/box_total_rpa")
    save_table(S.box_stats(matched_arms, "cohort_type", "site_applicant_num"), f"{out}/box_applicant")
    save_table(S.histogram(matched_arms, "cohort_type", "unique_bridge_clicks", 30, shared=False), f"{out}/bridge_histogram")
    return save_table(result, f"{out}/tests")


def study_without_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full study with the unpenalised model and greedy one-to-one matching
    without reuse.  Returns one row per (stage, outcome): arm sizes over
    non-NULL outcome values, means, U and W, the rank test, and for the
    applicant flag the Yates-corrected chi-square.  Also saves the scored
    units, the pairs and the matched summaries (population skewness, box
    statistics, shared-bin histogram) as tables."""
    out = job_dir(spark, "study_without_replacement", data_dir)
    filled = _prepared(spark, data_dir).withColumn("applicant", threshold_code(F.col("is_site_applicant")))
    scored = save_table(filled.withColumn("propensity_score", _glm(filled).score()), f"{out}/scored_units")
    pairs = save_table(M.match_greedy(scored, "unit_id", "propensity_score", "treated"), f"{out}/pairs")
    matched = cut_lineage(scored.join(M.pair_rows(pairs).select("unit_id"), "unit_id", "left_semi"))
    outcomes = STUDY_OUTCOMES + ["applicant"]
    cols = ["stage", "outcome", "n_treated", "n_control", "mean_treated", "mean_control", "u", "w", "z", "p_value", "chi2", "chi2_p"]

    def stage(df: DataFrame, name: str) -> DataFrame:
        tests = R.rank_test(df, "treated", outcomes)
        chi = P.two_proportion_chisq(
            P.success_counts(df.where(F.col("applicant").isNotNull()), "treated", "applicant")
        ).select(F.lit("applicant").alias("outcome"), F.col("chi2"), F.col("p_value").alias("chi2_p"))
        return _stage(tests, name).join(chi, "outcome", "left").select(*cols)

    result = stage(scored, "raw").unionByName(stage(matched, "matched"))
    save_table(S.skewness(matched, ["applicant"], adjusted=False), f"{out}/applicant_skewness")
    save_table(S.box_stats(matched, "treated", "total_rpa"), f"{out}/box_total_rpa")
    save_table(S.histogram(matched, "treated", "unique_bridge_clicks", 30, shared=True), f"{out}/bridge_histogram")
    return save_table(result, f"{out}/tests")
