"""Placebo jobs over the study population: random twins of covariates, a planted
confounded treatment, planted outcomes with a known effect, and a check
that the matched study recovers that effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage
from cohortlift.operators import cleaning as K
from cohortlift.operators import matching as M
from cohortlift.operators import placebo as G
from cohortlift.operators import propensity as PS
from cohortlift.functions.stats import linear_score
from cohortlift.plans.study_tables import (
    CATEGORICAL_COVARIATES,
    EXPOSURE_INDICATORS,
    EXPOSURE_INTERCEPT,
    EXPOSURE_ZTERMS,
    NUMERIC_COVARIATES,
    units,
)

SEED = 1234

# Noise on the exposure score, and on the value score that drives the outcomes: half of what one
# standard deviation of a covariate with weight 1 adds.
NOISE_SD = 0.5

# Outcomes on the link scale: a baseline of 0, a weight of 1 for the value score, and unit noise for
# revenue.  Rates stay between one click in a hundred units and a hundred clicks.
OUTCOMES = {
    "revenue_placebo": G.LogNormal(0.0, 1.0, 1.0),
    "clicks_placebo": G.Poisson(0.0, 1.0, 0.01, 100.0),
    "applied_placebo": G.Binary(0.0, 1.0, 0.0),
}

# Planted effects checked by the recovery job (log scale of total revenue).
PLANTED_EFFECTS = [0.0, 0.3]


_SPREAD = {"mean": F.avg, "sd": F.stddev_samp, "low": F.min, "high": F.max}


def _filled_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.fill_missing_by_type(units(spark, data_dir, NUMERIC_COVARIATES + CATEGORICAL_COVARIATES))


def _scores(df: DataFrame, indicators, zterms, intercept: float) -> DataFrame:
    stats = K.mean_and_sd(df, [c for c, _ in zterms])
    terms = [(w, K.indicator(F.col(c), lv)) for c, lv, w in indicators]
    terms += [(w, K.zscore(F.col(c), *stats[c])) for c, w in zterms]
    return linear_score(intercept, terms)


def add_random_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study units with a seeded random twin of each covariate, named ``<covariate>_placebo``.

    A twin has the levels and shares, the range of years, or the mean, spread and range that the
    covariate has among the units, but is unrelated to everything else about a unit."""
    u = units(spark, data_dir, NUMERIC_COVARIATES + CATEGORICAL_COVARIATES)
    shares: dict[str, dict[str, int]] = {c: {} for c in CATEGORICAL_COVARIATES}
    long = u.unpivot([], CATEGORICAL_COVARIATES, "column", "level").where("level is not null")
    for r in long.groupBy("column", "level").count().orderBy("column", "level").collect():
        shares[r["column"]][r["level"]] = r["count"]
    specs: dict[str, object] = {
        f"{c}_placebo": G.Choice(list(n), [x / sum(n.values()) for x in n.values()]) for c, n in shares.items() if n
    }
    value = {c: F.when(~F.isnan(c), F.col(c)) for c in NUMERIC_COVARIATES}
    found = u.agg(*(f(v).alias(f"{name}_{c}") for c, v in value.items() for name, f in _SPREAD.items())).first()
    for c in NUMERIC_COVARIATES:
        mean, sd, low, high = (found[f"{name}_{c}"] for name in _SPREAD)
        if mean is not None:
            whole = dict(u.dtypes)[c] in ("int", "bigint")
            specs[f"{c}_placebo"] = G.RandInt(low, high + 1) if whole else G.Normal(mean, sd or 0.0, low, high)
    return G.add_random_columns(u, "unit_id", SEED, specs)


def _with_placebo_treatment(df: DataFrame) -> DataFrame:
    score = _scores(df, EXPOSURE_INDICATORS, EXPOSURE_ZTERMS, EXPOSURE_INTERCEPT)
    return G.assign_treatment(df.withColumn("exposure_score", score), "unit_id", SEED, F.col("exposure_score"), NOISE_SD, "placebo_treated")


def assign_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded placebo treatment whose probability is the logistic of the
    fixed exposure score of each unit's covariates, plus noise."""
    t = _with_placebo_treatment(_filled_units(spark, data_dir))
    return t.select("unit_id", "exposure_score", "placebo_treated_probability", "placebo_treated")


def _value() -> Column:
    """What a unit is worth: the score that also drives its exposure, so that a raw comparison of
    the arms is confounded, and noise."""
    return F.col("exposure_score") + G.normal(SEED, "value:noise", F.col("unit_id"), 0.0, NOISE_SD)


def _with_outcomes(df: DataFrame, effect: float) -> DataFrame:
    return G.inject_outcomes(df.withColumn("value_score", _value()), "unit_id", SEED, F.col("value_score"), F.col("placebo_treated"), effect, OUTCOMES)


def inject_outcomes(spark: SparkSession, data_dir: str, effect: float = 0.3) -> DataFrame:
    """Seeded log-normal, Poisson and Yes/No outcomes that the placebo treatment raises by
    ``effect`` on the link scale, on top of the confounding it shares with them."""
    t = _with_placebo_treatment(_filled_units(spark, data_dir))
    out = _with_outcomes(t, effect)
    return out.select("unit_id", "placebo_treated", "value_score", *OUTCOMES.keys())


def placebo_effect_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant each effect in a log-normal revenue outcome, match on a fitted
    propensity score (unpenalised model, nearest control with reuse) and
    compare the raw and matched gaps of log revenue with the planted value.
    ``recovered``: the matched gap lies within three standard errors of the
    planted effect."""
    base = _with_placebo_treatment(_filled_units(spark, data_dir))
    spec = OUTCOMES["revenue_placebo"]
    noise = G.normal(SEED, "revenue_placebo", F.col("unit_id"), 0.0, spec.sd)
    t = F.col("placebo_treated").cast("double")
    planted = base.withColumn("value_score", _value()).select(
        "*",
        *[
            (F.lit(spec.intercept) + F.lit(spec.weight) * F.col("value_score") + F.lit(e) * t + noise).alias(f"log_y{i}")
            for i, e in enumerate(PLANTED_EFFECTS)
        ],
    )
    planted = cut_lineage(planted)
    design = PS.build_design(planted, NUMERIC_COVARIATES, CATEGORICAL_COVARIATES, drop_first=True)
    model = PS.fit_logistic_mle(planted, design, "placebo_treated", allow_separation=True)
    scored = planted.withColumn("ps", model.score())
    pairs = M.match_nearest(scored, "unit_id", "ps", "placebo_treated")
    ys = [f"log_y{i}" for i in range(len(PLANTED_EFFECTS))]
    tr = scored.select(F.col("unit_id").alias("treated_id"), *[F.col(y).alias(f"t_{y}") for y in ys])
    ct = scored.select(F.col("unit_id").alias("control_id"), *[F.col(y).alias(f"c_{y}") for y in ys])
    diffs = pairs.join(tr, "treated_id").join(ct, "control_id").select(
        *[(F.col(f"t_{y}") - F.col(f"c_{y}")).alias(f"d_{y}") for y in ys]
    )
    pt = F.col("placebo_treated")
    raw = scored.agg(
        F.count_if(pt).alias("n_treated"),
        F.count_if(~pt).alias("n_control"),
        *[(F.avg(F.when(pt, F.col(y))) - F.avg(F.when(~pt, F.col(y)))).alias(f"raw_{y}") for y in ys],
    ).collect()[0]
    paired = diffs.agg(
        *[F.avg(f"d_{y}").alias(f"m_{y}") for y in ys],
        *[(F.stddev_samp(f"d_{y}") / F.sqrt(F.count(F.lit(1)))).alias(f"se_{y}") for y in ys],
    ).collect()[0]
    rows = []
    for e, y in zip(PLANTED_EFFECTS, ys):
        raw_gap, m, se = raw[f"raw_{y}"], paired[f"m_{y}"], paired[f"se_{y}"]
        recovered = None if m is None or se is None else abs(m - e) <= 3 * se
        removed = None if raw_gap is None or m is None or raw_gap == e else 1 - abs(m - e) / abs(raw_gap - e)
        rows.append((float(e), int(raw["n_treated"]), int(raw["n_control"]), raw_gap, m, se, recovered, removed))
    schema = (
        "planted_effect double, n_treated bigint, n_control bigint, raw_gap double, matched_gap double, "
        "matched_se double, recovered boolean, bias_removed double"
    )
    return spark.createDataFrame(rows, schema)
