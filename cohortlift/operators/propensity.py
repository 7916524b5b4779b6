"""Propensity models: design matrices, penalised and unpenalised logistic
fits with Spark ML, and scores computed from the fitted coefficients.

Fitting ships only gradients or normal equations to the driver; the driver
holds coefficients and category levels, never unit rows.  Scoring is a plain
column expression (``sigmoid(b + w . x)``), so it runs inside whole-stage
code generation without assembling vectors.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.functions.stats import sigmoid
from cohortlift.operators.cleaning import indicator


class ModelError(RuntimeError):
    """The requested model cannot be fitted as specified (collinear terms,
    separation, or no convergence)."""


def category_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values per column in ascending binary order.  Each
    becomes a column of the design, so the list is as long as the model is wide."""
    levels: dict[str, list[str]] = {c: [] for c in columns}
    if columns:
        long = df.select(*columns).unpivot([], columns, "column", "value").where(F.col("value").isNotNull())
        for r in long.distinct().collect():
            levels[r["column"]].append(r["value"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}


@dataclass
class Design:
    """Model terms: numeric covariates as doubles, then one 0/1 indicator per
    listed level of each categorical covariate."""

    numeric: list[str]
    categorical: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={lv}" for c, lvs in self.categorical.items() for lv in lvs]

    def terms(self) -> list[Column]:
        cols = [F.col(c).cast("double") for c in self.numeric]
        cols += [indicator(F.col(c), lv).cast("double") for c, lvs in self.categorical.items() for lv in lvs]
        return cols


def prepare(df: DataFrame, columns: list[str]) -> DataFrame:
    """Covariates with missing values filled by type (numbers and NaN 0,
    text '0', booleans false), as the studies do before modelling; other
    columns pass unchanged."""
    return df.select(*[_fill_expr(df, c).alias(c) if c in columns else F.col(c) for c in df.columns])


def _fill_expr(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType.simpleString()
    col = F.col(c)
    if dt in ("double", "float"):
        return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0))
    if dt == "string":
        return F.coalesce(col, F.lit("0"))
    if dt == "boolean":
        return F.coalesce(col, F.lit(False))
    return F.coalesce(col, F.lit(0)).cast(df.schema[c].dataType)


def build_design(df: DataFrame, numeric: list[str], categorical: list[str], drop_first: bool) -> Design:
    """Design over ``df`` (already filled).  ``drop_first`` leaves out each
    categorical covariate's first level, as a model with an intercept and no
    penalty needs; otherwise every level gets a term."""
    levels = category_levels(df, categorical)
    if drop_first:
        levels = {c: lvs[1:] for c, lvs in levels.items()}
    return Design(list(numeric), {c: levels[c] for c in categorical})


def design_frame(df: DataFrame, design: Design, label: str | None = None, out: str = "features") -> DataFrame:
    """Rows with the terms assembled into a vector column (and the label as
    a 0/1 double when given)."""
    terms = design.terms()
    named = df.select(*([F.col(label).cast("double").alias("label")] if label else []), *[t.alias(f"_x{i}") for i, t in enumerate(terms)])
    return VectorAssembler(inputCols=[f"_x{i}" for i in range(len(terms))], outputCol=out).transform(named).select(
        *(["label"] if label else []), out
    )


@dataclass
class FittedModel:
    design: Design
    intercept: float
    coefficients: list[float]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [
            (n, float(w)) for n, w in zip(self.design.names, self.coefficients)
        ]
        return spark.createDataFrame(rows, "term string, coefficient double")

    def linear_predictor(self) -> Column:
        out = F.lit(float(self.intercept))
        for w, t in zip(self.coefficients, self.design.terms()):
            out = out + F.lit(float(w)) * t
        return out

    def score(self) -> Column:
        """Probability of treatment as a column expression."""
        return sigmoid(self.linear_predictor())


def check_full_rank(frame: DataFrame, names: list[str]) -> None:
    """Refuse constant and collinear terms of an assembled ``features`` column.  Centred terms
    depend on each other exactly when their correlation matrix is singular."""
    if frame.isEmpty():
        raise ModelError("no rows to fit")
    variance = frame.select(Summarizer.variance(F.col("features"))).first()[0].toArray()
    if constant := [name for name, v in zip(names, variance) if v == 0]:
        raise ModelError(f"constant terms in the design: {', '.join(constant)}")
    eig = np.linalg.eigvalsh(Correlation.corr(frame, "features").first()[0].toArray())
    if eig.min() < 1e-10 * eig.max():
        raise ModelError("collinear terms in the design")


def fit_logistic_l2(df: DataFrame, design: Design, label: str, c: float = 1.0, max_iter: int = 2000) -> FittedModel:
    """Minimise ``0.5 * |w|^2 / c + sum of log-losses`` over unscaled terms,
    intercept free.  Spark's objective is the mean loss plus
    ``regParam / 2 * |w|^2``, so ``regParam = 1 / (c * n)``; standardisation
    is switched off so the penalty applies to the unscaled coefficients (the
    solver still conditions internally)."""
    frame = design_frame(df, design, label)
    n = frame.count()
    if n == 0:
        raise ModelError("no rows to fit")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-12,
        family="binomial",
    )
    m = lr.fit(frame)
    return FittedModel(design, float(m.intercept), [float(x) for x in m.coefficients.toArray()])


def fit_logistic_mle(
    df: DataFrame, design: Design, label: str, max_iter: int = 100, allow_separation: bool = False
) -> FittedModel:
    """Unpenalised binomial model with logit link (iteratively reweighted
    least squares).  Collinear terms are always reported as
    :class:`ModelError`.  When some units are perfectly separated the maximum
    does not exist: by default that is reported too; with
    ``allow_separation`` the last iterate is kept, which is the limit the
    scores tend to (separated units get scores near 0 or 1, the other
    coefficients settle at their maximum), as is usual for matching."""
    frame = design_frame(df, design, label)
    check_full_rank(frame, design.names)
    glr = GeneralizedLinearRegression(
        featuresCol="features", labelCol="label", family="binomial", link="logit", maxIter=max_iter, tol=1e-10, regParam=0.0
    )
    m = glr.fit(frame)
    coefs = [float(x) for x in m.coefficients.toArray()]
    if not np.all(np.isfinite(coefs)) or not np.isfinite(m.intercept):
        raise ModelError("the fit diverged")
    fitted = FittedModel(design, float(m.intercept), coefs)
    if allow_separation:
        if m.summary.numIterations >= max_iter:
            warnings.warn("the data are separated: scores are the limits that the fit tends to", stacklevel=2)
        return fitted
    if m.summary.numIterations >= max_iter:
        raise ModelError("the maximum-likelihood fit did not converge: the data are separated")
    worst = df.agg(F.max(F.abs(fitted.linear_predictor())).alias("m")).collect()[0]["m"]
    if worst is not None and worst > 36:
        raise ModelError("fitted probabilities reach 0 or 1: the data are separated")
    return fitted


def fit_ridge(df: DataFrame, design: Design, outcome: str) -> FittedModel:
    """Linear model of ``outcome`` that minimises ``0.5 * |w|^2 + 0.5 * sum of squared errors``
    over unscaled terms, intercept free."""
    size = df.agg(F.count(outcome).alias("n"), F.stddev_pop(outcome).alias("spread")).first()
    if not size.n:
        raise ModelError("no rows to fit")
    # The solver divides the penalty by the outcome's spread, so it is multiplied in here.
    ridge = LinearRegression(solver="normal", regParam=(size.spread or 0.0) / size.n, elasticNetParam=0.0, standardization=False)
    m = ridge.fit(design_frame(df, design, outcome))
    return FittedModel(design, float(m.intercept), [float(x) for x in m.coefficients.toArray()])
