"""Propensity models kept as tables, so that rows seen later are filled and scored as the study's were.

A saved model has one row for each number that it consists of: the intercept, the weight of each
numeric covariate and of each level of a text covariate, and the fill of each covariate.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortlift.operators.imputation import Imputation
from cohortlift.operators.propensity import Design, FittedModel

SCHEMA = "place int, part string, covariate string, text string, number double"


def save_model(spark: SparkSession, path: str, fills: Imputation, model: FittedModel) -> None:
    """Write ``model`` and its ``fills`` to ``path``, in place of a model saved there before."""
    terms = [("number", c, None) for c in model.design.numeric]
    terms += [("level", c, level) for c, levels in model.design.categorical.items() for level in levels]
    rows = [("intercept", None, None, model.intercept), *[(*term, w) for term, w in zip(terms, model.coefficients)]]
    rows += [("fill number", c, None, float(v)) for c, v in fills.numbers.items()] + [("fill text", c, v, None) for c, v in fills.texts.items()]
    spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[Imputation, FittedModel]:
    """The fills and the model saved at ``path``, equal in every bit.  A text covariate without any
    level is kept by its fill alone."""
    rows = sorted(spark.read.schema(SCHEMA).parquet(path).collect())
    of = lambda part: [r for r in rows if r.part == part]
    levels = {r.covariate: [] for r in of("fill text")}
    for r in of("level"):
        levels.setdefault(r.covariate, []).append(r.text)
    fills = Imputation({r.covariate: r.number for r in of("fill number")}, {r.covariate: r.text for r in of("fill text")})
    weights = [r.number for r in rows if r.part in ("number", "level")]
    return fills, FittedModel(Design([r.covariate for r in of("number")], levels), of("intercept")[0].number, weights)
