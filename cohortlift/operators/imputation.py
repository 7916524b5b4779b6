"""Filling missing covariates with what a study population usually has.

The fills are found once and kept, so that rows seen later are filled as the fitted ones were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.operators.ordering import exact_quantiles


@dataclass(frozen=True)
class Imputation:
    """A fill for each covariate: the median of numbers, the most frequent text."""

    numbers: dict[str, float]
    texts: dict[str, str]

    def apply(self, df: DataFrame) -> DataFrame:
        """``df`` with its covariates filled; numbers become doubles, other columns pass unchanged."""
        filled = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(v)) for c, v in self.numbers.items()}
        filled |= {c: F.coalesce(F.col(c), F.lit(v)) for c, v in self.texts.items()}
        return df.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def fit_imputation(df: DataFrame, numeric: list[str], categorical: list[str]) -> Imputation:
    """Exact medians (the mean of two middle values) and modes (of equals the smallest in binary
    order).  A column without any value is filled with 0, or '0'."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot([], numeric, "column", "value").where("not isnan(value)")
    medians = exact_quantiles(long, ["column"], "value", [0.5])[1]
    texts = df.select(*categorical).unpivot([], categorical, "column", "value").where("value is not null")
    counts = texts.groupBy("column", "value").agg((-F.count("*")).alias("fewer"))
    modes = {r.column: r.best.value for r in counts.groupBy("column").agg(F.min(F.struct("fewer", "value")).alias("best")).collect()}
    return Imputation({c: medians.get((c,), [0.0])[0] for c in numeric}, {c: modes.get(c, "0") for c in categorical})
