"""Covariate balance: how alike the two arms look on each model term.

The standardised mean difference of a term is

    smd = (mean_treated - mean_control) / sqrt((var_treated + var_control) / 2)

with sample variances (n - 1 in the denominator) of the rows given, so a
matched table in which a control serves k pairs weighs that control k times.
Values beyond about 0.1 in absolute size are the usual sign that matching left
the arms unbalanced on that term.  Every term's moments come from one
aggregation pass: partial aggregates are combined map-side, and the shuffle
carries one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardized_differences(df: DataFrame, treated: str, terms: list[tuple[str, Column]]) -> DataFrame:
    """One row per term, in the order given: ``position`` (1-based),
    ``covariate``, arm sizes over non-NULL values, arm means, arm sample
    variances and ``smd``.  ``smd`` is NULL when both variances are zero or
    an arm has fewer than two values."""
    x = df.select(F.col(treated).alias("_t"), *[term.cast("double").alias(f"_x{i}") for i, (_, term) in enumerate(terms)])
    t = F.col("_t")
    aggs = []
    for i in range(len(terms)):
        x_i = F.col(f"_x{i}")
        aggs += [
            F.count(F.when(t, x_i)).alias(f"nt{i}"),
            F.count(F.when(~t, x_i)).alias(f"nc{i}"),
            F.avg(F.when(t, x_i)).alias(f"mt{i}"),
            F.avg(F.when(~t, x_i)).alias(f"mc{i}"),
            F.var_samp(F.when(t, x_i)).alias(f"vt{i}"),
            F.var_samp(F.when(~t, x_i)).alias(f"vc{i}"),
        ]
    wide = x.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("covariate"),
                F.col(f"nt{i}").alias("n_treated"),
                F.col(f"nc{i}").alias("n_control"),
                F.col(f"mt{i}").alias("mean_treated"),
                F.col(f"mc{i}").alias("mean_control"),
                F.col(f"vt{i}").alias("var_treated"),
                F.col(f"vc{i}").alias("var_control"),
            )
            for i, (name, _) in enumerate(terms)
        ]
    )
    long = wide.select(F.inline(rows))
    pooled = F.sqrt((F.col("var_treated") + F.col("var_control")) / F.lit(2.0))
    smd = F.when(pooled > 0, (F.col("mean_treated") - F.col("mean_control")) / pooled)
    return long.withColumn("smd", smd)
