"""Preparing a study table: arm labels, treatment flags, Yes/No recodes,
type-directed fills, indicators, clipping and standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.functions.stats import clip

# Arm labels of the two cohort exports; any other label is neither arm.
TREATED_LABEL = "link click"
CONTROL_LABEL = "Not link click"


def is_treated(label: Column, treated: str = TREATED_LABEL) -> Column:
    """True only for the exact treated label (case and spaces count)."""
    return F.coalesce(label == F.lit(treated), F.lit(False))


def arm(label: Column, treated: str = TREATED_LABEL, control: str = CONTROL_LABEL) -> Column:
    """'treated' or 'control' for the two exact labels, NULL for any other."""
    return F.when(label == F.lit(treated), F.lit("treated")).when(label == F.lit(control), F.lit("control"))


def two_arms(df: DataFrame, label: str = "cohort_type") -> DataFrame:
    """Rows carrying one of the two exact arm labels, with a boolean
    ``treated`` column."""
    return df.where(F.col(label).isin(TREATED_LABEL, CONTROL_LABEL)).withColumn(
        "treated", F.col(label) == F.lit(TREATED_LABEL)
    )


def fill_missing_by_type(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Fill by column type: numbers (NULL and NaN) with 0, text with the
    string '0', booleans with false.  Other types pass unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            out.append(c)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out.append(F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(c, F.lit(0)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("0")).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            out.append(F.coalesce(c, F.lit(False)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def indicator(c: Column, level: str) -> Column:
    """1 on exact equality with ``level``, else 0 (NULL gives 0)."""
    return F.when(c == F.lit(level), F.lit(1)).otherwise(F.lit(0))


def clip_columns(df: DataFrame, bounds: dict[str, tuple[float, float, str]]) -> DataFrame:
    """Add ``out`` = column bounded to [lo, hi] for each ``name: (lo, hi, out)``."""
    return df.withColumns({out: clip(F.col(name), lo, hi) for name, (lo, hi, out) in bounds.items()})


def mean_and_sd(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column over its non-NULL
    values, from one aggregation pass (two numbers per column)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def zscore(c: Column, mean: float | None, sd: float | None) -> Column:
    """``(c - mean) / sd``; NULL when the value is NULL or sd is NULL or 0."""
    if mean is None or sd is None or sd == 0 or sd != sd:
        return F.lit(None).cast("double")
    return (c.cast("double") - F.lit(float(mean))) / F.lit(float(sd))
