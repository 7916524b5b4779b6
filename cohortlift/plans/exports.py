"""Jobs that write the study population as cohort CSV exports and read raw
export lines back into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage, job_dir
from cohortlift.operators.cleaning import is_treated
from cohortlift.sources import csv_exports as X
from cohortlift.sources import tables



def export_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct study units as two headed CSV folders below the job
    folder: ``clicked_link`` (label exactly 'link click') and
    ``not_clicked_link`` (every other label), with the 16 export columns in
    upper case and no unit id.  Returns rows written per export."""
    units = tables.distinct_units(spark, data_dir, ["cohort_type", *[name for name, _ in X.EXPORT_COLUMNS]])
    units = cut_lineage(units.withColumn("_t", is_treated(F.col("cohort_type"))))
    out = job_dir(spark, "export_cohort_csv", data_dir)
    cols = [F.col(name).alias(name.upper()) for name, _ in X.EXPORT_COLUMNS]
    X.write_headed_csv(units.where(F.col("_t")).select(*cols), f"{out}/clicked_link")
    X.write_headed_csv(units.where(~F.col("_t")).select(*cols), f"{out}/not_clicked_link")
    counts = units.agg(F.count_if(F.col("_t")).alias("e"), F.count_if(~F.col("_t")).alias("u"))
    return counts.select(F.expr("stack(2, 'clicked_link', e, 'not_clicked_link', u) AS (file, rows)"))


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = tables.export_lines(spark, data_dir)
    return lines, X.parse_export_lines(lines)


def load_cohort_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, labelled study rows from the raw export lines.  Malformed lines
    go to a quarantine table (line id, file, reason) and per-file counts of
    valid and malformed lines to a report table, both below the job folder."""
    lines, parsed = _parsed(spark, data_dir)
    parsed = cut_lineage(parsed)
    out = job_dir(spark, "load_cohort_exports", data_dir)
    X.malformed_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    X.line_counts(lines, parsed).write.mode("overwrite").parquet(f"{out}/line_counts")
    return X.valid_rows(parsed)


def export_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, header lines, valid, malformed and repeated
    data lines."""
    lines, parsed = _parsed(spark, data_dir)
    return X.line_counts(lines, parsed)
