"""Reports over the study: weekly results of the running test, and how much the
outcome means depend on missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.operators import cohorts as C
from cohortlift.plans.study_tables import units
from cohortlift.sources import tables

MEAN_OUTCOMES = ["total_rpa", "total_rpu", "total_revenue", "unique_purchase_clicks", "unique_bridge_clicks"]

# Reference SQL (DuckDB).  Chicago left daylight saving time on 2020-11-01 at 07:00 UTC.
WEEKLY_TEST_REPORT_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM site_sessions
  WHERE is_site_user AND replacement_amount_number IS NOT NULL
    AND session_ts >= TIMESTAMP '2020-09-01 05:00:00' AND session_ts < TIMESTAMP '2020-12-01 06:00:00'
),
w AS (
  SELECT *, CAST(date_trunc('week', session_ts - CASE WHEN session_ts < TIMESTAMP '2020-11-01 07:00:00'
                                                      THEN INTERVAL 5 HOUR ELSE INTERVAL 6 HOUR END) AS DATE) AS week_start,
         CASE WHEN account_id IN (
           SELECT account_id FROM funnel_events WHERE account_id IS NOT NULL AND location = 'FUNNEL' AND label = 'Click - Link'
             AND event_ts >= TIMESTAMP '2020-09-01' AND event_ts < TIMESTAMP '2020-12-01'
         ) THEN 'exposed' ELSE 'unexposed' END AS cohort
  FROM s
),
g AS (
  SELECT week_start, cohort, count(DISTINCT account_id) AS users,
         count(DISTINCT account_id) FILTER (WHERE is_site_applicant) AS applicants,
         CAST(sum(coalesce(revenue1, 0) + coalesce(revenue2, 0) + coalesce(revenue3, 0) + coalesce(revenue4, 0)
                  + coalesce(revenue5, 0)) AS DECIMAL(38,2)) AS revenue
  FROM w GROUP BY ALL
)
SELECT week_start, cohort, users, applicants, applicants / users AS conversion_rate, revenue,
       CAST(revenue AS DOUBLE) / users AS revenue_per_user, CAST(revenue AS DOUBLE) / nullif(applicants, 0) AS revenue_per_applicant
FROM g
"""

MISSING_OUTCOME_MEANS_SQL = " UNION ALL ".join(
    f"""
SELECT cohort_type, '{c}' AS outcome, count(*) AS units, count(*) - count(v) AS missing, avg(v) AS mean_skipped,
       avg(coalesce(v, 0)) AS mean_zero_filled, CASE WHEN count(v) = count(*) THEN avg(v) END AS mean_kept
FROM (SELECT cohort_type, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS v
      FROM (SELECT DISTINCT * FROM study_units)) GROUP BY cohort_type"""
    for c in MEAN_OUTCOMES
)


def weekly_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, conversion and revenue of exposed and unexposed accounts for each
    week (from Monday, Chicago time) of the study.  Sessions are first rolled up
    per account and week, so a busy account is one row when accounts are counted."""
    facts = C.eligible(C.site_user_facts(tables.site_sessions(spark, data_dir))).select(
        "session_id", "account_id", "session_ts", "is_site_applicant", *C.REVENUE_COLUMNS
    )
    day = F.convert_timezone(F.lit("UTC"), F.lit("America/Chicago"), F.col("session_ts")).cast("date")
    per_account = (
        tables.copies_once(facts, "session_id")
        .withColumn("week_start", F.date_sub(day, F.weekday(day)))
        .groupBy("week_start", "account_id")
        .agg(F.max(F.coalesce("is_site_applicant", F.lit(False))).alias("applicant"), C.null_safe_total(C.REVENUE_COLUMNS).alias("revenue"))
    )
    clicks = C.qualifying_clicks(tables.funnel_events(spark, data_dir)).withColumn("cohort", F.lit("exposed"))
    weekly = per_account.join(clicks, "account_id", "left").groupBy("week_start", F.coalesce("cohort", F.lit("unexposed")).alias("cohort")).agg(
        F.count("*").alias("users"), F.count_if("applicant").alias("applicants"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    revenue, applicants = F.col("revenue").cast("double"), F.nullif(F.col("applicants"), F.lit(0))
    return weekly.select(
        "week_start", "cohort", "users", "applicants", (F.col("applicants") / F.col("users")).alias("conversion_rate"),
        "revenue", (revenue / F.col("users")).alias("revenue_per_user"), (revenue / applicants).alias("revenue_per_applicant"),
    )


def missing_outcome_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per arm label and outcome, and the mean with
    them skipped, counted as 0, or kept, which leaves no mean."""
    rows = units(spark, data_dir, ["cohort_type", *MEAN_OUTCOMES])
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
    long = rows.select("cohort_type", *map(number, MEAN_OUTCOMES)).unpivot("cohort_type", MEAN_OUTCOMES, "outcome", "value")
    return long.groupBy("cohort_type", "outcome").agg(
        F.count("*").alias("units"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean_skipped"),
        F.avg(F.coalesce("value", F.lit(0.0))).alias("mean_zero_filled"),
    ).withColumn("mean_kept", F.when(F.col("missing") == 0, F.col("mean_skipped")))
