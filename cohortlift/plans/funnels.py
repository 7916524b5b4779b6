"""How users move through the funnel, and what they bring in before and after their click."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlift.config import job_dir, source_tag
from cohortlift.functions.timeparse import local_to_utc
from cohortlift.operators import cohorts as C
from cohortlift.sources import tables

ZONE = "America/Chicago"

# How many parts the sessions of one account are split into before they meet its funnel times.
SLICES = 16

# Sizes of the daily summaries: percentiles are off by about 0.3 % of all ranks, accounts by about 1 %.
REVENUE_SKETCH_SIZE = 2000
ACCOUNT_SKETCH_BITS = 14

FUNNEL_DROPOFF_SQL = """
WITH a AS (
  SELECT account_id, min(event_ts) AS entry, min(event_ts) FILTER (label = 'Click - Link') AS click
  FROM funnel_events
  WHERE account_id IS NOT NULL AND location = 'FUNNEL'
    AND event_ts >= TIMESTAMP '2020-09-01' AND event_ts < TIMESTAMP '2020-12-01'
  GROUP BY account_id
), u AS (
  SELECT account_id, CAST(date_trunc('week', entry) AS DATE) AS entry_week, click IS NOT NULL AS clicked,
         coalesce(click, entry) + CASE WHEN coalesce(click, entry) < TIMESTAMP '2020-11-01 02:00:00' THEN INTERVAL 5 HOUR ELSE INTERVAL 6 HOUR END AS since  -- Chicago time to UTC
  FROM a
), s AS (
  SELECT u.account_id, min(session_ts) AS application
  FROM u JOIN site_sessions s ON s.account_id = u.account_id AND is_site_user AND is_site_applicant AND session_ts >= since
  GROUP BY u.account_id
), c AS (
  SELECT DISTINCT s.account_id
  FROM s JOIN site_sessions x ON x.account_id = s.account_id AND is_site_user AND is_site_customer AND session_ts >= application
)
SELECT entry_week, count(*) AS entered, count(*) FILTER (clicked) AS clicked,
       count(*) FILTER (clicked AND s.account_id IS NOT NULL) AS applied,
       count(*) FILTER (clicked AND c.account_id IS NOT NULL) AS customers,
       count(*) FILTER (NOT clicked AND s.account_id IS NOT NULL) AS applied_without_click
FROM u LEFT JOIN s ON s.account_id = u.account_id LEFT JOIN c ON c.account_id = u.account_id
GROUP BY entry_week
"""

REVENUE_AROUND_CLICK_SQL = """
WITH e AS (
  SELECT DISTINCT account_id FROM site_sessions
  WHERE is_site_user AND replacement_amount_number IS NOT NULL
    AND session_ts >= TIMESTAMP '2020-09-01 05:00:00' AND session_ts < TIMESTAMP '2020-12-01 06:00:00'
), k AS (
  SELECT account_id, CAST(min(event_ts) AS DATE) AS click_day FROM funnel_events
  WHERE location = 'FUNNEL' AND label = 'Click - Link'
    AND event_ts >= TIMESTAMP '2020-09-01' AND event_ts < TIMESTAMP '2020-12-01'
  GROUP BY account_id
), a AS (SELECT e.account_id, click_day FROM e LEFT JOIN k ON k.account_id = e.account_id),
n AS (SELECT count(click_day) AS exposed, count(*) - count(click_day) AS unexposed FROM a),
s AS (
  SELECT DISTINCT session_id, account_id, CAST(timezone('America/Chicago', timezone('UTC', session_ts)) AS DATE) AS day,
         coalesce(revenue1, 0) + coalesce(revenue2, 0) + coalesce(revenue3, 0) + coalesce(revenue4, 0) + coalesce(revenue5, 0) AS revenue
  FROM site_sessions WHERE is_site_user
), w AS (SELECT unnest([-2, -1, 0, 1]) AS w),
x AS (
  SELECT w, coalesce(sum(revenue), 0)::DOUBLE AS total
  FROM w LEFT JOIN (SELECT click_day, day, revenue FROM a JOIN s ON s.account_id = a.account_id WHERE click_day IS NOT NULL)
    ON day BETWEEN click_day + 7 * w AND click_day + 7 * w + 6
  GROUP BY w
), d AS (SELECT day, sum(revenue) AS revenue FROM a JOIN s ON s.account_id = a.account_id WHERE click_day IS NULL GROUP BY day),
y AS (
  SELECT w, coalesce(sum(revenue), 0)::DOUBLE AS total
  FROM w LEFT JOIN (SELECT click_day, day, revenue FROM a, d WHERE click_day IS NOT NULL)
    ON day BETWEEN click_day + 7 * w AND click_day + 7 * w + 6
  GROUP BY w
), m AS (
  SELECT w, exposed, unexposed, x.total / exposed AS mean_exposed, y.total / exposed / unexposed AS mean_unexposed
  FROM x JOIN y USING (w), n WHERE exposed > 0 AND unexposed > 0
)
SELECT w AS week_from_click, exposed AS exposed_accounts, unexposed AS unexposed_accounts, mean_exposed, mean_unexposed,
       mean_exposed - mean_unexposed - (SELECT mean_exposed - mean_unexposed FROM m WHERE w = -1) AS excess_change
FROM m
"""


def _local_day(ts: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(ZONE), ts).cast("date")


def _revenue() -> Column:
    return sum((F.coalesce(c, F.lit(0)) for c in C.REVENUE_COLUMNS), F.lit(0))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """By week of entry, how many accounts enter the funnel, then click the link, then apply, then
    become customers, and how many apply without the click.

    The earliest application that counts and the latest session as a customer tell all steps of an
    account, so its sessions are read once, in parts, and repeated ones change nothing.
    """
    ts, applied = F.col("event_ts"), F.col("application").isNotNull()
    events = tables.funnel_events(spark, data_dir).where(F.col("account_id").isNotNull() & (F.col("location") == C.EXPOSURE_LOCATION) & C.CLICK_WINDOW.contains(ts))
    accounts = events.groupBy("account_id").agg(F.min(ts).alias("entry"), F.min(F.when(F.col("label") == C.EXPOSURE_LABEL, ts)).alias("click")).select(
        "account_id", F.trunc(F.col("entry").cast("date"), "week").alias("entry_week"), F.col("click").isNotNull().alias("clicked"),
        local_to_utc(F.coalesce("click", "entry"), ZONE).alias("since"),
    )
    sessions = tables.site_sessions(spark, data_dir).where("is_site_user = true and (is_site_applicant = true or is_site_customer = true)").select(
        "account_id", F.pmod(F.xxhash64("session_id"), F.lit(SLICES)).alias("slice"),
        F.when(F.col("is_site_applicant"), F.col("session_ts")).alias("applicant_ts"), F.when(F.col("is_site_customer"), F.col("session_ts")).alias("customer_ts"),
    )
    parts = accounts.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))))
    steps = parts.join(sessions, ["account_id", "slice"], "left").groupBy("account_id", "entry_week", "clicked").agg(
        F.min(F.when(F.col("applicant_ts") >= F.col("since"), F.col("applicant_ts"))).alias("application"), F.max("customer_ts").alias("customer"),
    )
    return steps.groupBy("entry_week").agg(
        F.count("*").alias("entered"), F.count_if("clicked").alias("clicked"), F.count_if(F.col("clicked") & applied).alias("applied"),
        F.count_if(F.col("clicked") & (F.col("customer") >= F.col("application"))).alias("customers"),
        F.count_if(~F.col("clicked") & applied).alias("applied_without_click"),
    )


def revenue_around_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue of exposed accounts in the two weeks before and after their first click, beside
    that of unexposed accounts on the same days.  No rows if either group is empty.

    Unexposed accounts count by day only, so they are never paired with exposed ones.
    """
    sessions = tables.site_sessions(spark, data_dir)
    eligible = C.eligible(C.site_user_facts(sessions)).select("account_id").distinct()
    clicks = C.qualifying_click_times(tables.funnel_events(spark, data_dir)).groupBy("account_id").agg(F.min("event_ts").cast("date").alias("click_day"))
    accounts = eligible.join(clicks, "account_id", "left")
    facts = sessions.where("is_site_user = true").select("session_id", "account_id", _local_day(F.col("session_ts")).alias("day"), _revenue().alias("revenue"))
    daily = tables.copies_once(facts, "session_id").groupBy("account_id", "day").agg(F.sum("revenue").alias("revenue"))
    by_days = accounts.join(daily, "account_id").groupBy("click_day", "day").agg(F.sum("revenue").alias("revenue"))
    entries = accounts.groupBy("click_day").agg(F.count("*").alias("n"))
    n, clicked = F.col("n"), F.col("click_day").isNotNull()
    size = entries.agg(F.sum(F.when(clicked, n)).alias("exposed"), F.sum(F.when(~clicked, n)).alias("unexposed")).first()
    if not (size.exposed and size.unexposed):
        return spark.createDataFrame([], "week_from_click int, exposed_accounts bigint, unexposed_accounts bigint, mean_exposed double, mean_unexposed double, excess_change double")
    # From here on there is one row for each click day and day around it.
    around = entries.where(clicked).withColumn("offset", F.explode(F.sequence(F.lit(-14), F.lit(13)))).select(
        "click_day", "n", F.floor(F.col("offset") / 7).cast("int").alias("week_from_click"), F.date_add("click_day", F.col("offset")).alias("day"),
    )
    exposed = by_days.where("click_day is not null").withColumnRenamed("revenue", "of_exposed")
    unexposed = by_days.where("click_day is null").select("day", F.col("revenue").alias("of_unexposed"))
    weeks = around.join(exposed, ["click_day", "day"], "left").join(unexposed, "day", "left").groupBy("week_from_click").agg(
        F.coalesce(F.sum("of_exposed").cast("double"), F.lit(0.0)).alias("of_exposed"),
        F.coalesce(F.sum(F.col("n") * F.col("of_unexposed").cast("double")), F.lit(0.0)).alias("of_unexposed"),
    )
    means = weeks.select(
        "week_from_click", F.lit(size.exposed).alias("exposed_accounts"), F.lit(size.unexposed).alias("unexposed_accounts"),
        (F.col("of_exposed") / size.exposed).alias("mean_exposed"), (F.col("of_unexposed") / size.exposed / size.unexposed).alias("mean_unexposed"),
    )
    gap = F.col("mean_exposed") - F.col("mean_unexposed")
    four_weeks = Window.partitionBy("exposed_accounts")
    return means.withColumn("excess_change", gap - F.max(F.when(F.col("week_from_click") == -1, gap)).over(four_weeks))


def daily_revenue(sessions: DataFrame, window: C.Window = C.FACT_WINDOW) -> DataFrame:
    """One summary for each local day with revenue: ``sessions`` counts them, ``accounts`` and
    ``revenue`` are sketches of bounded size, which merge into those of longer periods."""
    facts = C.site_user_facts(sessions, window).where(F.coalesce(*C.REVENUE_COLUMNS).isNotNull())
    facts = facts.select("session_id", "account_id", _local_day(F.col("session_ts")).alias("day"), (_revenue() * 100).cast("long").alias("cents"))
    return tables.copies_once(facts, "session_id").groupBy("day").agg(
        F.count("*").alias("sessions"), F.hll_sketch_agg("account_id", ACCOUNT_SKETCH_BITS).alias("accounts"),
        F.kll_sketch_agg_bigint("cents", REVENUE_SKETCH_SIZE).alias("revenue"),
    ).select("sessions", "accounts", "revenue", "day")


def summary_table(data_dir: str) -> str:
    """Name of the table of daily summaries of the sessions in ``data_dir``."""
    return f"daily_revenue_{source_tag(data_dir)}"


def summarise_days(spark: SparkSession, data_dir: str) -> str:
    """Summarise every day of the study into a table partitioned by day, and return its name."""
    name = summary_table(data_dir)
    daily = daily_revenue(tables.site_sessions(spark, data_dir))
    daily.write.mode("overwrite").partitionBy("day").option("path", job_dir(spark, "daily_revenue", data_dir)).saveAsTable(name)
    return name


def summarise_day(spark: SparkSession, data_dir: str, day: date) -> None:
    """Summarise one day again, after sessions came late.  Other days stay as they are."""
    window = C.Window(f"{day} 00:00:00", f"{day + timedelta(days=1)} 00:00:00", ZONE)
    fresh = daily_revenue(tables.site_sessions(spark, data_dir), window).drop("day")
    spark.sql(f"INSERT OVERWRITE TABLE {summary_table(data_dir)} PARTITION (day = DATE '{day}') SELECT * FROM {{fresh}}", fresh=fresh)


def revenue_by_period(summaries: DataFrame) -> DataFrame:
    """Sessions, accounts and revenue percentiles by week, month and whole window, from daily summaries."""
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
    periods = F.explode(F.array(
        period("week", F.trunc("day", "week")), period("month", F.trunc("day", "month")), period("window", F.lit(C.FACT_WINDOW.start[:10])),
    )).alias("of")
    merged = summaries.select("*", periods).groupBy("of").agg(
        F.sum("sessions").alias("sessions"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"), F.kll_merge_agg_bigint("revenue").alias("revenue"),
    )
    at = lambda rank: (F.kll_sketch_get_quantile_bigint("revenue", F.lit(rank)).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")
    return merged.select("of.*", "sessions", "accounts", at(0.5).alias("median"), at(0.9).alias("p90"), at(0.95).alias("p95"))


def revenue_percentiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue percentiles and account counts of every period, from one small summary per day."""
    return revenue_by_period(spark.table(summarise_days(spark, data_dir)))
