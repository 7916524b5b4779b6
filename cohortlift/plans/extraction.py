"""Jobs over the click stream and the site session facts: exposure, windowed
facts, per-user rollups, cohorts and funnel summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage, job_dir
from cohortlift.functions.text import normalize_text, yes_no_text
from cohortlift.functions.timeparse import local_to_utc, whole_seconds, with_client_ts
from cohortlift.operators import cohorts as C
from cohortlift.sources import tables
from cohortlift.sources.csv_exports import write_headed_csv

# Reference SQL (DuckDB) for the jobs below, over views named like the tables.
# Shared pieces first: the exposure accounts and the site-user facts window.
QUALIFYING_CLICKS_SQL = """
SELECT DISTINCT account_id FROM funnel_events
WHERE account_id IS NOT NULL AND location = 'FUNNEL' AND label = 'Click - Link'
  AND event_ts >= TIMESTAMP '2020-09-01 00:00:00' AND event_ts < TIMESTAMP '2020-12-01 00:00:00'
"""

_FACTS_CTE = """
facts AS (
  SELECT DISTINCT * FROM site_sessions
  WHERE coalesce(is_site_user, false)
    AND session_ts >= TIMESTAMP '2020-09-01 05:00:00' AND session_ts < TIMESTAMP '2020-12-01 06:00:00'
)"""

_ROLLUP_CTE = (
    _FACTS_CTE
    + """,
grouped AS (
  SELECT account_id, purchase_status, is_in_flood_zone, replacement_amount_number, square_footage,
         CASE WHEN completed_funnel THEN 'Yes' ELSE 'No' END AS completed_funnel,
         CASE WHEN is_site_applicant THEN 'Yes' ELSE 'No' END AS is_site_applicant,
         CASE WHEN is_site_customer THEN 'Yes' ELSE 'No' END AS is_site_customer,
         device_type, user_visit_type, construction_type, home_finishing_quality, residence_type, year_built,
         coalesce(sum(revenue1), 0) + coalesce(sum(revenue2), 0) + coalesce(sum(revenue3), 0)
           + coalesce(sum(revenue4), 0) + coalesce(sum(revenue5), 0) AS revenue,
         coalesce(sum(impressions1), 0) + coalesce(sum(impressions2), 0) + coalesce(sum(impressions3), 0) AS impressions,
         coalesce(sum(sales1), 0) + coalesce(sum(sales2), 0) AS sales,
         coalesce(sum(intermediate_click_count), 0) AS bridge_clicks,
         coalesce(sum(purchase_click_count), 0) + coalesce(sum(purchase_click_count1), 0) AS purchase_clicks
  FROM facts
  GROUP BY ALL
),
rollup AS (
  SELECT account_id, purchase_status, is_in_flood_zone, replacement_amount_number, square_footage,
         completed_funnel, is_site_applicant, is_site_customer, device_type, user_visit_type,
         construction_type, home_finishing_quality, residence_type, year_built,
         CAST(CASE WHEN is_site_applicant = 'Yes' THEN revenue END AS DECIMAL(38,2)) AS total_rpa,
         CAST(revenue AS DECIMAL(38,2)) AS total_rpu,
         CAST(CASE WHEN is_site_applicant = 'Yes' THEN impressions END AS DOUBLE) AS trinket_density,
         CAST(sales AS BIGINT) AS sum_num_total_sales,
         CAST(bridge_clicks AS BIGINT) AS intermediate_click_count,
         CAST(purchase_clicks AS BIGINT) AS other_purchase_link_click_count
  FROM grouped
),
clicks AS ("""
    + QUALIFYING_CLICKS_SQL
    + ")"
)

SITE_FACTS_IN_WINDOW_SQL = """
SELECT session_id, account_id, session_ts, is_site_applicant FROM site_sessions
WHERE coalesce(is_site_user, false)
  AND session_ts >= TIMESTAMP '2020-09-01 05:00:00' AND session_ts < TIMESTAMP '2020-12-01 06:00:00'
"""

USER_ROLLUP_SQL = "WITH " + _ROLLUP_CTE + "\nSELECT * FROM rollup"

COHORTS_SQL = (
    "WITH "
    + _ROLLUP_CTE
    + """
SELECT CASE WHEN account_id IN (SELECT account_id FROM clicks) THEN 'exposed' ELSE 'unexposed' END AS cohort, *
FROM rollup WHERE replacement_amount_number IS NOT NULL
"""
)

EXPOSED_COHORT_SQL = (
    "WITH "
    + _ROLLUP_CTE
    + """
SELECT account_id, device_type, is_site_applicant, total_rpu FROM rollup
WHERE replacement_amount_number IS NOT NULL AND account_id IN (SELECT account_id FROM clicks)
"""
)

UNEXPOSED_COHORT_SQL = (
    "WITH "
    + _ROLLUP_CTE
    + """
SELECT account_id, device_type, is_site_applicant, total_rpu FROM rollup
WHERE replacement_amount_number IS NOT NULL AND account_id NOT IN (SELECT account_id FROM clicks)
"""
)

COHORT_MEASURE_MEANS_SQL = (
    "WITH "
    + _ROLLUP_CTE
    + """,
cohorts AS (
  SELECT CASE WHEN account_id IN (SELECT account_id FROM clicks) THEN 'exposed' ELSE 'unexposed' END AS cohort, *
  FROM rollup WHERE replacement_amount_number IS NOT NULL
)
SELECT cohort, count(*) AS rows, count(DISTINCT account_id) AS accounts,
       avg(CAST(total_rpu AS DOUBLE)) AS mean_total_rpu,
       avg(CASE WHEN is_site_applicant = 'Yes' THEN CAST(total_rpu AS DOUBLE) END) AS mean_total_rpa,
       avg(CASE WHEN is_site_applicant = 'Yes' THEN 1.0 ELSE 0.0 END) AS applicant_share
FROM cohorts GROUP BY cohort
"""
)

EXPOSURE_SHARE_SQL = (
    "WITH "
    + _FACTS_CTE
    + """,
clicks AS ("""
    + QUALIFYING_CLICKS_SQL
    + """),
elig AS (SELECT DISTINCT account_id FROM facts WHERE replacement_amount_number IS NOT NULL)
SELECT count(*) AS eligible_accounts,
       count(*) FILTER (WHERE account_id IN (SELECT account_id FROM clicks)) AS exposed_accounts,
       CAST(count(*) FILTER (WHERE account_id IN (SELECT account_id FROM clicks)) AS DOUBLE)
         / nullif(count(*), 0) AS share
FROM elig
"""
)

ROLLUP_BY_RESIDENCE_DESC_SQL = (
    "WITH "
    + _FACTS_CTE
    + """
SELECT account_id, residence_type,
       CAST(coalesce(sum(revenue1), 0) + coalesce(sum(revenue2), 0) + coalesce(sum(revenue3), 0)
          + coalesce(sum(revenue4), 0) + coalesce(sum(revenue5), 0) AS DECIMAL(38,2)) AS revenue
FROM facts GROUP BY account_id, residence_type
ORDER BY residence_type DESC NULLS LAST, account_id
"""
)

ACCOUNT_REVENUE_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM site_sessions)
SELECT account_id, count(*) AS sessions,
       CAST(coalesce(sum(revenue1), 0) + coalesce(sum(revenue2), 0) + coalesce(sum(revenue3), 0)
          + coalesce(sum(revenue4), 0) + coalesce(sum(revenue5), 0) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY account_id
"""

APPLICANT_COUNTS_BY_RESIDENCE_SQL = """
SELECT residence_type, count(DISTINCT account_id) AS accounts,
       count(DISTINCT CASE WHEN is_site_applicant THEN account_id END) AS applicants,
       count(DISTINCT CASE WHEN is_site_user THEN account_id END) AS site_users
FROM site_sessions GROUP BY residence_type
"""

RATIO_METRICS_BY_DEVICE_SQL = """
WITH s AS (SELECT DISTINCT * FROM site_sessions),
g AS (
  SELECT device_type,
         coalesce(sum(revenue1), 0) + coalesce(sum(revenue2), 0) + coalesce(sum(revenue3), 0)
           + coalesce(sum(revenue4), 0) + coalesce(sum(revenue5), 0) AS revenue,
         coalesce(sum(impressions1), 0) + coalesce(sum(impressions2), 0) + coalesce(sum(impressions3), 0) AS impressions,
         count(DISTINCT CASE WHEN is_site_applicant THEN account_id END) AS applicants,
         count(DISTINCT CASE WHEN is_site_user THEN account_id END) AS users
  FROM s GROUP BY device_type
)
SELECT device_type, CAST(revenue AS DECIMAL(38,2)) AS revenue, applicants, users,
       CAST(revenue AS DOUBLE) / nullif(applicants, 0) AS rpa,
       CAST(revenue AS DOUBLE) / nullif(users, 0) AS rpu,
       CAST(impressions AS DOUBLE) / nullif(applicants, 0) AS impressions_per_applicant
FROM g
"""

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT account_id, event_ts, location, label FROM funnel_events
"""

# White space that Python's str.strip() removes, for the RE2 engine.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"

NORMALIZED_EVENT_LABELS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM funnel_events),
n AS (
  SELECT lower(regexp_replace(location, '^{_WS}+|{_WS}+$', '', 'g')) AS location_norm,
         lower(regexp_replace(label, '^{_WS}+|{_WS}+$', '', 'g')) AS label_norm,
         location, label
  FROM e
)
SELECT location_norm, label_norm, count(*) AS events,
       count(DISTINCT (location, label)) AS raw_variants
FROM n GROUP BY location_norm, label_norm
"""

ACCOUNT_FUNNEL_PROFILE_SQL = """
WITH e AS (
  SELECT account_id, count(*) AS events,
         count(*) FILTER (WHERE location = 'FUNNEL' AND label = 'Click - Link') AS qualifying_clicks,
         min(event_ts) AS first_event_ts
  FROM (SELECT DISTINCT * FROM funnel_events)
  WHERE account_id IS NOT NULL
    AND event_ts >= TIMESTAMP '2020-09-01 00:00:00' AND event_ts < TIMESTAMP '2020-12-01 00:00:00'
  GROUP BY account_id
),
s AS (
  SELECT account_id, count(*) AS sessions, bool_or(coalesce(is_site_applicant, false)) AS applicant
  FROM (SELECT DISTINCT * FROM site_sessions)
  WHERE session_ts >= TIMESTAMP '2020-09-01 05:00:00' AND session_ts < TIMESTAMP '2020-12-01 06:00:00'
  GROUP BY account_id
)
SELECT coalesce(e.account_id, s.account_id) AS account_id,
       coalesce(e.events, 0) AS events, coalesce(e.qualifying_clicks, 0) AS qualifying_clicks,
       coalesce(s.sessions, 0) AS sessions, coalesce(s.applicant, false) AS applicant,
       e.first_event_ts
FROM e FULL OUTER JOIN s ON e.account_id = s.account_id
"""

EVENT_TIME_UTC_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, event_ts, received_ts FROM funnel_events
),
u AS (
  SELECT event_id, received_ts,
         -- an ambiguous repeated hour takes the earlier (daylight) offset
         least(timezone('UTC', timezone('America/Chicago', event_ts)),
               timezone('UTC', timezone('America/Chicago', event_ts - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR)
           AS event_ts_utc
  FROM e
)
SELECT event_id, event_ts_utc,
       CAST(trunc(date_diff('microsecond', event_ts_utc, received_ts) / 1000000.0) AS BIGINT) AS delay_seconds,
       trunc(date_diff('microsecond', event_ts_utc, received_ts) / 1000000.0) > 86400 AS is_late
FROM u
"""

_US_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?)?$"
_ISO_TS = r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?)?$"


def _ts_part(us: int, iso: int) -> str:
    return (
        f"CASE WHEN regexp_matches(s, '{_US_TS}') THEN regexp_extract(s, '{_US_TS}', {us}) "
        f"WHEN regexp_matches(s, '{_ISO_TS}') THEN regexp_extract(s, '{_ISO_TS}', {iso}) END"
    )


PARSE_CLIENT_TIMESTAMPS_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, event_ts, client_ts_text FROM funnel_events),
t AS (SELECT event_id, event_ts, trim(client_ts_text, ' ') AS s FROM e),
p AS (
  SELECT event_id, event_ts,
         TRY_CAST({_ts_part(3, 1)} AS INTEGER) AS y, TRY_CAST({_ts_part(1, 2)} AS INTEGER) AS mo,
         TRY_CAST({_ts_part(2, 3)} AS INTEGER) AS d,
         coalesce(TRY_CAST(nullif({_ts_part(4, 4)}, '') AS INTEGER), 0) AS h,
         coalesce(TRY_CAST(nullif({_ts_part(5, 5)}, '') AS INTEGER), 0) AS mi,
         coalesce(TRY_CAST(nullif({_ts_part(6, 6)}, '') AS INTEGER), 0) AS se,
         coalesce(nullif({_ts_part(7, 7)}, ''), '') AS f
  FROM t
),
c AS (
  SELECT event_id, event_ts,
         CASE WHEN y IS NOT NULL AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 AND h BETWEEN 0 AND 23
                   AND mi BETWEEN 0 AND 59 AND se BETWEEN 0 AND 59
              THEN TRY(make_timestamp(y, mo, d, h, mi, 0) + to_microseconds(
                     CAST(round(CAST(se || f AS DECIMAL(18, 9)) * 1000000) AS BIGINT)))
         END AS client_ts
  FROM p
)
SELECT event_id, client_ts,
       CAST(trunc(date_diff('microsecond', event_ts, client_ts) / 1000000.0) AS BIGINT) AS skew_seconds
FROM c
"""

BOOL_TO_YES_NO_SQL = """
SELECT DISTINCT session_id,
       CASE WHEN completed_funnel THEN 'Yes' ELSE 'No' END AS completed_funnel,
       CASE WHEN is_site_applicant THEN 'Yes' ELSE 'No' END AS is_site_applicant,
       CASE WHEN is_site_customer THEN 'Yes' ELSE 'No' END AS is_site_customer
FROM site_sessions
"""


def _rollup(spark: SparkSession, data_dir: str, revenue_only: bool = False) -> DataFrame:
    facts = C.site_user_facts(tables.site_sessions(spark, data_dir))
    inputs = C.REVENUE_ROLLUP_INPUTS if revenue_only else C.ROLLUP_INPUTS
    return C.user_rollup(tables.copies_once(facts.select(*inputs), "session_id"), revenue_only)


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.qualifying_clicks(tables.funnel_events(spark, data_dir))


def qualifying_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with at least one funnel link click in the study window."""
    return _clicks(spark, data_dir)


def site_facts_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-user session facts inside the study window (Chicago midnights
    converted to UTC), repeats kept."""
    facts = C.site_user_facts(tables.site_sessions(spark, data_dir))
    return facts.select("session_id", "account_id", "session_ts", "is_site_applicant")


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and attribute combination: NULL-safe revenue, impression,
    sales and click totals of site-user facts in the window."""
    return _rollup(spark, data_dir)


def cohorts(spark: SparkSession, data_dir: str, revenue_only: bool = False) -> DataFrame:
    """Eligible rollup rows labelled 'exposed' or 'unexposed'."""
    return C.label_cohorts(C.eligible(_rollup(spark, data_dir, revenue_only)), _clicks(spark, data_dir))


def build_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both cohorts and export them as headed CSV folders
    ``clicked_link`` (exposed) and ``not_clicked_link`` (unexposed) below the
    job folder; a rerun replaces both exports.  Returns the labelled rows."""
    labelled = cut_lineage(cohorts(spark, data_dir))
    out = job_dir(spark, "build_cohorts", data_dir)
    body = [c for c in labelled.columns if c != "cohort"]
    write_headed_csv(labelled.where(F.col("cohort") == "exposed").select(*body), f"{out}/clicked_link")
    write_headed_csv(labelled.where(F.col("cohort") == "unexposed").select(*body), f"{out}/not_clicked_link")
    return labelled


def exposed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rollup rows of exposed accounts."""
    rows = C.exposed_rows(C.eligible(_rollup(spark, data_dir, revenue_only=True)), _clicks(spark, data_dir))
    return rows.select("account_id", "device_type", "is_site_applicant", "total_rpu")


def unexposed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rollup rows of accounts with no exposure."""
    rows = C.unexposed_rows(C.eligible(_rollup(spark, data_dir, revenue_only=True)), _clicks(spark, data_dir))
    return rows.select("account_id", "device_type", "is_site_applicant", "total_rpu")


def cohort_measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean rollup measures of each extracted cohort."""
    rows = cohorts(spark, data_dir, revenue_only=True)
    applicant = F.col("is_site_applicant") == F.lit("Yes")
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("account_id").alias("accounts"),
        F.avg(F.col("total_rpu").cast("double")).alias("mean_total_rpu"),
        F.avg(F.when(applicant, F.col("total_rpu").cast("double"))).alias("mean_total_rpa"),
        F.avg(F.when(applicant, F.lit(1.0)).otherwise(F.lit(0.0))).alias("applicant_share"),
    )


def exposure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible site-user accounts that were exposed in the window."""
    facts = C.site_user_facts(tables.site_sessions(spark, data_dir))
    eligible = C.eligible(facts).select("account_id").distinct()
    marks = _clicks(spark, data_dir).withColumn("_exposed", F.lit(1))
    joined = eligible.join(marks, "account_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("eligible_accounts"),
        F.count("_exposed").alias("exposed_accounts"),
    ).select(
        "eligible_accounts",
        "exposed_accounts",
        F.try_divide(F.col("exposed_accounts").cast("double"), F.col("eligible_accounts")).alias("share"),
    )


def rollup_by_residence_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and residence type revenue, ordered by residence type
    descending (NULL last), then account."""
    facts = C.site_user_facts(tables.site_sessions(spark, data_dir))
    facts = tables.copies_once(facts.select("session_id", "account_id", "residence_type", *C.REVENUE_COLUMNS), "session_id")
    rolled = facts.groupBy("account_id", "residence_type").agg(
        C.null_safe_total(C.REVENUE_COLUMNS).cast("decimal(38,2)").alias("revenue")
    )
    return rolled.orderBy(F.col("residence_type").desc_nulls_last(), F.col("account_id").asc())


def account_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and NULL-safe revenue total per account."""
    return (
        tables.copies_once(
            tables.site_sessions(spark, data_dir).select("session_id", "account_id", *C.REVENUE_COLUMNS), "session_id"
        )
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            C.null_safe_total(C.REVENUE_COLUMNS).cast("decimal(38,2)").alias("revenue"),
        )
    )


def _per_account_flags(df: DataFrame, group: str, extra: list | None = None) -> DataFrame:
    """First level of a distinct-account count: one row per (group, account),
    which also collapses a hot account before the group-level shuffle."""
    return df.groupBy(group, "account_id").agg(
        F.max(F.coalesce(F.col("is_site_applicant"), F.lit(False))).alias("_applicant"),
        F.max(F.coalesce(F.col("is_site_user"), F.lit(False))).alias("_user"),
        *(extra or []),
    )


def applicant_counts_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts, applicant accounts and site-user accounts per
    residence type."""
    per = _per_account_flags(tables.site_sessions(spark, data_dir), "residence_type")
    return per.groupBy("residence_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("_applicant")).alias("applicants"),
        F.count_if(F.col("_user")).alias("site_users"),
    )


def ratio_metrics_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per applicant, per site user and impressions per applicant by
    device type; NULL where the denominator is 0."""
    measure_cols = C.REVENUE_COLUMNS + C.IMPRESSION_COLUMNS
    sessions = tables.site_sessions(spark, data_dir).select(
        "session_id", "account_id", "device_type", "is_site_applicant", "is_site_user", *measure_cols
    )
    per = _per_account_flags(
        tables.copies_once(sessions, "session_id"),
        "device_type",
        [F.sum(c).alias(c) for c in measure_cols],
    )
    g = per.groupBy("device_type").agg(
        C.null_safe_total(C.REVENUE_COLUMNS).alias("_revenue"),
        C.null_safe_total(C.IMPRESSION_COLUMNS).alias("_impressions"),
        F.count_if(F.col("_applicant")).alias("applicants"),
        F.count_if(F.col("_user")).alias("users"),
    )
    rev = F.col("_revenue").cast("double")
    return g.select(
        "device_type",
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        "applicants",
        "users",
        F.try_divide(rev, F.col("applicants")).alias("rpa"),
        F.try_divide(rev, F.col("users")).alias("rpu"),
        F.try_divide(F.col("_impressions").cast("double"), F.col("applicants")).alias(
            "impressions_per_applicant"
        ),
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (account, time, location, label) combinations."""
    return tables.funnel_events(spark, data_dir).select("account_id", "event_ts", "location", "label").distinct()


def normalized_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per normalised (location, label) and how many raw spellings map
    to each."""
    ev = tables.copies_once(
        tables.funnel_events(spark, data_dir).select("event_id", "location", "label"), "event_id"
    )
    # Two-level count: events per raw spelling first (map-side combined, so
    # hot labels collapse early), then normalise the few raw spellings, not
    # every event, and fold them into one row per normalised pair.
    per_raw = ev.groupBy("location", "label").agg(F.count(F.lit(1)).alias("n"))
    normalised = per_raw.select(
        normalize_text(F.col("location")).alias("location_norm"),
        normalize_text(F.col("label")).alias("label_norm"),
        "n",
    )
    return normalised.groupBy("location_norm", "label_norm").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("raw_variants")
    )


def account_funnel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account in either source: events, qualifying clicks, sessions,
    applicant flag and first event time inside the study window."""
    qualifying = (F.col("location") == F.lit(C.EXPOSURE_LOCATION)) & (F.col("label") == F.lit(C.EXPOSURE_LABEL))
    ev = (
        tables.copies_once(
            tables.funnel_events(spark, data_dir)
            .where(F.col("account_id").isNotNull() & C.CLICK_WINDOW.contains(F.col("event_ts")))
            .select("event_id", "account_id", "event_ts", "location", "label"),
            "event_id",
        )
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(qualifying).alias("qualifying_clicks"),
            F.min("event_ts").alias("first_event_ts"),
        )
    )
    se = (
        tables.copies_once(
            tables.site_sessions(spark, data_dir)
            .where(C.FACT_WINDOW.contains(F.col("session_ts")))
            .select("session_id", "account_id", "is_site_applicant"),
            "session_id",
        )
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.max(F.coalesce(F.col("is_site_applicant"), F.lit(False))).alias("applicant"),
        )
    )
    j = ev.join(se, "account_id", "full_outer")
    return j.select(
        "account_id",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("qualifying_clicks"), F.lit(0)).cast("bigint").alias("qualifying_clicks"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("applicant"), F.lit(False)).alias("applicant"),
        "first_event_ts",
    )


def event_time_utc(spark: SparkSession, data_dir: str, zone: str = "America/Chicago") -> DataFrame:
    """Event time converted from local wall time to UTC, and the collector's
    delay in whole seconds (late when over one day)."""
    ev = tables.copies_once(
        tables.funnel_events(spark, data_dir).select("event_id", "event_ts", "received_ts"), "event_id"
    ).select("event_id", local_to_utc(F.col("event_ts"), zone).alias("event_ts_utc"), "received_ts")
    delay = whole_seconds(F.col("event_ts_utc"), F.col("received_ts"))
    return ev.select("event_id", "event_ts_utc", delay.alias("delay_seconds")).withColumn(
        "is_late", F.col("delay_seconds") > F.lit(86400)
    )


def parse_client_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser-reported time parsed, and its skew against the event time in
    whole seconds."""
    rows = tables.copies_once(
        tables.funnel_events(spark, data_dir).select("event_id", "event_ts", "client_ts_text"), "event_id"
    )
    ev = with_client_ts(rows, "client_ts_text", "client_ts")
    return ev.select(
        "event_id", "client_ts", whole_seconds(F.col("event_ts"), F.col("client_ts")).alias("skew_seconds")
    )


def bool_to_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's funnel flags as Yes/No text (NULL means No)."""
    s = tables.copies_once(tables.site_sessions(spark, data_dir).select("session_id", *C.YES_NO_FLAGS), "session_id")
    return s.select("session_id", *[yes_no_text(F.col(c)).alias(c) for c in C.YES_NO_FLAGS])
