"""Cohort extraction: exposure events, windowed site facts, per-user rollups,
and the exposed / unexposed split.

Windows are half-open ``[start, end)``.  Bounds given as local wall time are
converted to UTC once, as literals, so the comparison folds into the Parquet
scan filter instead of converting every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.text import yes_no_text
from cohortlift.functions.timeparse import utc_bound


@dataclass(frozen=True)
class Window:
    """Half-open time window; ``zone`` is the zone the bounds are written in
    (None: compare with the column as stored)."""

    start: str
    end: str
    zone: str | None = None

    def contains(self, ts: Column) -> Column:
        return (ts >= utc_bound(self.start, self.zone)) & (ts < utc_bound(self.end, self.zone))


# The study ran from 2020-09-01 up to 2020-12-01.  The click stream stores
# local time, so its bounds apply as stored; site facts are stored in UTC, so
# the same Chicago midnights are converted (05:00 and 06:00 UTC).
CLICK_WINDOW = Window("2020-09-01 00:00:00", "2020-12-01 00:00:00")
FACT_WINDOW = Window("2020-09-01 00:00:00", "2020-12-01 00:00:00", "America/Chicago")

# The exposure event: a link click inside the funnel, matched exactly.
EXPOSURE_LOCATION = "FUNNEL"
EXPOSURE_LABEL = "Click - Link"

# Attributes a rollup row is keyed by, besides the account, in output order.
ROLLUP_ATTRIBUTES = [
    "purchase_status",
    "is_in_flood_zone",
    "replacement_amount_number",
    "square_footage",
    "completed_funnel",
    "is_site_applicant",
    "is_site_customer",
    "device_type",
    "user_visit_type",
    "construction_type",
    "home_finishing_quality",
    "residence_type",
    "year_built",
]
YES_NO_FLAGS = ["completed_funnel", "is_site_applicant", "is_site_customer"]
ROLLUP_MEASURES = [
    "total_rpa",
    "total_rpu",
    "trinket_density",
    "sum_num_total_sales",
    "intermediate_click_count",
    "other_purchase_link_click_count",
]
REVENUE_COLUMNS = [f"revenue{i}" for i in range(1, 6)]
IMPRESSION_COLUMNS = [f"impressions{i}" for i in range(1, 4)]
COUNT_COLUMNS = ["sales1", "sales2", "intermediate_click_count", "purchase_click_count", "purchase_click_count1"]
# Session columns a rollup reads (the session key keeps copies apart).
ROLLUP_INPUTS = ["session_id", "account_id", *ROLLUP_ATTRIBUTES, *REVENUE_COLUMNS, *IMPRESSION_COLUMNS, *COUNT_COLUMNS]
REVENUE_ROLLUP_INPUTS = ["session_id", "account_id", *ROLLUP_ATTRIBUTES, *REVENUE_COLUMNS]


def null_safe_total(columns: list[str]) -> Column:
    """Aggregate: the sum of each column's sum, where a column whose values
    are all NULL adds 0 (``sum(a + b)`` would drop rows with one NULL)."""
    total = None
    for c in columns:
        part = F.coalesce(F.sum(c), F.lit(0))
        total = part if total is None else total + part
    return total


def qualifying_click_times(
    events: DataFrame,
    window: Window = CLICK_WINDOW,
    location: str = EXPOSURE_LOCATION,
    label: str = EXPOSURE_LABEL,
) -> DataFrame:
    """``account_id, event_ts`` of every exposure event in the window.
    Text is matched exactly: case, spacing and dash kind all count."""
    return events.where(
        F.col("account_id").isNotNull()
        & (F.col("location") == F.lit(location))
        & (F.col("label") == F.lit(label))
        & window.contains(F.col("event_ts"))
    ).select("account_id", "event_ts")


def qualifying_clicks(
    events: DataFrame,
    window: Window = CLICK_WINDOW,
    location: str = EXPOSURE_LOCATION,
    label: str = EXPOSURE_LABEL,
) -> DataFrame:
    """Accounts with at least one exposure event in the window, one row each."""
    return qualifying_click_times(events, window, location, label).select("account_id").distinct()


def site_user_facts(sessions: DataFrame, window: Window = FACT_WINDOW) -> DataFrame:
    """Session facts of site users (NULL flag counts as false) in the window."""
    # A WHERE keeps only true, so NULL counts as false and the equality
    # still reaches the Parquet scan as a pushed filter.
    return sessions.where((F.col("is_site_user") == F.lit(True)) & window.contains(F.col("session_ts")))


def user_rollup(facts: DataFrame, revenue_only: bool = False) -> DataFrame:
    """One row per account and attribute combination.  Attributes group as
    stored (NULL and NaN are values); the three funnel flags group as Yes/No
    text.  Revenue, impressions, sales and clicks are NULL-safe totals; revenue
    and impressions per applicant are NULL for non-applicant rows, because the
    applicant count in their denominator is 0 there.  ``revenue_only`` keeps
    just the keys and ``total_rpu``."""
    keys = ["account_id", *[yes_no_text(F.col(c)).alias(c) if c in YES_NO_FLAGS else F.col(c) for c in ROLLUP_ATTRIBUTES]]
    if revenue_only:
        # Only the revenue measures: the other measure columns are never read.
        rolled = facts.select(*keys, *REVENUE_COLUMNS).groupBy("account_id", *ROLLUP_ATTRIBUTES).agg(
            null_safe_total(REVENUE_COLUMNS).cast("decimal(38,2)").alias("total_rpu")
        )
        return rolled
    keyed = facts.select(*keys, *REVENUE_COLUMNS, *IMPRESSION_COLUMNS, *COUNT_COLUMNS)
    rolled = keyed.groupBy("account_id", *ROLLUP_ATTRIBUTES).agg(
        null_safe_total(REVENUE_COLUMNS).alias("_revenue"),
        null_safe_total(IMPRESSION_COLUMNS).alias("_impressions"),
        null_safe_total(["sales1", "sales2"]).alias("sum_num_total_sales"),
        null_safe_total(["intermediate_click_count"]).alias("intermediate_click_count"),
        null_safe_total(["purchase_click_count", "purchase_click_count1"]).alias(
            "other_purchase_link_click_count"
        ),
    )
    applicant = F.col("is_site_applicant") == F.lit("Yes")
    money = "decimal(38,2)"
    return rolled.select(
        "account_id",
        *ROLLUP_ATTRIBUTES,
        F.when(applicant, F.col("_revenue")).cast(money).alias("total_rpa"),
        F.col("_revenue").cast(money).alias("total_rpu"),
        F.when(applicant, F.col("_impressions")).cast("double").alias("trinket_density"),
        F.col("sum_num_total_sales").cast("bigint"),
        F.col("intermediate_click_count").cast("bigint"),
        F.col("other_purchase_link_click_count").cast("bigint"),
    )


def eligible(rollup: DataFrame, answer: str = "replacement_amount_number") -> DataFrame:
    """Rows of users who reached the step before the feature, shown by a
    non-NULL answer to the question asked just before it."""
    return rollup.where(F.col(answer).isNotNull())


def exposed_rows(rollup: DataFrame, clicks: DataFrame, key: str = "account_id") -> DataFrame:
    """Rollup rows whose account has an exposure event: a semi join, so each
    row appears once however many clicks it has."""
    return rollup.join(clicks.select(key), on=key, how="left_semi")


def unexposed_rows(rollup: DataFrame, clicks: DataFrame, key: str = "account_id") -> DataFrame:
    """Rollup rows whose account has no exposure event: an anti join (NULL
    click keys exclude nobody, unlike NOT IN)."""
    return rollup.join(clicks.select(key), on=key, how="left_anti")


def label_cohorts(
    rollup: DataFrame,
    clicks: DataFrame,
    key: str = "account_id",
    exposed: str = "exposed",
    unexposed: str = "unexposed",
) -> DataFrame:
    """Both arms from one left join against the distinct click keys, so the
    rollup is computed and scanned once."""
    marks = clicks.select(key).withColumn("_exposed", F.lit(True))
    joined = rollup.join(marks, on=key, how="left")
    cohort = F.when(F.col("_exposed"), F.lit(exposed)).otherwise(F.lit(unexposed))
    return joined.select(cohort.alias("cohort"), *rollup.columns)
