"""Declared schemas and readers for the study's raw tables.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet`` with a declared schema, so a change upstream
fails loudly instead of silently changing types.  The ``distinct_*`` helpers
remove repeated deliveries: rows that agree on the table's key are copies, so
a DISTINCT over any projection that keeps the key is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FUNNEL_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("location", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("page_path", T.StringType()),
        T.StructField("client_ts_text", T.StringType()),
    ]
)

_MONEY = T.DecimalType(18, 2)

SITE_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("session_ts", T.TimestampNTZType()),
        T.StructField("purchase_status", T.StringType()),
        T.StructField("is_in_flood_zone", T.BooleanType()),
        T.StructField("replacement_amount_number", T.DoubleType()),
        T.StructField("square_footage", T.DoubleType()),
        T.StructField("completed_funnel", T.BooleanType()),
        T.StructField("is_site_applicant", T.BooleanType()),
        T.StructField("is_site_customer", T.BooleanType()),
        T.StructField("is_site_user", T.BooleanType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("user_visit_type", T.StringType()),
        T.StructField("construction_type", T.StringType()),
        T.StructField("home_finishing_quality", T.StringType()),
        T.StructField("residence_type", T.StringType()),
        T.StructField("year_built", T.IntegerType()),
    ]
    + [T.StructField(f"revenue{i}", _MONEY) for i in range(1, 6)]
    + [T.StructField(f"impressions{i}", T.LongType()) for i in range(1, 4)]
    + [
        T.StructField("sales1", T.LongType()),
        T.StructField("sales2", T.LongType()),
        T.StructField("intermediate_click_count", T.LongType()),
        T.StructField("purchase_click_count", T.LongType()),
        T.StructField("purchase_click_count1", T.LongType()),
    ]
)

STUDY_UNITS_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("cohort_type", T.StringType()),
        T.StructField("home_purchase_status", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("user_visit_type", T.StringType()),
        T.StructField("year_built", T.IntegerType()),
        T.StructField("q2b_density", T.DoubleType()),
        T.StructField("residence_type", T.StringType()),
        T.StructField("construction_type", T.StringType()),
        T.StructField("replacement_amount_number", T.DoubleType()),
        T.StructField("square_footage", T.DoubleType()),
        T.StructField("total_rpa", T.DoubleType()),
        T.StructField("total_rpu", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("unique_purchase_clicks", T.LongType()),
        T.StructField("unique_bridge_clicks", T.LongType()),
        T.StructField("is_site_applicant", T.StringType()),
        T.StructField("is_site_customer", T.StringType()),
    ]
)

COHORT_EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "funnel_events": FUNNEL_EVENTS_SCHEMA,
    "site_sessions": SITE_SESSIONS_SCHEMA,
    "study_units": STUDY_UNITS_SCHEMA,
    "cohort_export_lines": COHORT_EXPORT_LINES_SCHEMA,
}

KEYS = {
    "funnel_events": "event_id",
    "site_sessions": "session_id",
    "study_units": "unit_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def copies_once(df: DataFrame, key: str) -> DataFrame:
    """Each row once.  Rows that share ``key`` are exact copies in these
    tables, so this equals de-duplicating on the key.  It is a plain
    DISTINCT (a hash aggregate with map-side combine) and callers apply
    filters and projections first, keeping ``key``: filters then reach the
    Parquet scan and only the needed columns are shuffled."""
    if key not in df.columns:
        raise ValueError(f"the projection must keep the key {key!r}")
    return df.distinct()


def funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funnel_events")


def site_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_sessions")


def study_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_units")


def distinct_units(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Study units once each, optionally projected to ``columns`` (the key
    is always kept)."""
    u = study_units(spark, data_dir)
    if columns is not None:
        u = u.select("unit_id", *[c for c in columns if c != "unit_id"])
    return copies_once(u, "unit_id")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_export_lines")
