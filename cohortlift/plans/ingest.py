"""Ingest jobs: raw click stream and session facts merged by key into
date-partitioned tables below the job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import job_dir
from cohortlift.functions.timeparse import with_client_ts
from cohortlift.sources import tables
from cohortlift.sources.merge import merge_by_key
from cohortlift.streaming.sources import read_stream

EVENT_COLUMNS = [
    "event_id", "account_id", "event_ts", "received_ts", "location", "label",
    "page_path", "client_ts_text", "client_ts", "event_date",
]
SESSION_COLUMNS = (
    ["session_id", "account_id", "session_ts", "session_date"]
    + [f.name for f in tables.SITE_SESSIONS_SCHEMA.fields][3:]
)


def _clean_events(events: DataFrame) -> DataFrame:
    return with_client_ts(events, "client_ts_text", "client_ts").withColumn("event_date", F.to_date("event_ts"))


def ingest_funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw click stream into an event table partitioned by event
    date: each micro-batch is merged by ``event_id`` (repeated deliveries
    leave one row), client time text is parsed, and progress is kept in a
    checkpoint so a stopped run resumes where it left off."""
    root = job_dir(spark, "ingest_funnel_events", data_dir)
    table = f"{root}/events"
    stream = _clean_events(read_stream(spark, data_dir, "funnel_events"))
    q = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: merge_by_key(batch, table, "event_id", "event_date"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(table).select(*EVENT_COLUMNS)


def merge_sessions(sessions: DataFrame, table: str) -> None:
    """Merge session facts into the session table by ``session_id``."""
    merge_by_key(sessions.withColumn("session_date", F.to_date("session_ts")), table, "session_id", "session_date")


def ingest_site_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the session facts into a session table partitioned by session
    date.  Merging the same rows again, or any subset, changes nothing; new
    sessions are added."""
    table = f"{job_dir(spark, 'ingest_site_sessions', data_dir)}/sessions"
    merge_sessions(tables.site_sessions(spark, data_dir), table)
    return spark.read.parquet(table).select(*SESSION_COLUMNS)
