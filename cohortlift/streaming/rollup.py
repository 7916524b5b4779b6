"""Per-account site-user rollup maintained from session facts as a stream.

Sessions are filtered to site users in the study window and de-duplicated
on ``session_id`` in streaming state.  Each epoch's new sessions become a
per-account delta (session count, revenue, applicant flag, latest session);
the rollup table folds deltas with sums, ``max`` and ``bool_or``.  Revenue
adds every non-NULL revenue value, which equals the sum of per-column sums
with all-NULL columns counting 0, and is additive across epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import job_dir
from cohortlift.operators import cohorts as C
from cohortlift.streaming import delta_log
from cohortlift.streaming.sources import read_stream

SCHEMA = "account_id bigint, sessions bigint, revenue decimal(38,2), applicant boolean, last_session_ts timestamp_ntz"


def _combine():
    return [
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.max("applicant").alias("applicant"),
        F.max("last_session_ts").alias("last_session_ts"),
    ]


def run_rollup_stream(spark: SparkSession, data_dir: str, root: str) -> None:
    sessions = read_stream(spark, data_dir, "site_sessions")
    revenue = None
    for c in C.REVENUE_COLUMNS:
        part = F.coalesce(F.col(c), F.lit(0))
        revenue = part if revenue is None else revenue + part
    facts = C.site_user_facts(sessions).select(
        "session_id",
        "account_id",
        "session_ts",
        revenue.alias("revenue"),
        F.coalesce(F.col("is_site_applicant"), F.lit(False)).alias("applicant"),
    ).dropDuplicates(["session_id"])

    def sink(batch: DataFrame, epoch: int) -> None:
        delta = batch.groupBy("account_id").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.max("applicant").alias("applicant"),
            F.max("session_ts").alias("last_session_ts"),
        )
        delta_log.write_delta(delta, root, epoch)

    q = (
        facts.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account sessions, revenue, applicant flag and latest session of
    site users in the study window, kept current from the session stream;
    state survives restarts through the checkpoint, and the result is
    upserted into the rollup table."""
    root = job_dir(spark, "rollup_stream", data_dir)
    run_rollup_stream(spark, data_dir, root)
    folded = delta_log.fold(spark, root, "account_id", _combine, SCHEMA)
    return delta_log.compact(folded, root).select("account_id", "sessions", "revenue", "applicant", "last_session_ts")
