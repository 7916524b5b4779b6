"""Exposed accounts maintained from the click stream.

Qualifying clicks are filtered first, then de-duplicated on ``event_id`` in
streaming state (only qualifying clicks in the study window are kept, so the
state is bounded by them, not by the whole stream).  Each epoch's new clicks
are aggregated per account into a delta; the exposure table folds deltas
with ``min`` of the first click and ``sum`` of the counts, which is exact in
any arrival order, late rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import job_dir
from cohortlift.operators import cohorts as C
from cohortlift.streaming import delta_log
from cohortlift.streaming.sources import read_stream

SCHEMA = "account_id bigint, first_click_ts timestamp_ntz, clicks bigint"


def _combine():
    return [F.min("first_click_ts").alias("first_click_ts"), F.sum("clicks").cast("bigint").alias("clicks")]


def run_exposure_stream(spark: SparkSession, data_dir: str, root: str) -> None:
    """Process everything available now, keeping state in ``root``."""
    events = read_stream(spark, data_dir, "funnel_events")
    clicks = events.where(
        F.col("account_id").isNotNull()
        & (F.col("location") == F.lit(C.EXPOSURE_LOCATION))
        & (F.col("label") == F.lit(C.EXPOSURE_LABEL))
        & C.CLICK_WINDOW.contains(F.col("event_ts"))
    ).select("event_id", "account_id", "event_ts").dropDuplicates(["event_id"])

    def sink(batch: DataFrame, epoch: int) -> None:
        delta = batch.groupBy("account_id").agg(
            F.min("event_ts").alias("first_click_ts"), F.count(F.lit(1)).alias("clicks")
        )
        delta_log.write_delta(delta, root, epoch)

    q = (
        clicks.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def exposure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed accounts with first qualifying click and distinct click count,
    from the click stream read as a stream; state survives restarts through
    the checkpoint, and the result is upserted into the exposure table."""
    root = job_dir(spark, "exposure_stream", data_dir)
    run_exposure_stream(spark, data_dir, root)
    folded = delta_log.fold(spark, root, "account_id", _combine, SCHEMA)
    return delta_log.compact(folded, root).select("account_id", "first_click_ts", "clicks")
