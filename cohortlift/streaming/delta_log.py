"""An upsert table kept as a log of per-epoch deltas.

``foreachBatch`` may run an epoch again after a failure, so each epoch's
delta is written to its own folder with overwrite: a replay replaces rather
than adds.  The table is the fold of all deltas by key, and ``compact``
writes that fold as the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from cohortlift.sources.merge import path_exists


def write_delta(batch: DataFrame, root: str, epoch: int) -> None:
    batch.write.mode("overwrite").parquet(f"{root}/deltas/epoch={int(epoch)}")


def fold(spark: SparkSession, root: str, key: str, combine: Callable[[], list[Column]], schema: str) -> DataFrame:
    """All deltas combined per key with ``combine()`` aggregates."""
    path = f"{root}/deltas"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).groupBy(key).agg(*combine())


def compact(df: DataFrame, root: str) -> DataFrame:
    """Write the folded table as the current snapshot and read it back."""
    df.write.mode("overwrite").parquet(f"{root}/current")
    return df.sparkSession.read.parquet(f"{root}/current")
