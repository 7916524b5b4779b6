"""Merging rows into a partitioned Parquet table by key, so repeated or
re-sent rows leave one row per key.

Rows that share a key are copies, so a merge only has to insert keys the
table does not hold yet.  Only the partitions the update touches are read
for the key check (partition pruning), and each merge is one append job, so
re-running it after a failure inserts exactly the keys still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def merge_by_key(updates: DataFrame, table_path: str, key: str, partition_col: str) -> None:
    """Insert the rows of ``updates`` whose key is not yet in the table."""
    spark = updates.sparkSession
    updates = updates.dropDuplicates([key])
    if path_exists(spark, table_path):
        # Read twice below, so computed once; a first merge reads it only once, to write it.
        updates = cut_lineage(updates)
        # The set of partition values in one update is small (days), so it
        # is collected and used as a literal partition filter.
        parts = [r[0] for r in updates.select(partition_col).distinct().collect()]
        # A first write that was stopped leaves a folder without a file to take the schema from.
        existing = spark.read.schema(updates.schema).parquet(table_path).where(F.col(partition_col).isin(parts)).select(key)
        updates = updates.join(existing, key, "left_anti")
    # Brings each partition value's rows together, in parts of bounded size, so that not every task
    # writes a small file into every partition.
    updates.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(table_path)
