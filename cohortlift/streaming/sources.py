"""Streaming reads of the raw tables with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cohortlift.sources.merge import is_directory
from cohortlift.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a file stream.  A table stored as a folder of files is
    streamed as that folder; a table stored as one file is streamed from its
    parent folder, restricted to that file name."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
