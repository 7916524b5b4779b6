"""Where jobs keep their outputs, state and lineage cuts.

Jobs write tables, exports and streaming state below the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so that outputs derived from
    different inputs never share a folder.  URIs such as ``s3a://`` or ``hdfs://``
    are taken as they are; only plain paths depend on the current folder."""
    location = path if ":/" in path else os.path.abspath(path)
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]


# Layout version of persisted job outputs and streaming state; a change of
# layout moves jobs to fresh folders instead of mixing old and new state.
FORMAT_VERSION = 1


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's outputs over one input location."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cohortlift/v{FORMAT_VERSION}/{job}/{source_tag(source)}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame that reads it back, so a lost executor never forces a replay
    of the plan that produced it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
