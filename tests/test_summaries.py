"""Histogram bins on their edges, wide categories, and where jobs keep their outputs."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlift.config import source_tag
from cohortlift.operators.propensity import category_levels


def test_categories_may_have_any_number_of_levels(spark):
    levels = category_levels(spark.range(10_001).select(F.col("id").cast("string").alias("c")), ["c"])
    assert len(levels["c"]) == 10_001


def test_outputs_of_remote_inputs_do_not_depend_on_the_current_folder(monkeypatch, tmp_path):
    before = source_tag("s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert source_tag("s3a://bucket/data") == before
