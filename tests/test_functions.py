"""Column expressions on small rows built here, with awkward values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlift.functions.text import normalize_text, threshold_code, yes_no_flag, yes_no_text
from cohortlift.functions.timeparse import local_to_utc, ntz, parse_client_ts, whole_seconds, with_client_ts
from cohortlift.operators.cleaning import fill_missing_by_type


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_yes_no_flag_and_threshold(spark):
    values = ["Yes", "No", "0", "Unknown", "Zzz", "yes", None, "\tYes", " YES ", "N", "Y"]
    df = one_col(spark, values)
    got = [(r[0], r[1]) for r in df.select(yes_no_flag(F.col("x")), threshold_code(F.col("x"))).collect()]
    assert [g[0] for g in got] == [1, 0, 0, 0, 0, 1, 0, 1, 1, 0, 0]
    assert [g[1] for g in got] == [1, 0, 0, 1, None, None, None, 0, 0, 0, 1]


def test_normalize_text_keeps_inner_characters(spark):
    df = one_col(spark, [" Click - Link", "Click-Link\t", "CLICK – LINK", " funnel "])
    assert [r[0] for r in df.select(normalize_text(F.col("x"))).collect()] == [
        "click - link", "click-link", "click – link", "funnel"
    ]


def test_yes_no_text(spark):
    df = one_col(spark, [True, False, None], "boolean")
    assert [r[0] for r in df.select(yes_no_text(F.col("x"))).collect()] == ["Yes", "No", "No"]


def test_parse_client_ts(spark):
    # Made-up browser time texts, valid and invalid.
    values = {
        "9/14/2020 13:05:07": dt.datetime(2020, 9, 14, 13, 5, 7),
        "2020-09-14T13:05:07": dt.datetime(2020, 9, 14, 13, 5, 7),
        "09/14/2020": dt.datetime(2020, 9, 14),
        " 9/4/2020 3:05:07 ": dt.datetime(2020, 9, 4, 3, 5, 7),
        "11/22/2020 16:36:12.250000": dt.datetime(2020, 11, 22, 16, 36, 12, 250000),
        "2020-11-22T16:36:12.5": dt.datetime(2020, 11, 22, 16, 36, 12, 500000),
        "2020-11-22T16:36:12.2500001": None,
        "2020-11-22T16:36:12.": None,
        "9/14/2020\t": None,
        "9/14/2020\n": None,
        "2020-02-29T00:00:00": dt.datetime(2020, 2, 29),
        "2019-02-29T00:00:00": None,
        "13/01/2020": None,
        "9/14/2020 99:00:00": None,
        "0000-00-00": None,
        "": None,
        "n/a": None,
        "NaN": None,
        "yesterday": None,
        None: None,
    }
    df = one_col(spark, list(values))
    got = [r[0] for r in df.select(parse_client_ts(F.col("x"))).collect()]
    assert got == list(values.values())
    table = with_client_ts(df.withColumn("k", F.monotonically_increasing_id()), "x", "ts").orderBy("k")
    assert table.columns == ["x", "k", "ts"]
    assert [r["ts"] for r in table.collect()] == list(values.values())


def test_zone_conversion_and_whole_seconds(spark):
    df = spark.range(1).select(
        local_to_utc(ntz("2020-09-01 00:00:00"), "America/Chicago").alias("a"),
        local_to_utc(ntz("2020-12-01 00:00:00"), "America/Chicago").alias("b"),
        local_to_utc(ntz("2020-11-01 01:30:00"), "America/Chicago").alias("c"),
        whole_seconds(ntz("2020-01-01 00:00:01.900"), ntz("2020-01-01 00:00:00")).alias("d"),
        whole_seconds(ntz("2020-01-01 00:00:00"), ntz("2020-01-01 00:00:01.900")).alias("e"),
    ).collect()[0]
    assert tuple(df) == (dt.datetime(2020, 9, 1, 5), dt.datetime(2020, 12, 1, 6), dt.datetime(2020, 11, 1, 6, 30), -1, 1)


def test_fill_missing_by_type(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), (float("nan"), 3, "a", True)], "d double, i int, s string, b boolean"
    )
    rows = [tuple(r) for r in fill_missing_by_type(df).collect()]
    assert rows == [(0.0, 0, "0", False), (0.0, 3, "a", True)]
