"""Streams and merges over fresh copies of the tables: results equal the
batch definition, survive a restart, stay the same when rerun, and pick up
rows that arrive later (repeats and late rows included)."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from cohortlift.plans import ingest
from cohortlift.sources.merge import merge_by_key
from cohortlift.streaming import exposure, rollup
from tests.compare import assert_same, duck

EXPOSURE_SQL = """
SELECT account_id, min(event_ts) AS first_click_ts, count(DISTINCT event_id) AS clicks FROM funnel_events
WHERE account_id IS NOT NULL AND location = 'FUNNEL' AND label = 'Click - Link'
  AND event_ts >= TIMESTAMP '2020-09-01' AND event_ts < TIMESTAMP '2020-12-01'
GROUP BY account_id
"""

ROLLUP_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM site_sessions
  WHERE coalesce(is_site_user, false)
    AND session_ts >= TIMESTAMP '2020-09-01 05:00:00' AND session_ts < TIMESTAMP '2020-12-01 06:00:00'
)
SELECT account_id, count(*) AS sessions,
       CAST(coalesce(sum(revenue1), 0) + coalesce(sum(revenue2), 0) + coalesce(sum(revenue3), 0)
            + coalesce(sum(revenue4), 0) + coalesce(sum(revenue5), 0) AS DECIMAL(38,2)) AS revenue,
       bool_or(coalesce(is_site_applicant, false)) AS applicant, max(session_ts) AS last_session_ts
FROM s GROUP BY account_id
"""


def split_copy(src_dir, name, parts):
    """A fresh folder holding ``name`` as a folder table; returns the folder
    and a function that writes part k (rows in shuffled received order)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order_col = "received_ts" if "received_ts" in table.column_names else None
    if order_col:
        table = table.sort_by(order_col)
    n = table.num_rows
    root = tempfile.mkdtemp(prefix="stream-src-")
    os.makedirs(os.path.join(root, f"{name}.parquet"))

    def add(k):
        lo, hi = n * k // parts, n * (k + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(root, f"{name}.parquet", f"part-{k}.parquet"))

    return root, add


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exposure_stream_incremental(spark, request, folder):
    src = request.getfixturevalue(folder)
    root, add = split_copy(src, "funnel_events", 3)
    add(0)
    exposure.exposure_stream(spark, root).collect()
    add(1)
    add(2)
    got = exposure.exposure_stream(spark, root)
    assert_same(got, duck(src, EXPOSURE_SQL))
    assert_same(exposure.exposure_stream(spark, root), duck(src, EXPOSURE_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rollup_stream_incremental(spark, request, folder):
    src = request.getfixturevalue(folder)
    root, add = split_copy(src, "site_sessions", 2)
    add(1)
    rollup.rollup_stream(spark, root).collect()
    add(0)
    assert_same(rollup.rollup_stream(spark, root), duck(src, ROLLUP_SQL))


def test_ingest_funnel_events_resumes_and_dedupes(spark, sf001):
    root, add = split_copy(sf001, "funnel_events", 2)
    add(0)
    first = ingest.ingest_funnel_events(spark, root).count()
    add(1)
    events = ingest.ingest_funnel_events(spark, root)
    again = ingest.ingest_funnel_events(spark, root)
    con = duckdb.connect()
    distinct = con.execute(f"SELECT count(DISTINCT event_id) FROM '{sf001}/funnel_events.parquet'").fetchall()[0][0]
    assert first < distinct
    assert events.count() == distinct == again.count()
    assert events.select("event_id").distinct().count() == distinct
    assert set(events.columns) >= {"client_ts", "event_date"}


def test_ingest_site_sessions_is_idempotent(spark, odd):
    root, add = split_copy(odd, "site_sessions", 2)
    add(0)
    add(1)
    rows = ingest.ingest_site_sessions(spark, root).count()
    assert ingest.ingest_site_sessions(spark, root).count() == rows
    con = duckdb.connect()
    distinct = con.execute(f"SELECT count(DISTINCT session_id) FROM '{odd}/site_sessions.parquet'").fetchall()[0][0]
    assert rows == distinct


def test_merge_goes_on_after_a_first_write_that_was_stopped(spark, tmp_path):
    (tmp_path / "table" / "_temporary" / "0").mkdir(parents=True)
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, day string")
    for _ in range(2):
        merge_by_key(rows, str(tmp_path / "table"), "id", "day")
        assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "table")).collect()) == [1, 2]


def test_first_merge_stores_no_copy_and_writes_one_file_for_each_day(spark, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr("cohortlift.sources.merge.cut_lineage", lambda df: stored.append(df) or df)
    rows = [(i, f"day {i % 4}") for i in range(200)] * 2 + [(7, "day 0"), (None, "day 1"), (None, "day 2"), (500, None)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # would hide how many tasks write a day
    spark.conf.set(coalesce, "false")
    try:
        merge_by_key(spark.createDataFrame(rows, "id long, day string"), str(tmp_path / "table"), "id", "day")
    finally:
        spark.conf.unset(coalesce)
    assert not stored
    days = list((tmp_path / "table").glob("day=*"))
    assert len(days) == 5 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)
    # One row for each id, also for repeated ids on different days and for rows without an id.
    ids = [r.id for r in spark.read.parquet(str(tmp_path / "table")).collect()]
    assert len(ids) == 202 and set(ids) == {*range(200), 500, None}
