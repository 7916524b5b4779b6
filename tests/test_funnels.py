"""Funnel steps, revenue around the click and daily revenue summaries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cohortlift.plans import funnels
from cohortlift.sources import tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (funnels.funnel_dropoff, funnels.FUNNEL_DROPOFF_SQL),
    (funnels.revenue_around_click, funnels.REVENUE_AROUND_CLICK_SQL),
])
def test_queries_equal_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


SESSIONS_SQL = """
WITH s AS (
  SELECT DISTINCT session_id, account_id, CAST(timezone('America/Chicago', timezone('UTC', session_ts)) AS DATE) AS day,
         coalesce(revenue1, 0) + coalesce(revenue2, 0) + coalesce(revenue3, 0) + coalesce(revenue4, 0) + coalesce(revenue5, 0) AS revenue
  FROM site_sessions
  WHERE is_site_user AND coalesce(revenue1, revenue2, revenue3, revenue4, revenue5) IS NOT NULL
    AND session_ts >= TIMESTAMP '2020-09-01 05:00:00' AND session_ts < TIMESTAMP '2020-12-01 06:00:00'
), p AS (
  SELECT 'week' AS period, CAST(date_trunc('week', day) AS DATE) AS start, * FROM s
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM s
  UNION ALL SELECT 'window', DATE '2020-09-01', * FROM s
)
SELECT period, start, list(revenue::DOUBLE) AS revenues, count(DISTINCT account_id) AS accounts FROM p GROUP BY period, start
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_percentiles_from_summaries_are_close_in_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {(r.period, r.start.date()): (sorted(r.revenues), r.accounts) for r in duck(data_dir, SESSIONS_SQL).itertuples()}
    got = {(r.period, r.period_start): r for r in funnels.revenue_percentiles_by_period(spark, data_dir).collect()}
    assert set(got) == set(want)
    for period, (revenues, accounts) in want.items():
        row, n = got[period], len(revenues)
        assert row.sessions == n and abs(row.accounts - accounts) <= max(1, 0.05 * accounts)
        for share, value in ((0.5, row["median"]), (0.9, row.p90), (0.95, row.p95)):
            ranks = [i for i, x in enumerate(revenues, 1) if abs(x - float(value)) < 1e-6]
            assert ranks and ranks[0] <= share * n + 1 + 0.01 * n and ranks[-1] >= share * n - 1 - 0.01 * n


def test_one_day_is_summarised_again_alone(spark, tmp_path):
    def deliver(rows):
        empty = {f.name: None for f in tables.SITE_SESSIONS_SCHEMA}
        full = [tuple((empty | {"session_id": i, "account_id": i, "is_site_user": True, "session_ts": ts, "revenue2": Decimal(x)}).values()) for i, ts, x in rows]
        spark.createDataFrame(full, tables.SITE_SESSIONS_SCHEMA).write.mode("overwrite").parquet(tables.table_path(str(tmp_path), "site_sessions"))

    noon = lambda day: datetime(2020, 10, day, 17)
    days = lambda: {r.day: r.sessions for r in spark.table(funnels.summary_table(str(tmp_path))).select("day", "sessions").collect()}
    deliver([(1, noon(5), 3), (2, noon(6), 4)])
    funnels.summarise_days(spark, str(tmp_path))
    deliver([(1, noon(5), 3), (2, noon(6), 4), (3, noon(5), 9), (4, noon(6), 9), (5, datetime(2020, 10, 7, 4, 59), 1)])
    funnels.summarise_day(spark, str(tmp_path), date(2020, 10, 6))
    assert days() == {date(2020, 10, 5): 1, date(2020, 10, 6): 3}
    deliver([(1, noon(5), 3)])
    funnels.summarise_day(spark, str(tmp_path), date(2020, 10, 6))
    assert days() == {date(2020, 10, 5): 1}
