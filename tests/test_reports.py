import numpy as np
import pytest

from cohortlift.config import job_dir
from cohortlift.plans import reports, studies
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (reports.weekly_test_report, reports.WEEKLY_TEST_REPORT_SQL),
    (reports.missing_outcome_means, reports.MISSING_OUTCOME_MEANS_SQL),
])
def test_reports_match_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir, sql)
    if "week_start" in expected:
        expected["week_start"] = expected["week_start"].dt.date
    assert_same(job(spark, data_dir), expected, ordered=False, rel=1e-6)


def test_caliper_leaves_far_units_unmatched(spark, sf001):
    scored = studies.propensity_score_l2(spark, sf001).collect()
    scores = {r.unit_id: r.propensity_score for r in scored}
    controls = np.array([r.propensity_score for r in scored if not r.treated])
    caliper = 0.2 * np.std(list(scores.values()), ddof=1)
    got = studies.caliper_matching(spark, sf001).collect()
    assert sorted(r.treated_id for r in got) == sorted(r.unit_id for r in scored if r.treated)
    for r in got:
        nearest = abs(controls - scores[r.treated_id]).min()
        if r.control_id is None:
            assert r.control_score is None and nearest > caliper - 1e-6
        else:
            assert abs(scores[r.control_id] - scores[r.treated_id]) <= min(nearest, caliper) + 1e-6
    report = spark.read.parquet(f"{job_dir(spark, 'caliper_matching', sf001)}/report").first()
    assert report.caliper == pytest.approx(caliper, rel=1e-4)
    assert (report.matched, report.dropped) == (sum(r.control_id is not None for r in got), sum(r.control_id is None for r in got))
