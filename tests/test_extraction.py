import pytest

from cohortlift.plans import extraction as X
from tests.compare import assert_same, duck

CASES = [
    (X.qualifying_clicks, X.QUALIFYING_CLICKS_SQL, False),
    (X.site_facts_in_window, X.SITE_FACTS_IN_WINDOW_SQL, False),
    (X.user_rollup, X.USER_ROLLUP_SQL, False),
    (X.cohorts, X.COHORTS_SQL, False),
    (X.exposed_cohort, X.EXPOSED_COHORT_SQL, False),
    (X.unexposed_cohort, X.UNEXPOSED_COHORT_SQL, False),
    (X.cohort_measure_means, X.COHORT_MEASURE_MEANS_SQL, False),
    (X.exposure_share, X.EXPOSURE_SHARE_SQL, False),
    (X.rollup_by_residence_desc, X.ROLLUP_BY_RESIDENCE_DESC_SQL, True),
    (X.account_revenue_totals, X.ACCOUNT_REVENUE_TOTALS_SQL, False),
    (X.applicant_counts_by_residence, X.APPLICANT_COUNTS_BY_RESIDENCE_SQL, False),
    (X.ratio_metrics_by_device, X.RATIO_METRICS_BY_DEVICE_SQL, False),
    (X.distinct_events, X.DISTINCT_EVENTS_SQL, False),
    (X.normalized_event_labels, X.NORMALIZED_EVENT_LABELS_SQL, False),
    (X.account_funnel_profile, X.ACCOUNT_FUNNEL_PROFILE_SQL, False),
    (X.event_time_utc, X.EVENT_TIME_UTC_SQL, False),
    (X.bool_to_yes_no, X.BOOL_TO_YES_NO_SQL, False),
    (X.parse_client_timestamps, X.PARSE_CLIENT_TIMESTAMPS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql), ordered=ordered)
