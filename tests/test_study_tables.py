import pytest

from cohortlift.plans import studies as SS
from cohortlift.plans import study_tables as ST
from tests.compare import assert_same, duck

CASES = [
    (ST.preview_rows, ST.PREVIEW_ROWS_SQL, True),
    (ST.value_counts, ST.VALUE_COUNTS_SQL, True),
    (ST.group_means, ST.GROUP_MEANS_SQL, False),
    (ST.success_counts, ST.SUCCESS_COUNTS_SQL, False),
    (ST.treatment_flag, ST.TREATMENT_FLAG_SQL, False),
    (ST.yes_no_to_flag, ST.YES_NO_TO_FLAG_SQL, False),
    (ST.threshold_recode, ST.THRESHOLD_RECODE_SQL, False),
    (ST.indicator_columns, ST.INDICATOR_COLUMNS_SQL, False),
    (ST.fill_missing_by_type, ST.FILL_MISSING_BY_TYPE_SQL, False),
    (ST.clip_values, ST.CLIP_VALUES_SQL, False),
    (ST.standardize, ST.STANDARDIZE_SQL, False),
    (ST.linear_logit_score, ST.LINEAR_LOGIT_SCORE_SQL, False),
    (ST.skewness_population, ST.SKEWNESS_POPULATION_SQL, True),
    (ST.skewness_adjusted, ST.SKEWNESS_ADJUSTED_SQL, True),
    (ST.box_stats, ST.BOX_STATS_SQL, False),
    (ST.histogram_per_group, ST.HISTOGRAM_PER_GROUP_SQL, True),
    (ST.histogram_shared_bins, ST.HISTOGRAM_SHARED_BINS_SQL, True),
    (ST.midranks, ST.MIDRANKS_SQL, False),
    (ST.impute_mode, ST.IMPUTE_MODE_SQL, False),
    (ST.impute_median, ST.IMPUTE_MEDIAN_SQL, False),
    (ST.one_hot_encode, ST.ONE_HOT_ENCODE_SQL, False),
    (ST.describe_table, ST.DESCRIBE_TABLE_SQL, True),
    (ST.mann_whitney_u, ST.MANN_WHITNEY_U_SQL, True),
    (ST.wilcoxon_rank_sum, ST.WILCOXON_RANK_SUM_SQL, True),
    (ST.naive_comparison, ST.NAIVE_COMPARISON_SQL, True),
    (ST.two_proportion_z, ST.TWO_PROPORTION_Z_SQL, True),
    (ST.two_proportion_chisq, ST.TWO_PROPORTION_CHISQ_SQL, True),
    (SS.match_nearest, SS.MATCH_NEAREST_SQL, False),
    (SS.matched_table, SS.MATCHED_TABLE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql), ordered=ordered, rel=1e-6)
