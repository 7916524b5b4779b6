"""Jobs over the study population (one row per unit, both arms stacked):
recodes, fills, scores, summaries, rank tests and proportion tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.functions.stats import clip, linear_score, sigmoid
from cohortlift.functions.text import threshold_code, yes_no_flag
from cohortlift.operators import cleaning as K
from cohortlift.operators import proportions as P
from cohortlift.operators import ranks as R
from cohortlift.operators import summaries as S
from cohortlift.operators.ordering import exact_quantiles
from cohortlift.sources import tables

RANK_OUTCOMES = ["total_rpa", "total_rpu", "total_revenue", "unique_purchase_clicks", "unique_bridge_clicks"]
SKEW_OUTCOMES = ["total_rpa", "total_rpu", "total_revenue", "unique_bridge_clicks"]
NUMERIC_COVARIATES = ["year_built", "q2b_density", "replacement_amount_number", "square_footage"]
CATEGORICAL_COVARIATES = [
    "home_purchase_status",
    "device_type",
    "user_visit_type",
    "residence_type",
    "construction_type",
]

# Fixed exposure model used to plant and check confounding: weight of each
# indicator (column, level) and of each z-scored covariate, plus intercept.
EXPOSURE_INTERCEPT = -0.25
EXPOSURE_INDICATORS = [
    ("user_visit_type", "Returning", 0.70),
    ("device_type", "Desktop", 0.40),
    ("home_purchase_status", "Own", 0.55),
    ("residence_type", "Single Family", 0.20),
    ("construction_type", "Brick", 0.12),
]
EXPOSURE_ZTERMS = [
    ("replacement_amount_number", 0.52),
    ("square_footage", 0.40),
    ("q2b_density", -0.10),
    ("year_built", 0.05),
]

# Plausible ranges used to bound unit attributes.
SQUARE_FOOTAGE_RANGE = (500.0, 6000.0)
REPLACEMENT_RANGE = (80000.0, 1200000.0)


def units(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct study units, projected to ``columns`` (plus the key)."""
    return tables.distinct_units(spark, data_dir, columns)


def _arms(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Units with one of the two exact arm labels (filtered before the
    DISTINCT, so the filter reaches the scan) and a ``treated`` flag."""
    rows = tables.study_units(spark, data_dir).where(F.col("cohort_type").isin(K.TREATED_LABEL, K.CONTROL_LABEL))
    rows = rows.select("unit_id", "cohort_type", *[c for c in columns if c not in ("unit_id", "cohort_type")])
    return K.two_arms(tables.copies_once(rows, "unit_id"))


# ---------------------------------------------------------------- reference SQL
_U = "(SELECT DISTINCT * FROM study_units)"
_ARMS = f"(SELECT *, cohort_type = 'link click' AS treated FROM {_U} WHERE cohort_type IN ('link click', 'Not link click'))"
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def _yes_sql(col: str) -> str:
    return f"(coalesce(lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')) = 'yes', false))"


PREVIEW_ROWS_SQL = f"SELECT unit_id, cohort_type, total_rpa FROM {_U} ORDER BY unit_id LIMIT 5"

VALUE_COUNTS_SQL = f"""
SELECT cohort_type, count(*) AS units FROM {_U} GROUP BY cohort_type ORDER BY units DESC, cohort_type
"""

GROUP_MEANS_SQL = f"""
SELECT cohort_type, count(*) AS n, avg(total_rpa) AS mean_total_rpa, avg(total_rpu) AS mean_total_rpu,
       avg(total_revenue) AS mean_total_revenue, avg(replacement_amount_number) AS mean_replacement_amount_number,
       avg(CASE WHEN {_yes_sql('is_site_applicant')} THEN 1.0 ELSE 0.0 END) AS applicant_rate
FROM {_U} GROUP BY cohort_type
"""

SUCCESS_COUNTS_SQL = f"""
SELECT 'treated' AS arm, count(*) FILTER (WHERE treated AND {_yes_sql('is_site_applicant')}) AS successes,
       count(*) FILTER (WHERE treated) AS trials FROM {_ARMS}
UNION ALL
SELECT 'control', count(*) FILTER (WHERE NOT treated AND {_yes_sql('is_site_applicant')}),
       count(*) FILTER (WHERE NOT treated) FROM {_ARMS}
"""

TREATMENT_FLAG_SQL = f"SELECT unit_id, cohort_type, cohort_type = 'link click' AS treated FROM {_U}"

YES_NO_TO_FLAG_SQL = f"""
SELECT unit_id, CAST({_yes_sql('is_site_applicant')} AS INTEGER) AS site_applicant_num,
       CAST({_yes_sql('is_site_customer')} AS INTEGER) AS site_customer_num FROM {_U}
"""

THRESHOLD_RECODE_SQL = f"""
SELECT unit_id,
       CASE WHEN is_site_applicant <= 'No' THEN 0 WHEN is_site_applicant <= 'Yes' THEN 1 END AS applicant_code,
       CASE WHEN is_site_customer <= 'No' THEN 0 WHEN is_site_customer <= 'Yes' THEN 1 END AS customer_code
FROM {_U}
"""

INDICATOR_COLUMNS_SQL = f"""
SELECT unit_id,
       CAST(coalesce(user_visit_type = 'Returning', false) AS INTEGER) AS is_returning,
       CAST(coalesce(device_type = 'Desktop', false) AS INTEGER) AS is_desktop,
       CAST(coalesce(home_purchase_status = 'Own', false) AS INTEGER) AS is_owner,
       CAST(coalesce(residence_type = 'Single Family', false) AS INTEGER) AS is_single_family,
       CAST(coalesce(construction_type = 'Brick', false) AS INTEGER) AS is_brick
FROM {_U}
"""


def _fill_sql(col: str, kind: str) -> str:
    if kind == "text":
        return f"coalesce({col}, '0') AS {col}"
    if kind == "double":
        return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END AS {col}"
    return f"coalesce({col}, 0) AS {col}"


_KINDS = {
    "unit_id": "int",
    "cohort_type": "text",
    "year_built": "int",
    "unique_purchase_clicks": "int",
    "unique_bridge_clicks": "int",
}
for _c in ["q2b_density", "replacement_amount_number", "square_footage", "total_rpa", "total_rpu", "total_revenue"]:
    _KINDS[_c] = "double"

FILL_MISSING_BY_TYPE_SQL = (
    "SELECT "
    + ", ".join(_fill_sql(f.name, _KINDS.get(f.name, "text")) for f in tables.STUDY_UNITS_SCHEMA.fields)
    + f" FROM {_U}"
)

CLIP_VALUES_SQL = f"""
SELECT unit_id,
       CASE WHEN square_footage < 500 THEN 500.0 WHEN square_footage > 6000 THEN 6000.0 ELSE square_footage END
         AS square_footage_clipped,
       CASE WHEN replacement_amount_number < 80000 THEN 80000.0
            WHEN replacement_amount_number > 1200000 THEN 1200000.0 ELSE replacement_amount_number END
         AS replacement_clipped
FROM {_U}
"""

STANDARDIZE_SQL = f"""
WITH u AS {_U}, s AS (SELECT avg(replacement_amount_number) AS m, stddev_samp(replacement_amount_number) AS sd FROM u)
SELECT unit_id, (replacement_amount_number - m) / nullif(sd, 0) AS z FROM u, s
"""

LINEAR_LOGIT_SCORE_SQL = f"""
WITH u AS {_U},
s AS (
  SELECT avg(replacement_amount_number) AS m_r, stddev_samp(replacement_amount_number) AS s_r,
         avg(square_footage) AS m_s, stddev_samp(square_footage) AS s_s,
         avg(q2b_density) AS m_q, stddev_samp(q2b_density) AS s_q,
         avg(year_built) AS m_y, stddev_samp(year_built) AS s_y FROM u
),
l AS (
  SELECT unit_id,
         -0.25 + 0.70 * CAST(coalesce(user_visit_type = 'Returning', false) AS INTEGER)
               + 0.40 * CAST(coalesce(device_type = 'Desktop', false) AS INTEGER)
               + 0.55 * CAST(coalesce(home_purchase_status = 'Own', false) AS INTEGER)
               + 0.20 * CAST(coalesce(residence_type = 'Single Family', false) AS INTEGER)
               + 0.12 * CAST(coalesce(construction_type = 'Brick', false) AS INTEGER)
               + 0.52 * (replacement_amount_number - m_r) / nullif(s_r, 0)
               + 0.40 * (square_footage - m_s) / nullif(s_s, 0)
               - 0.10 * (q2b_density - m_q) / nullif(s_q, 0)
               + 0.05 * (year_built - m_y) / nullif(s_y, 0) AS logit
  FROM u, s
)
SELECT unit_id, logit, 1 / (1 + exp(-logit)) AS probability FROM l
"""


def _skew_sql(adjusted: bool) -> str:
    parts = []
    for i, o in enumerate(SKEW_OUTCOMES):
        parts.append(
            f"SELECT '{o}' AS outcome, {i} AS pos, count({o}) AS n, "
            f"avg(power({o} - m, 2)) AS m2, avg(power({o} - m, 3)) AS m3 "
            f"FROM u, (SELECT avg({o}) AS m FROM u) mm"
        )
    stat = (
        "CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS g1_adjusted"
        if adjusted
        else "CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1"
    )
    return f"WITH u AS {_U}, mo AS ({' UNION ALL '.join(parts)}) SELECT outcome, n, {stat} FROM mo ORDER BY pos"


SKEWNESS_POPULATION_SQL = _skew_sql(False)
SKEWNESS_ADJUSTED_SQL = _skew_sql(True)

BOX_STATS_SQL = f"""
WITH v AS (SELECT cohort_type, total_rpa AS x FROM {_ARMS} WHERE total_rpa IS NOT NULL),
q AS (
  SELECT cohort_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM v GROUP BY cohort_type
)
SELECT q.cohort_type, n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (cohort_type) GROUP BY q.cohort_type, n, q1, median, q3
"""

HISTOGRAM_PER_GROUP_SQL = f"""
WITH v AS (SELECT cohort_type, CAST(unique_bridge_clicks AS DOUBLE) AS x FROM {_ARMS} WHERE unique_bridge_clicks IS NOT NULL),
r AS (SELECT cohort_type, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v GROUP BY cohort_type),
b AS (SELECT r.cohort_type, k AS bin, lo, hi, w FROM r, range(1, 31) t(k) WHERE lo < hi OR k = 1),
c AS (
  SELECT v.cohort_type, CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor(30 * (x - lo) / (hi - lo)) AS BIGINT) + 1, 30) END AS bin,
         count(*) AS n
  FROM v JOIN r USING (cohort_type) GROUP BY ALL
)
SELECT b.cohort_type, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (b.bin - 1) * w END AS bin_lo,
       CASE WHEN lo = hi THEN hi ELSE lo + b.bin * w END AS bin_hi,
       coalesce(c.n, 0) AS count
FROM b LEFT JOIN c ON b.cohort_type = c.cohort_type AND b.bin = c.bin
ORDER BY b.cohort_type, b.bin
"""

HISTOGRAM_SHARED_BINS_SQL = f"""
WITH v AS (SELECT cohort_type, CAST(unique_bridge_clicks AS DOUBLE) AS x FROM {_ARMS} WHERE unique_bridge_clicks IS NOT NULL),
g AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM v),
a AS (SELECT DISTINCT cohort_type FROM v),
b AS (SELECT cohort_type, k AS bin, lo, hi, w, lo - w / 2 AS o FROM a, g, range(1, 31) t(k) WHERE lo < hi OR k = 1),
c AS (
  SELECT cohort_type, CASE WHEN lo = hi THEN 1
                           ELSE least(greatest(CAST(ceil((58 * (x - lo) + hi - lo) / (2 * (hi - lo))) AS BIGINT), 1), 30) END AS bin,
         count(*) AS n
  FROM v, g GROUP BY ALL
)
SELECT b.cohort_type, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN lo = hi THEN lo ELSE o + (b.bin - 1) * w END AS bin_lo,
       CASE WHEN lo = hi THEN hi ELSE o + b.bin * w END AS bin_hi,
       coalesce(c.n, 0) AS count
FROM b LEFT JOIN c ON b.cohort_type = c.cohort_type AND b.bin = c.bin
ORDER BY b.cohort_type, b.bin
"""

MIDRANKS_SQL = f"""
SELECT unit_id,
       rank() OVER (ORDER BY total_revenue) + (count(*) OVER (PARTITION BY total_revenue) - 1) / 2.0 AS rank
FROM {_ARMS} WHERE total_revenue IS NOT NULL
"""

IMPUTE_MODE_SQL = (
    f"WITH u AS {_U}, "
    + ", ".join(
        f"m_{c} AS (SELECT {c} AS v FROM u WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
        for c in CATEGORICAL_COVARIATES
    )
    + " SELECT unit_id, "
    + ", ".join(f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}" for c in CATEGORICAL_COVARIATES)
    + " FROM u"
)

IMPUTE_MEDIAN_SQL = (
    f"WITH u AS {_U}, "
    + ", ".join(
        f"m_{c} AS (SELECT median(CAST({c} AS DOUBLE)) AS v FROM u WHERE {c} IS NOT NULL AND NOT isnan({c}))"
        for c in NUMERIC_COVARIATES
    )
    + " SELECT unit_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN (SELECT v FROM m_{c}) ELSE CAST({c} AS DOUBLE) END AS {c}"
        for c in NUMERIC_COVARIATES
    )
    + " FROM u"
)

ONE_HOT_ENCODE_SQL = f"""
WITH u AS {_U},
lv AS (SELECT list(residence_type ORDER BY residence_type) AS levels
       FROM (SELECT DISTINCT residence_type FROM u WHERE residence_type IS NOT NULL))
SELECT unit_id, list_transform(levels, lambda l: CAST(coalesce(l = residence_type, false) AS INTEGER)) AS encoded, levels
FROM u, lv
"""

_DESCRIBE_TYPES = {"bigint": "bigint", "string": "string", "int": "int", "double": "double"}
DESCRIBE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS spark_type, "
    f"count(*) AS row_count, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM study_units"
    for i, f in enumerate(tables.STUDY_UNITS_SCHEMA.fields)
)


def _erfc_sql(x: str) -> str:
    """DuckDB text of erfc(x) for x >= 0, by the same series and continued
    fraction as the Spark expression."""
    return (
        f"(CASE WHEN ({x}) < 2.0 THEN 1 - 2 / sqrt(pi()) * exp(-({x}) * ({x})) * list_reduce(range(1, 80), "
        f"lambda acc, k: {{'t': acc.t * 2 * ({x}) * ({x}) / (2 * k + 1), 's': acc.s + acc.t * 2 * ({x}) * ({x}) / (2 * k + 1)}}, "
        f"{{'t': CAST({x} AS DOUBLE), 's': CAST({x} AS DOUBLE)}}).s "
        f"ELSE exp(-({x}) * ({x})) / (sqrt(pi()) * list_reduce(range(120, 0, -1), lambda acc, k: ({x}) + (k / 2) / acc, CAST({x} AS DOUBLE))) END)"
    )


def _rank_test_sql(outcomes: list[str], arms: str, select: str, fill_rpa: bool = False) -> str:
    longs = " UNION ALL ".join(
        f"SELECT treated, '{o}' AS outcome, {i} AS pos, CAST({'coalesce(' + o + ', 0)' if fill_rpa else o} AS DOUBLE) AS v FROM {arms}"
        for i, o in enumerate(outcomes)
    )
    names = ", ".join(f"('{o}', {i})" for i, o in enumerate(outcomes))
    return f"""
WITH l AS (SELECT * FROM ({longs}) WHERE v IS NOT NULL AND NOT isnan(v)),
c AS (SELECT outcome, v, count(*) FILTER (WHERE treated) AS a, count(*) FILTER (WHERE NOT treated) AS b,
             sum(v) FILTER (WHERE treated) AS st, sum(v) FILTER (WHERE NOT treated) AS sc FROM l GROUP BY outcome, v),
r AS (SELECT *, coalesce(sum(b) OVER (PARTITION BY outcome ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
g AS (SELECT outcome, CAST(sum(a) AS DOUBLE) AS n1, CAST(sum(b) AS DOUBLE) AS n0, sum(st) AS st, sum(sc) AS sc,
             sum(a * (below + b / 2.0)) AS u, sum(power(CAST(a + b AS DOUBLE), 3) - (a + b)) AS ties FROM r GROUP BY outcome),
n AS (SELECT * FROM (VALUES {names}) t(outcome, pos)),
s AS (SELECT n.outcome, n.pos, coalesce(n1, 0) AS n1, coalesce(n0, 0) AS n0, st, sc, coalesce(u, 0) AS u, coalesce(ties, 0) AS ties
      FROM n LEFT JOIN g USING (outcome)),
z AS (SELECT *, sqrt(n1 * n0 / 12.0 * (n1 + n0 + 1 - ties / ((n1 + n0) * (n1 + n0 - 1)))) AS sigma, u - n1 * n0 / 2.0 AS d FROM s),
t AS (SELECT *, CASE WHEN n1 > 0 AND n0 > 0 AND sigma > 0 THEN (d - 0.5 * sign(d)) / sigma END AS z FROM z)
SELECT {select} FROM (SELECT *, {_erfc_sql('abs(z) / sqrt(2)')} AS p_value FROM t) ORDER BY pos
"""


MANN_WHITNEY_U_SQL = _rank_test_sql(
    RANK_OUTCOMES, _ARMS, "outcome, CAST(n1 AS BIGINT) AS n_treated, CAST(n0 AS BIGINT) AS n_control, u, z, p_value"
)
WILCOXON_RANK_SUM_SQL = _rank_test_sql(
    RANK_OUTCOMES, _ARMS,
    "outcome, CAST(n1 AS BIGINT) AS n_treated, CAST(n0 AS BIGINT) AS n_control, n1 * n0 - u AS w, -z AS z, p_value",
)
NAIVE_COMPARISON_SQL = _rank_test_sql(
    ["total_rpa"], _ARMS,
    "CAST(n1 AS BIGINT) AS n_treated, CAST(n0 AS BIGINT) AS n_control, st / nullif(n1, 0) AS mean_treated, "
    "sc / nullif(n0, 0) AS mean_control, st / nullif(n1, 0) - sc / nullif(n0, 0) AS gap, u, z, p_value",
    fill_rpa=True,
)

_PROPORTION_COUNTS = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE treated AND {_yes_sql('is_site_applicant')}) AS x1, count(*) FILTER (WHERE treated) AS n1,
         count(*) FILTER (WHERE NOT treated AND {_yes_sql('is_site_applicant')}) AS x0, count(*) FILTER (WHERE NOT treated) AS n0
  FROM {_ARMS}
),
r AS (
  SELECT *, CAST(x1 AS DOUBLE) / nullif(n1, 0) AS p1, CAST(x0 AS DOUBLE) / nullif(n0, 0) AS p0,
         CAST(x1 + x0 AS DOUBLE) / nullif(n1 + n0, 0) AS q,
         CASE WHEN n1 > 0 AND n0 > 0 THEN 1.0 / n1 + 1.0 / n0 END AS h
  FROM c
)"""

TWO_PROPORTION_Z_SQL = (
    _PROPORTION_COUNTS
    + f""",
z AS (SELECT *, CASE WHEN h IS NOT NULL AND q > 0 AND q < 1 THEN (p1 - p0) / sqrt(q * (1 - q) * h) END AS z FROM r)
SELECT x1, n1, x0, n0, p1, p0, z, {_erfc_sql('abs(z) / sqrt(2)')} AS p_value FROM z
"""
)

TWO_PROPORTION_CHISQ_SQL = (
    _PROPORTION_COUNTS
    + f""",
y AS (SELECT *, p1 - p0 AS d, least(h / 2, abs(p1 - p0)) AS c FROM r),
k AS (SELECT *, CASE WHEN h IS NOT NULL AND q > 0 AND q < 1 THEN power(abs(d) - c, 2) / (q * (1 - q) * h) END AS chi2,
             1.959964 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) + c AS half FROM y)
SELECT x1, n1, x0, n0, p1, p0, chi2, {_erfc_sql('sqrt(chi2 / 2)')} AS p_value,
       CASE WHEN h IS NOT NULL THEN greatest(-1.0, d - half) END AS ci_low,
       CASE WHEN h IS NOT NULL THEN least(1.0, d + half) END AS ci_high
FROM k
"""
)


# ---------------------------------------------------------------------- jobs
def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type, row count and NULL count of every column of the
    study table (all rows, repeats included)."""
    return S.describe_table(tables.study_units(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five units by unit id (a distributed top-k, not a sort)."""
    return units(spark, data_dir, ["cohort_type", "total_rpa"]).select("unit_id", "cohort_type", "total_rpa").orderBy("unit_id").limit(5)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per arm label, largest first."""
    return S.value_counts(units(spark, data_dir, ["cohort_type"]), "cohort_type", "units")


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcomes and applicant rate per arm label, NULLs skipped."""
    cols = ["cohort_type", "total_rpa", "total_rpu", "total_revenue", "replacement_amount_number", "is_site_applicant"]
    return S.group_means(
        units(spark, data_dir, cols),
        "cohort_type",
        {
            "mean_total_rpa": F.col("total_rpa"),
            "mean_total_rpu": F.col("total_rpu"),
            "mean_total_revenue": F.col("total_revenue"),
            "mean_replacement_amount_number": F.col("replacement_amount_number"),
            "applicant_rate": yes_no_flag(F.col("is_site_applicant")).cast("double"),
        },
    )


def success_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants (successes) and units (trials) per arm; both arms always."""
    c = P.success_counts(_arms(spark, data_dir, ["is_site_applicant"]).withColumn("_s", yes_no_flag(F.col("is_site_applicant"))), "treated", "_s")
    return c.select(F.expr("stack(2, 'treated', x1, n1, 'control', x0, n0) AS (arm, successes, trials)"))


def treatment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean treatment from the exact arm label."""
    return units(spark, data_dir, ["cohort_type"]).select("unit_id", "cohort_type", K.is_treated(F.col("cohort_type")).alias("treated"))


def yes_no_to_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/No outcomes as 0/1, tolerant of case and surrounding white space."""
    return units(spark, data_dir, ["is_site_applicant", "is_site_customer"]).select(
        "unit_id",
        yes_no_flag(F.col("is_site_applicant")).alias("site_applicant_num"),
        yes_no_flag(F.col("is_site_customer")).alias("site_customer_num"),
    )


def threshold_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/No outcomes recoded by string thresholds in binary order."""
    return units(spark, data_dir, ["is_site_applicant", "is_site_customer"]).select(
        "unit_id",
        threshold_code(F.col("is_site_applicant")).alias("applicant_code"),
        threshold_code(F.col("is_site_customer")).alias("customer_code"),
    )


def indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the category levels the exposure model uses."""
    names = {
        "user_visit_type": "is_returning",
        "device_type": "is_desktop",
        "home_purchase_status": "is_owner",
        "residence_type": "is_single_family",
        "construction_type": "is_brick",
    }
    return units(spark, data_dir, CATEGORICAL_COVARIATES).select(
        "unit_id", *[K.indicator(F.col(c), lvl).alias(names[c]) for c, lvl, _ in EXPOSURE_INDICATORS]
    )


def fill_missing_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing value filled by column type (numbers 0, text '0')."""
    return K.fill_missing_by_type(units(spark, data_dir))


def clip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square footage and replacement amount bounded to plausible ranges."""
    return units(spark, data_dir, ["square_footage", "replacement_amount_number"]).select(
        "unit_id",
        clip(F.col("square_footage"), *SQUARE_FOOTAGE_RANGE).alias("square_footage_clipped"),
        clip(F.col("replacement_amount_number"), *REPLACEMENT_RANGE).alias("replacement_clipped"),
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacement amount as a z-score (population mean, sample sd)."""
    u = units(spark, data_dir, ["replacement_amount_number"])
    m, s = K.mean_and_sd(u, ["replacement_amount_number"])["replacement_amount_number"]
    return u.select("unit_id", K.zscore(F.col("replacement_amount_number"), m, s).alias("z"))


def linear_logit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed linear exposure score and its logistic probability."""
    u = units(spark, data_dir, CATEGORICAL_COVARIATES + NUMERIC_COVARIATES)
    stats = K.mean_and_sd(u, [c for c, _ in EXPOSURE_ZTERMS])
    terms = [(w, K.indicator(F.col(c), lvl)) for c, lvl, w in EXPOSURE_INDICATORS]
    terms += [(w, K.zscore(F.col(c), *stats[c])) for c, w in EXPOSURE_ZTERMS]
    logit = linear_score(EXPOSURE_INTERCEPT, terms)
    return u.select("unit_id", logit.alias("logit")).withColumn("probability", sigmoid(F.col("logit")))


def skewness_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness g1 of the outcomes, all units pooled."""
    return S.skewness(units(spark, data_dir, SKEW_OUTCOMES), SKEW_OUTCOMES, adjusted=False)


def skewness_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-adjusted skewness G1 of the outcomes, all units pooled."""
    return S.skewness(units(spark, data_dir, SKEW_OUTCOMES), SKEW_OUTCOMES, adjusted=True)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of total_rpa per arm."""
    return S.box_stats(_arms(spark, data_dir, ["total_rpa"]), "cohort_type", "total_rpa")


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles and exact whiskers of total_revenue per arm."""
    return S.approx_box_stats(_arms(spark, data_dir, ["total_revenue"]), "cohort_type", "total_revenue")


def histogram_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty bins of unique_bridge_clicks over each arm's own range."""
    return S.histogram(_arms(spark, data_dir, ["unique_bridge_clicks"]), "cohort_type", "unique_bridge_clicks", 30, shared=False)


def histogram_shared_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty right-closed bins of unique_bridge_clicks shared by both arms."""
    return S.histogram(_arms(spark, data_dir, ["unique_bridge_clicks"]), "cohort_type", "unique_bridge_clicks", 30, shared=True)


def midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled midrank of each unit's total revenue."""
    return R.midranks(_arms(spark, data_dir, ["total_revenue"]), "unit_id", "total_revenue")


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test per outcome reporting the exposed arm's U."""
    t = R.rank_test(_arms(spark, data_dir, RANK_OUTCOMES), "treated", RANK_OUTCOMES)
    return t.select("outcome", "n_treated", "n_control", "u", "z", "p_value")


def wilcoxon_rank_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test per outcome reporting the unexposed arm's W."""
    t = R.rank_test(_arms(spark, data_dir, RANK_OUTCOMES), "treated", RANK_OUTCOMES)
    return t.select("outcome", "n_treated", "n_control", "w", (-F.col("z")).alias("z"), "p_value")


def naive_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total_rpa per arm before matching (missing counts as 0), with a
    two-sided rank test: the comparison that ignores who chose to click."""
    arms = _arms(spark, data_dir, ["total_rpa"]).withColumn("total_rpa", F.coalesce(F.col("total_rpa"), F.lit(0.0)))
    t = R.rank_test(arms, "treated", ["total_rpa"])
    return t.select(
        "n_treated",
        "n_control",
        "mean_treated",
        "mean_control",
        (F.col("mean_treated") - F.col("mean_control")).alias("gap"),
        "u",
        "z",
        "p_value",
    )


def _applicant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    arms = _arms(spark, data_dir, ["is_site_applicant"]).withColumn("_s", yes_no_flag(F.col("is_site_applicant")))
    return P.success_counts(arms, "treated", "_s")


def two_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant rate of the arms, pooled z-test without correction."""
    return P.two_proportion_z(_applicant_counts(spark, data_dir))


def two_proportion_chisq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant rate of the arms, Yates-corrected chi-square and interval."""
    return P.two_proportion_chisq(_applicant_counts(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric covariates with NULL/NaN replaced by the column's exact median."""
    u = units(spark, data_dir, NUMERIC_COVARIATES)
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_COVARIATES]
    long = u.select(*cols).unpivot([], NUMERIC_COVARIATES, "column", "value").where(~F.isnan("value"))
    _, med = exact_quantiles(long, ["column"], "value", [0.5])
    out = []
    for c in NUMERIC_COVARIATES:
        v = F.col(c).cast("double")
        m = med.get((c,))
        fill = F.lit(m[0] if m else None).cast("double")
        out.append(F.when(v.isNull() | F.isnan(v), fill).otherwise(v).alias(c))
    return u.select("unit_id", *out)


def category_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column, smallest in binary order on
    ties (two-level count, so a hot value pre-aggregates)."""
    long = df.select(*columns).unpivot([], columns, "column", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("b"))
    found = {r["column"]: r["b"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical covariates with NULL replaced by the column's mode."""
    u = units(spark, data_dir, CATEGORICAL_COVARIATES)
    modes = category_modes(u, CATEGORICAL_COVARIATES)
    return u.select(
        "unit_id", *[F.coalesce(F.col(c), F.lit(modes[c]).cast("string")).alias(c) for c in CATEGORICAL_COVARIATES]
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence type one-hot encoded against the levels seen in the data."""
    from cohortlift.operators.propensity import category_levels

    u = units(spark, data_dir, ["residence_type"])
    levels = category_levels(u, ["residence_type"])["residence_type"]
    encoded = F.array(*[K.indicator(F.col("residence_type"), lv) for lv in levels]) if levels else F.array().cast("array<int>")
    return u.select(
        "unit_id",
        encoded.cast("array<int>").alias("encoded"),
        F.array(*[F.lit(lv) for lv in levels]).cast("array<string>").alias("levels"),
    )
