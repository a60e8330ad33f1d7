"""Statistical queries over the stored feature files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.analysis import correlation, statistics
from ebbline.plans import reporting
from ebbline.queries.folder import BOTH_COHORTS_SQL, Tables
from ebbline.schema import LIFETIME_FEATURES, NUMERIC_FEATURES
from ebbline.transforms.categories import fit_and_encode_categories

_FEATURES = list(LIFETIME_FEATURES)


def _unpivoted_sql(columns: Sequence[str]) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""
    SELECT *, unnest({list(columns)}) AS feature, unnest([{values}]) AS x
    FROM (SELECT * FROM {{users}} UNION ALL BY NAME SELECT NULL AS user_id)
    """


_VALUES_SQL = _unpivoted_sql(NUMERIC_FEATURES)
_CODED_SQL = """(
SELECT * REPLACE (dense_rank() OVER (ORDER BY coalesce(gender, 'Unknown')) - 1 AS gender,
                  dense_rank() OVER (ORDER BY coalesce(state, 'Unknown')) - 1 AS state)
FROM train_cohort
)"""


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, moments and exact quartiles for each numeric training feature."""
    return statistics.describe_features(
        Tables(spark, data_dir).cohort(), NUMERIC_FEATURES
    )


DESCRIBE_FEATURES_SQL = f"""
SELECT feature, count(x) AS filled, count(user_id) - count(x) AS nulls, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
       median(x) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
       count(DISTINCT x) < 2 AS is_constant
FROM ({_VALUES_SQL.format(users="train_cohort")}) GROUP BY feature
"""


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-variance training features, which have no predictive value."""
    return statistics.find_constant_features(
        Tables(spark, data_dir).cohort(), NUMERIC_FEATURES
    )


CONSTANT_FEATURES_SQL = f"""
SELECT feature, min_value AS value FROM ({DESCRIBE_FEATURES_SQL}) WHERE is_constant
"""


def skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most right-skewed training features."""
    return statistics.find_most_skewed_features(
        Tables(spark, data_dir).cohort(), NUMERIC_FEATURES
    )


# The population skewness of every numeric feature in `{users}`.
SKEWNESS_TEMPLATE = f"""
SELECT feature, if(min(x) < max(x), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skewness
FROM (SELECT feature, x, x - favg(x) OVER (PARTITION BY feature) AS d FROM ({_VALUES_SQL}))
GROUP BY feature
"""
SKEWED_FEATURES_SQL = f"""
SELECT * FROM (SELECT feature, round(skewness, 9) AS skewness
               FROM ({SKEWNESS_TEMPLATE.format(users="train_cohort")}))
WHERE skewness > 1 ORDER BY skewness DESC, feature LIMIT 5
"""


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means between the training and test cohorts to detect distribution shift."""
    return statistics.compute_distribution_shift(
        *Tables(spark, data_dir).cohorts(), NUMERIC_FEATURES
    )


DISTRIBUTION_SHIFT_SQL = f"""
SELECT feature, count(x) FILTER (split = 'train') AS train_filled,
       count(x) FILTER (split = 'test') AS test_filled,
       avg(x) FILTER (split = 'train') AS train_mean, avg(x) FILTER (split = 'test') AS test_mean,
       test_mean / nullif(train_mean, 0) AS ratio
FROM ({_VALUES_SQL.format(users=f"({BOTH_COHORTS_SQL})")}) GROUP BY feature
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn class counts and balanced class weights for the training cohort."""
    return statistics.compute_class_balance(Tables(spark, data_dir).cohort())


CLASS_BALANCE_SQL = """
SELECT churn, count(*) AS users, count(*) / (SELECT count(*) FROM train_cohort) AS share,
       (SELECT count(*) FROM train_cohort) / (2 * count(*)) AS balanced_weight,
       (SELECT count(*) FROM train_cohort WHERE churn = 0) / count(*) AS relative_weight
FROM train_cohort GROUP BY churn
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the 43 training features and the churn label."""
    users = fit_and_encode_categories(Tables(spark, data_dir).cohort())
    return correlation.compute_correlation_matrix(users, [*_FEATURES, "churn"])


CORRELATION_MATRIX_SQL = f"""
WITH cells AS ({_unpivoted_sql([*_FEATURES, "churn"]).format(users=_CODED_SQL)})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS users,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b ON a.user_id IS NOT DISTINCT FROM b.user_id GROUP BY a.feature, b.feature
"""


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training features by correlation with churn and test for significance."""
    return correlation.label_correlation(
        fit_and_encode_categories(Tables(spark, data_dir).cohort()), _FEATURES
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each training feature."""
    return correlation.variance_inflation(
        fit_and_encode_categories(Tables(spark, data_dir).cohort()), _FEATURES
    )


def feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster highly correlated training features."""
    return correlation.feature_clusters(
        fit_and_encode_categories(Tables(spark, data_dir).cohort()), _FEATURES
    )


def report_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the report data and return the histogram of days active per class."""
    return Tables(spark, data_dir).run(reporting.report_data_job, "train_cohort")


REPORT_DATA_JOB_SQL = """
WITH bins AS (
    SELECT churn, count(*) AS class_users, avg(days_active) AS class_mean,
           if(min(days_active) = max(days_active), 0.5e0, 0) AS margin,
           min(days_active) - margin AS lo, max(days_active) + margin AS hi,
           unnest(range(30))::INT AS bin
    FROM train_cohort WHERE days_active IS NOT NULL GROUP BY churn
)
SELECT churn, bin, lo + bin * (hi - lo) / 30 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
       count(days_active) FILTER (bin = least(floor(30 * (days_active - lo) / (hi - lo)), 29))
           AS users,
       class_users, class_mean
FROM bins JOIN train_cohort USING (churn) GROUP BY churn, bin, lo, hi, class_users, class_mean
"""
