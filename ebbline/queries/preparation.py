"""Preprocessing queries that enrich, transform, scale and encode the stored feature tables."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from ebbline.analysis import statistics
from ebbline.functions.events import coalesce_unknown
from ebbline.functions.formulas import Formulas, to_aliased_columns, number
from ebbline.operators.joins import union_tagged
from ebbline.plans import feature_store
from ebbline.plans.steps import Cohorts
from ebbline.queries.folder import BOTH_COHORTS_SQL, Tables
from ebbline.queries.statistics import SKEWED_FEATURES_SQL, SKEWNESS_TEMPLATE
from ebbline.schema import NUMERIC_FEATURES
from ebbline.transforms import enrichment, scaling
from ebbline.transforms.categories import CategoryCodes


def _apply_to_cohorts(cohorts: Cohorts, formulas: Formulas) -> DataFrame:
    return union_tagged(cohorts._asdict()).select(
        "split", "user_id", *to_aliased_columns(formulas)
    )


def _each_feature_sql(expression: str) -> str:
    """Build SQL that applies ``expression`` to each numeric feature (``{x}``) in both cohorts."""
    columns = ", ".join(
        f"{expression.format(x=name)} AS {name}" for name in NUMERIC_FEATURES
    )
    return f"SELECT split, user_id, {columns} FROM ({BOTH_COHORTS_SQL})"


def _train_aggregate_sql(aggregate: str) -> str:
    return f"{aggregate} FILTER (split = 'train') OVER ()"


def engagement_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten engagement and sentiment interaction features for each training user."""
    users = Tables(spark, data_dir).cohort()
    return users.select(
        "user_id", *to_aliased_columns(enrichment.ENGAGEMENT_INTERACTIONS)
    )


ENGAGEMENT_INTERACTIONS_SQL = """
SELECT user_id,
       has_downgrade * abs(activity_trend) * (activity_trend < 0)::INT AS downgrade_declining,
       thumbs_down_ratio * (1 + error_rate) AS dissatisfaction_combo,
       is_paid * ad_ratio AS paid_ads_issue,
       level_changes / if(days_active < 1, 1, days_active) AS subscription_volatility,
       events_per_day * ln(1 + days_active) AS engagement_consistency,
       (thumbs_up_ratio - thumbs_down_ratio) / (thumbs_up_ratio + thumbs_down_ratio + 0.001)
           AS sentiment_balance,
       (cancel_page_visits * has_downgrade)::DOUBLE AS cancel_downgrade_combo,
       avg_session_length * thumbs_up_ratio AS session_quality,
       total_songs / if(page_roll_advert < 1, 1, page_roll_advert) AS songs_per_ad,
       unique_songs / if(total_songs < 1, 1, total_songs) AS exploration_ratio
FROM train_cohort
"""


def risk_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten churn risk interaction features for each training and test user."""
    cohorts = Tables(spark, data_dir).cohorts()
    train, test = (
        users.select(
            "user_id", *to_aliased_columns(enrichment.risk_interactions(users))
        )
        for users in cohorts
    )
    return union_tagged({"train": train, "test": test})


RISK_INTERACTIONS_SQL = f"""
SELECT split, user_id, page_downgrade * declining AS downgrade_declining,
       thumbs_down_ratio * (1 - thumbs_up_ratio) AS dissatisfaction_combo,
       is_paid * ad_ratio AS paid_ads_issue,
       cancel_page_visits * thumbs_down_ratio AS cancel_dissatisfied,
       is_paid * quiet AS low_engage_paid, error_rate * total_sessions AS error_sessions,
       days_active * declining * abs(activity_trend) AS longterm_decline,
       songs_per_day * thumbs_down_ratio AS listening_dissatisfaction,
       (level_changes * has_downgrade)::DOUBLE AS subscription_instability,
       ad_ratio * declining AS ads_declining
FROM (
    SELECT *, if(activity_trend < 0, 1e0, 0) AS declining,
           if(events_per_day < median(events_per_day) OVER (PARTITION BY split), 1e0, 0) AS quiet
    FROM ({BOTH_COHORTS_SQL})
)
"""


def enriched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build polynomial terms of the core features and log-transform the five most skewed features.

    The log columns are numbered to keep the schema fixed; ``logged`` lists their source features.
    """
    cohorts = Tables(spark, data_dir).cohorts()
    log_formulas = enrichment.skew_logarithms(cohorts.train)
    source_features = ",".join(name.removesuffix("_log") for name in log_formulas)
    log_columns = (f"log_{rank}" for rank in range(1, 6))
    numbered_formulas = dict(
        itertools.zip_longest(
            log_columns, log_formulas.values(), fillvalue=number(None)
        )
    )
    return _apply_to_cohorts(
        cohorts,
        {
            **enrichment.polynomial(),
            "logged": repr(source_features),
            **numbered_formulas,
        },
    )


_CORE = (
    "days_active",
    "events_per_day",
    "songs_per_day",
    "ad_ratio",
    "thumbs_down_ratio",
)
ENRICHED_FEATURES_SQL = f"""
SELECT split, user_id, {", ".join(f"{a}::DOUBLE AS poly_{a}" for a in _CORE)},
       {", ".join(f"{a} * {b} AS poly_{a}_{b}" for a, b in itertools.combinations(_CORE, 2))},
       {", ".join(f"{a}::DOUBLE * {a} AS {a}_squared" for a in _CORE)},
       coalesce(array_to_string(chosen, ','), '') AS logged,
       {", ".join(f"logs[list_position(names, chosen[{n}])] AS log_{n}" for n in range(1, 6))}
FROM (
    SELECT *, {list(NUMERIC_FEATURES)} AS names,
           [{", ".join(f"ln(1 + if({x} < 0, 0, {x}))" for x in NUMERIC_FEATURES)}] AS logs,
           (SELECT list(feature ORDER BY skewness DESC, feature) FROM ({SKEWED_FEATURES_SQL}))
               AS chosen
    FROM ({BOTH_COHORTS_SQL})
)
"""


def select_products_by_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 45 candidate products by mutual information with churn and select the top 15."""
    return enrichment.rank_products(Tables(spark, data_dir).cohort())


def gaussianize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls and transform both cohorts' numeric features towards a normal distribution."""
    train, test = map(scaling.gaussianize, Tables(spark, data_dir).cohorts())
    return union_tagged({"train": train, "test": test}).drop("churn")


_CLIPPED_SQL = "least(greatest(coalesce({x}, 0.5), 0.000001e0), 0.999999e0)"
_RESHAPED_SQL = {
    "long_tailed": "ln(1 + greatest(coalesce({x}, 0), 0))",
    "proportion": f"ln({_CLIPPED_SQL} / (1 - {_CLIPPED_SQL}))",
    "trend": "ln(least(greatest(coalesce({x}, 0), -10), 10) + 12)",
    "even": "coalesce({x}, median({x}) OVER (PARTITION BY split), 0)",
    "flag": "coalesce({x}, 0)::DOUBLE",
}
_SHAPE_OF = {
    name: shape
    for shape, names in scaling.FEATURES_BY_DISTRIBUTION.items()
    for name in names
}
GAUSSIANIZE_FEATURES_SQL = f"""
SELECT split, user_id,
       {", ".join(f"{_RESHAPED_SQL[_SHAPE_OF[x]].format(x=x)} AS {x}" for x in NUMERIC_FEATURES)}
FROM ({BOTH_COHORTS_SQL})
"""


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of each training feature before and after Gaussianization."""
    users = Tables(spark, data_dir).cohort()
    return statistics.compare_skewness(
        users, scaling.gaussianize(users), NUMERIC_FEATURES
    )


SKEW_REPORT_SQL = f"""
WITH reshaped AS (SELECT * FROM ({GAUSSIANIZE_FEATURES_SQL}) WHERE split = 'train')
SELECT *, (row_number() OVER (ORDER BY reduction DESC NULLS LAST, feature))::INT AS rank,
       avg(abs(skew_before)) FILTER (reduction IS NOT NULL) OVER () AS mean_abs_before,
       avg(abs(skew_after)) FILTER (reduction IS NOT NULL) OVER () AS mean_abs_after
FROM (
    SELECT feature, raw.skewness AS skew_before, shaped.skewness AS skew_after,
           round(abs(skew_before) - abs(skew_after), 9) AS reduction
    FROM ({SKEWNESS_TEMPLATE.format(users="train_cohort")}) raw
    JOIN ({SKEWNESS_TEMPLATE.format(users="reshaped")}) shaped USING (feature)
)
"""


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in both cohorts' numeric features with the training medians."""
    cohorts = Tables(spark, data_dir).cohorts()
    return _apply_to_cohorts(
        cohorts, scaling.median_imputation(cohorts.train, NUMERIC_FEATURES)
    )


_MEDIAN_SQL = _train_aggregate_sql("median({x})")
IMPUTE_FEATURES_SQL = _each_feature_sql(f"coalesce({{x}}, {_MEDIAN_SQL}, 0)")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale both cohorts' numeric features using the training mean and standard deviation."""
    cohorts = Tables(spark, data_dir).cohorts()
    return _apply_to_cohorts(
        cohorts, scaling.standard_scaling(cohorts.train, NUMERIC_FEATURES)
    )


STANDARD_SCALE_SQL = _each_feature_sql(
    f"({{x}} - {_train_aggregate_sql('avg({x})')})"
    f" / coalesce(nullif({_train_aggregate_sql('stddev_pop({x})')}, 0), 1)"
)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale both cohorts' numeric features using the training median and interquartile range."""
    cohorts = Tables(spark, data_dir).cohorts()
    return _apply_to_cohorts(
        cohorts, scaling.robust_scaling(cohorts.train, NUMERIC_FEATURES)
    )


ROBUST_SCALE_SQL = _each_feature_sql(
    f"({{x}} - {_MEDIAN_SQL}) / coalesce(nullif({_train_aggregate_sql('quantile_cont({x}, 0.75)')}"
    f" - {_train_aggregate_sql('quantile_cont({x}, 0.25)')}, 0), 1)"
)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap test users' event, session and song counts at thresholds fitted on training users."""
    train, test = Tables(spark, data_dir).cohorts()
    return test.select("user_id", *to_aliased_columns(scaling.outlier_capping(train)))


CAP_OUTLIERS_SQL = """
SELECT user_id, if(events > event_cap, event_cap, events) AS total_events,
       if(sessions > session_cap, session_cap, sessions) AS total_sessions,
       if(songs > song_cap, song_cap, songs) AS total_songs,
       coalesce(events > event_cap OR sessions > session_cap OR songs > song_cap, false) AS capped
FROM (
    SELECT user_id, total_events AS events, total_sessions AS sessions, total_songs AS songs,
           (SELECT 1.5 * quantile_cont(total_events, 0.98e0) FROM train_cohort) AS event_cap,
           (SELECT 1.5 * quantile_cont(total_sessions, 0.98e0) FROM train_cohort) AS session_cap,
           (SELECT 1.5 * quantile_cont(total_songs, 0.98e0) FROM train_cohort) AS song_cap
    FROM test_cohort
)
"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode gender and state, fitting once on both cohorts and once on training users."""
    cohorts = Tables(spark, data_dir).cohorts()
    columns = ("gender", "state")
    users = _apply_to_cohorts(
        cohorts, {column: coalesce_unknown(column) for column in columns}
    )
    for suffix, fit_cohorts in (("code", cohorts), ("train_code", [cohorts.train])):
        for column in columns:
            users = CategoryCodes.fit(column, *fit_cohorts).apply(
                users, into=f"{column}_{suffix}"
            )
    return users


ENCODE_CATEGORIES_SQL = f"""
WITH users AS (
    SELECT split, user_id, coalesce(gender, 'Unknown') AS gender,
           coalesce(state, 'Unknown') AS state
    FROM ({BOTH_COHORTS_SQL})
)
SELECT split, user_id, gender, state,
       (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender_code,
       (dense_rank() OVER (ORDER BY state) - 1)::INT AS state_code,
       coalesce(list_position(genders, gender) - 1, list_position(genders, 'Unknown') - 1,
                len(genders), 0)::INT AS gender_train_code,
       coalesce(list_position(states, state) - 1, list_position(states, 'Unknown') - 1,
                len(states), 0)::INT AS state_train_code
FROM (
    SELECT *, (SELECT list_sort(list(DISTINCT gender)) FROM users WHERE split = 'train') AS genders,
           (SELECT list_sort(list(DISTINCT state)) FROM users WHERE split = 'train') AS states
    FROM users
)
"""


def one_hot_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix for both cohorts: numeric features, then one-hot categories."""
    tables = Tables(spark, data_dir)
    return tables.run(feature_store.design_matrix_job, "train_cohort", "test_cohort")


ONE_HOT_DESIGN_MATRIX_SQL = f"""
SELECT split, user_id,
       list_concat([{", ".join(f"coalesce({x}, 0)::DOUBLE" for x in NUMERIC_FEATURES)}],
                   [(known = coalesce(gender, 'Unknown'))::DOUBLE FOR known IN genders[2:]],
                   [(known = coalesce(state, 'Unknown'))::DOUBLE FOR known IN states[2:]])
           AS features,
       churn
FROM (
    SELECT *,
        (SELECT list_sort(list(DISTINCT coalesce(gender, 'Unknown'))) FROM train_cohort) AS genders,
        (SELECT list_sort(list(DISTINCT coalesce(state, 'Unknown'))) FROM train_cohort) AS states
    FROM ({BOTH_COHORTS_SQL})
)
"""
