"""Nearest-neighbour matching of churners to retained users for like-for-like comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from ebbline.functions.events import coalesce_unknown
from ebbline.functions.formulas import (
    derive_columns,
    flag,
    to_aliased_columns,
    summarize,
)
from ebbline.operators.joins import join_lookup
from ebbline.runtime import materialize

BEHAVIOUR_FEATURES = ("thumbs_down_ratio", "ad_ratio", "error_rate", "events_per_day")

_PROFILE_COLUMNS = ("age", "is_paid", "gender")
_DISTANCE_EXPR = (
    "(age - match.age) * (age - match.age)"
    " + (is_paid - match.is_paid) * (is_paid - match.is_paid)"
    f" + {flag('gender != match.gender')}"
)


def match_churners(users: DataFrame) -> DataFrame:
    """Match each churner to the exact nearest retained user and compute feature differences.

    Distance is the sum of squared differences in account age (days) and ``is_paid``, plus 1 for a
    gender mismatch. Ties go to the smallest id. Users with a null age or plan are excluded.
    """
    eligible = users.selectExpr(
        "user_id",
        "churn",
        "bigint(days_since_registration) AS age",
        "bigint(is_paid) AS is_paid",
        f"{coalesce_unknown('gender')} AS gender",
        *BEHAVIOUR_FEATURES,
    ).dropna(subset=_PROFILE_COLUMNS)
    churners = eligible.filter("churn = 1")
    retained_users = eligible.filter("churn = 0")

    matches = materialize(_find_nearest_by_profile(churners, retained_users))
    diff_exprs = {
        f"{name}_diff": f"{name} - match_{name}" for name in BEHAVIOUR_FEATURES
    }
    matched = join_lookup(churners, matches, _PROFILE_COLUMNS, "left")
    return matched.select(
        "user_id", "match_id", "distance", *to_aliased_columns(diff_exprs)
    )


def _find_nearest_by_profile(
    churners: DataFrame, retained_users: DataFrame
) -> DataFrame:
    """Find the nearest retained user for each distinct churner profile without a cross join.

    Retained users are sorted by age within window partitions: one per plan and gender, and one per
    plan across all genders. The nearest match is always the preceding or following retained user
    in one of these partitions, so each is searched in both directions. A partition holds at most
    one retained user per day of account age, regardless of the number of users.
    """
    user_struct = (
        f"struct(user_id, {', '.join((*_PROFILE_COLUMNS, *BEHAVIOUR_FEATURES))})"
    )
    retained_profiles = materialize(
        summarize(retained_users, _PROFILE_COLUMNS, {"stayer": f"min({user_struct})"})
    )

    partition_exprs = {"line_gender": "explode(array(gender, NULL))"}
    retained_by_partition = summarize(
        derive_columns(
            retained_profiles.withColumnRenamed("is_paid", "line_plan"), partition_exprs
        ),
        ["line_plan", "line_gender", "age"],
        {"stayer": "min(stayer)"},
    )
    distinct_plans = retained_profiles.agg(collect_set("is_paid")).scalar()
    churner_profiles = (
        churners.select(*_PROFILE_COLUMNS)
        .distinct()
        .withColumn("line_plan", explode(distinct_plans))
    )
    all_profiles = derive_columns(churner_profiles, partition_exprs).unionByName(
        retained_by_partition, allowMissingColumns=True
    )

    def build_neighbour_expr(direction: str) -> str:
        window_spec = f"PARTITION BY line_plan, line_gender ORDER BY age {direction}"
        return f"last(stayer) IGNORE NULLS OVER ({window_spec})"

    with_neighbours = derive_columns(
        all_profiles,
        {"younger": build_neighbour_expr("ASC"), "older": build_neighbour_expr("DESC")},
    )
    candidates = derive_columns(
        with_neighbours.filter("stayer IS NULL"),
        {"match": "explode(array_compact(array(younger, older)))"},
    )
    nearest_agg = {"best": f"min(struct({_DISTANCE_EXPR} AS distance, match))"}
    result_exprs = {
        "match_id": "best.match.user_id",
        "distance": "best.distance",
        **{f"match_{name}": f"best.match.{name}" for name in BEHAVIOUR_FEATURES},
    }
    return summarize(candidates, _PROFILE_COLUMNS, nearest_agg).select(
        *_PROFILE_COLUMNS, *to_aliased_columns(result_exprs)
    )
