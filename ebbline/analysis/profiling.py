"""Data profiling for event logs: row counts, cardinalities, nulls and categorical values.

These functions take the union of the logs, tagged with a ``split`` column (see ``union_tagged``).
All rows are counted, including duplicates and rows without a user.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbline.features.labels import LABEL_AGGREGATES, filter_user_events
from ebbline.features.lifetime import SONG_LENGTH_CAP
from ebbline.features.window import WINDOW_DAYS
from ebbline.functions.clock import DAY, add_micros
from ebbline.functions.events import coalesce_unknown
from ebbline.functions.formulas import (
    Formulas,
    derive_columns,
    quote_identifier,
    summarize,
)
from ebbline.operators.decisions import SKETCH_ACCURACY
from ebbline.operators.joins import join_feature_tables, join_lookup
from ebbline.operators.ordering import QUARTILES, with_rank
from ebbline.runtime import materialize, create_local_dataframe
from ebbline.schema import SONG_PAGE

SPLITS = ("train", "test")
CATEGORY_COLUMNS = ("page", "level", "gender")
IDENTITY_COLUMNS = ("user_id", "session_id", "song", "artist", "location")

_SPLIT_KEYS = ("split",)
_ACCOUNT_KEYS = ("split", "user_id")
_SKETCH_SIZE_BITS = 14
_SKETCH_BUCKETS = 512
_NULL_GROUPINGS = {
    "all": "'all'",
    "page_kind": f"IF(page = {SONG_PAGE!r}, 'song', 'other')",
    "auth": coalesce_unknown("auth"),
}


def summarize_logs(logs: DataFrame, window_days: float = WINDOW_DAYS) -> DataFrame:
    """Return exact counts, time range, churn rate, first-window share and user overlap by split."""
    users = materialize(
        summarize(filter_user_events(logs), _ACCOUNT_KEYS, LABEL_AGGREGATES)
    )
    window_end = add_micros("first_ts", round(window_days * DAY))
    user_windows = users.selectExpr(*_ACCOUNT_KEYS, f"{window_end} AS window_end")
    window_events = join_lookup(
        filter_user_events(logs), user_windows, _ACCOUNT_KEYS
    ).filter("ts <= window_end")
    event_aggs = {"events": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"}
    cardinality_aggs = {
        "sessions": "count(DISTINCT session_id)",
        "songs": "count(DISTINCT song)",
        "artists": "count(DISTINCT artist)",
    }
    overview = join_feature_tables(
        _SPLIT_KEYS,
        count_user_overlap(users),
        summarize(logs, _SPLIT_KEYS, event_aggs),
        summarize(logs, _SPLIT_KEYS, cardinality_aggs),
        summarize(users, _SPLIT_KEYS, {"churners": "sum(churn)"}),
        summarize(window_events, _SPLIT_KEYS, {"window_events": "count(*)"}),
    )
    return overview.selectExpr(
        *("split", "events", "users", *cardinality_aggs, "first_ts", "last_ts"),
        *("churners", "try_divide(churners, users) AS churn_rate"),
        *("window_events", "try_divide(window_events, events) AS window_share"),
        *("shared_users", "shared_share"),
    )


def count_user_overlap(logs: DataFrame) -> DataFrame:
    """Count users per split and in both splits, since overlap would inflate test metrics."""
    membership_aggs = {f"in_{split}": f"bool_or(split = '{split}')" for split in SPLITS}
    count_aggs = {
        **{split: f"count_if(in_{split})" for split in SPLITS},
        "shared_users": f"count_if({' AND '.join(membership_aggs)})",
    }
    totals = summarize(
        summarize(filter_user_events(logs), ["user_id"], membership_aggs),
        (),
        count_aggs,
    )
    return totals.unpivot("shared_users", None, "split", "users").selectExpr(
        "split",
        "users",
        "shared_users",
        "try_divide(shared_users, users) AS shared_share",
    )


def profile_nulls(logs: DataFrame) -> DataFrame:
    """Count nulls per column: overall, by page type and by authentication state.

    The breakdown separates expected nulls, such as no song on a help page, from data errors.
    """
    columns = [name for name in logs.columns if name != "split"]
    groupings = {f"by_{name}": expr for name, expr in _NULL_GROUPINGS.items()}
    count_aggs = {
        "events": "count(*)",
        **{c: f"count_if({quote_identifier(c)} IS NULL)" for c in columns},
    }
    base_counts = summarize(
        derive_columns(logs, groupings), ["split", *groupings], count_aggs
    )

    keys = ["split", "grouped_by", "group_value"]
    map_entries = ", ".join(f"'{name}', by_{name}" for name in _NULL_GROUPINGS)
    exploded = base_counts.selectExpr(
        "*", f"explode(map({map_entries})) AS (grouped_by, group_value)"
    )
    group_counts = summarize(
        exploded, keys, {name: f"sum({quote_identifier(name)})" for name in count_aggs}
    )
    null_counts = group_counts.unpivot([*keys, "events"], None, "column_name", "nulls")
    return null_counts.selectExpr(
        *keys, "column_name", "events", "nulls", "nulls / events AS null_share"
    )


def count_categories(
    logs: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count rows per non-null value in each split, ranked within each column by training count."""
    ranked = with_rank(
        _count_values(logs, columns), ["-train_rows", "value"], ["column_name"]
    )
    return derive_columns(ranked, {"rank": "int(rank)"}).drop("group_size")


def find_unshared_categories(
    logs: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return values that appear in only one split. Features should not depend on them."""
    return _count_values(logs, columns).filter("presence != 'both'")


def _count_values(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    combinations = summarize(logs, ["split", *columns], {"events": "count(*)"})
    long_df = combinations.unpivot(
        ["split", "events"], None, "column_name", "value"
    ).dropna()
    count_aggs = {
        f"{split}_rows": f"sum(IF(split = '{split}', events, 0))" for split in SPLITS
    }
    presence_expr = (
        "IF(test_rows = 0, 'train_only', IF(train_rows = 0, 'test_only', 'both'))"
    )
    return derive_columns(
        summarize(long_df, ["column_name", "value"], count_aggs),
        {"presence": presence_expr},
    )


def approximate_cardinalities(
    logs: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Estimate distinct counts per column (about 0.8% error) in one scan, shuffling only sketches.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the
    estimate. Values are hashed first because the sketch would otherwise skip empty strings.
    Partial sketches are merged in two stages so that no single reducer receives them all.
    """
    sketch_expr = (
        f"theta_sketch_agg(nvl2({{x}}, xxhash64({{x}}), NULL), {_SKETCH_SIZE_BITS})"
    )
    bucketed = derive_columns(
        logs, {"lane": f"spark_partition_id() % {_SKETCH_BUCKETS}"}
    )
    partial_sketches = _aggregate_per_column(
        bucketed, columns, {"filled": "count({x})", "sketch": sketch_expr}, "lane"
    )
    estimate_expr = (
        f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_SIZE_BITS}))"
    )
    keys = {"split": "string", "column_name": "string"}
    counts = summarize(
        partial_sketches, keys, {"filled": "sum(filled)", "estimate": estimate_expr}
    )
    expected_keys = create_local_dataframe(
        logs.sparkSession, itertools.product(SPLITS, columns), keys
    )
    return join_feature_tables(list(keys), expected_keys, counts)


def profile_numeric_columns(logs: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min and max per split and numeric column."""
    columns = [
        name for name, dtype in logs.dtypes if dtype in ("int", "bigint", "double")
    ]
    summary_aggs = {
        name: f"{name}(double({{x}}))"
        for name in ("count", "mean", "std", "min", "max")
    }
    return _aggregate_per_column(logs, columns, summary_aggs)


def _aggregate_per_column(
    logs: DataFrame, columns: Sequence[str], aggregates: Formulas, *extra_keys: str
) -> DataFrame:
    """Aggregate each column by split and ``extra_keys``, returning one row per group and column.

    ``{x}`` in an aggregate expression is a placeholder for the column name.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in aggregates.items())
    struct_aggs = {
        name: f"struct({fields.format(x=quote_identifier(name))})" for name in columns
    }
    keys = [*_SPLIT_KEYS, *extra_keys]
    long_df = summarize(logs, keys, struct_aggs).unpivot(
        keys, None, "column_name", "summary"
    )
    return long_df.select(*keys, "column_name", "summary.*")


def summarize_song_lengths(logs: DataFrame) -> DataFrame:
    """Summarize song lengths per split: moments, approximate quartiles and plays over the cap."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    quantiles_expr = (
        f"percentile_approx(length, array({probabilities}), {SKETCH_ACCURACY})"
    )
    count_aggs = {
        "filled": "count(length)",
        "over_cap": f"count_if(length > {SONG_LENGTH_CAP})",
    }
    distribution_aggs = {
        "mean": "avg(length)",
        "std": "stddev_samp(length)",
        "min_length": "min(length)",
        **{name: f"{quantiles_expr}[{i}]" for i, name in enumerate(QUARTILES)},
        "max_length": "max(length)",
    }
    splits = create_local_dataframe(logs.sparkSession, zip(SPLITS), {"split": "string"})
    summary = summarize(logs, _SPLIT_KEYS, count_aggs | distribution_aggs)
    return splits.join(summary, "split", "left").fillna(0, list(count_aggs))
