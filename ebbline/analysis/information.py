"""Mutual information with churn, which also captures non-monotonic relationships."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbline.analysis.statistics import unpivot_features
from ebbline.functions.formulas import derive_columns, flag, summarize
from ebbline.operators.decisions import SKETCH_ACCURACY
from ebbline.operators.joins import join_lookup
from ebbline.runtime import materialize


def compute_mutual_information(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Estimate each feature's mutual information with churn in nats, omitting all-null features.

    Uses the plug-in estimator over equal-frequency bins, with tied values in the same bin. One
    scan approximates the bin edges and a second counts users per bin and class.
    """
    long_df = unpivot_features(df, columns, ["churn"]).filter("value IS NOT NULL")
    probabilities = ", ".join(f"{i} / {bins}" for i in range(1, bins))
    quantiles_expr = (
        f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY})"
    )
    edge_aggs = {f"edge_{i}": f"{quantiles_expr}[{i}]" for i in range(bins - 1)}
    with_edges = join_lookup(
        long_df, materialize(summarize(long_df, ["feature"], edge_aggs)), ["feature"]
    )
    binned = derive_columns(
        with_edges, {"bin": " + ".join(flag(f"value > {edge}") for edge in edge_aggs)}
    )

    joint_counts = summarize(
        binned, ["feature", "bin", "churn"], {"users": "double(count(*))"}
    )
    marginal_exprs = {
        "in_bin": "sum(users) OVER (PARTITION BY feature, bin)",
        "in_class": "sum(users) OVER (PARTITION BY feature, churn)",
        "in_all": "sum(users) OVER (PARTITION BY feature)",
    }
    mutual_info_expr = (
        "greatest(sum(users / in_all * ln(users * in_all / (in_bin * in_class))), 0)"
    )
    with_marginals = derive_columns(joint_counts.repartition("feature"), marginal_exprs)
    return summarize(with_marginals, ["feature"], {"information": mutual_info_expr})
