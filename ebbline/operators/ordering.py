"""Exact ranks, running totals and quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.formulas import (
    Formulas,
    derive_columns,
    to_aliased_columns,
    number,
    summarize,
)
from ebbline.runtime import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def assign_range_buckets(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition the rows and store each row's bucket ID in ``output_col``.

    Buckets are similar in size regardless of the value distribution. Their boundaries are sampled,
    so materialize the result if more than one branch of a query plan reads it.
    """
    return derive_columns(
        df.repartitionByRange(*map(F.expr, order_by)),
        {output_col: "spark_partition_id()"},
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Formulas,
    group_cols: Sequence[str] = (),
    block: str | None = None,
) -> DataFrame:
    """Add each measure's inclusive cumulative sum, and its group total as ``<name>_total``.

    Rows are split into ordered buckets. Each bucket is summed independently and offset by the total
    of the preceding buckets, so the only window over a whole group has one row per bucket.

    Args:
        order_by: Ascending sort expressions with no ties in a group; negate one to sort descending.
        group_cols: Non-null grouping columns. Supports one huge group or billions of small ones.
        block: A bucket expression that is non-decreasing in sort order and distributes rows evenly.
            If omitted, buckets come from ``assign_range_buckets``, which costs an extra shuffle.
    """
    if block is None:
        bucketed = materialize(
            assign_range_buckets(df, [*group_cols, *order_by], "_block")
        )
    else:
        bucketed = derive_columns(df, {"_block": block})

    keys = [*group_cols, "_block"]
    group_window = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    preceding_window = f"{group_window} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"

    bucket_sums = summarize(
        bucketed, keys, {name: f"sum({expr})" for name, expr in measures.items()}
    )
    offset_exprs = {
        f"_{name}_start": f"coalesce(sum({name}) OVER ({preceding_window}), 0)"
        for name in measures
    }
    total_exprs = {
        f"{name}_total": f"sum({name}) OVER ({group_window})" for name in measures
    }
    running_exprs = {
        name: f"_{name}_start + sum({expr}) OVER ({running_window})"
        for name, expr in measures.items()
    }
    offsets = bucket_sums.select(*keys, *to_aliased_columns(offset_exprs | total_exprs))
    return derive_columns(bucketed.join(offsets, keys), running_exprs).select(
        *df.columns, *running_exprs, *total_exprs
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    group_cols: Sequence[str] = (),
    block: str | None = None,
) -> DataFrame:
    """Add a consecutive 1-based ``rank`` and ``group_size``. See ``running_totals``."""
    ranked = running_totals(df, order_by, {"rank": "1"}, group_cols, block)
    return ranked.withColumnRenamed("rank_total", "group_size")


def exact_quantiles(
    df: DataFrame,
    value_expr: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one column per quantile of the non-null values, interpolated at ``p * (n - 1)``.

    Matches Spark's ``percentile`` without holding a group's distinct values in a single buffer.
    """
    values = df.selectExpr(*group_cols, f"double({value_expr}) AS value").filter(
        "value IS NOT NULL"
    )
    value_counts = summarize(values, [*group_cols, "value"], {"copies": "count(*)"})
    cumulative = running_totals(value_counts, ["value"], {"seen": "copies"}, group_cols)
    return summarize(
        cumulative, group_cols, {name: _interpolate(p) for name, p in quantiles.items()}
    )


def _interpolate(probability: float) -> str:
    position = f"{number(probability)} * (seen_total - 1)"
    lower = f"min(IF(seen > floor({position}), value, NULL))"
    upper = f"min(IF(seen > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
