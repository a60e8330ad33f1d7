"""Skew-aware joins between a large table with hot keys and a lookup table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from ebbline.functions.formulas import derive_columns, quote_identifier, summarize
from ebbline.runtime import materialize

BROADCAST_SETTING = "spark.ebbline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_SHARES_PER_PARTITION = 4


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count_col: str | None = None,
) -> DataFrame:
    """Join a DataFrame to a lookup table without sending all rows of a hot key to one task.

    The lookup is broadcast if its estimated size is within ``spark.ebbline.broadcastBytes``;
    otherwise the hot keys are salted. Adaptive query execution is not enough, because it does not
    split a skewed join that precedes or follows an aggregation on the same key. The lookup is read
    more than once, so materialize it if it is expensive to compute. Its columns must be scalars or
    structs of scalars.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        count_col: A lookup column holding each key's row count. If omitted, salting needs an extra
            pass over ``df`` to count the rows per key.
    """
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    counts = (
        lookup if count_col else materialize(summarize(df, keys, {"_rows": "count(*)"}))
    )
    hot_keys = find_hot_keys(counts, keys, count_col or "_rows")
    # Salt by input partition ID, so that even exact duplicate rows are spread across tasks.
    salted, replicated = _salt_join_inputs(df, lookup, hot_keys, "spark_partition_id()")
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def salted_join(
    df: DataFrame, lookup: DataFrame, hot_keys: DataFrame, salt_expr: str
) -> DataFrame:
    """Inner-join to a lookup, salting the keys from ``find_hot_keys`` by an integer expression.

    The result keeps the salt column ``_lane``, which is 0 unless the key is hot. After a shuffle
    join, grouping by the join keys and the salt needs no further shuffle.
    """
    salted, replicated = _salt_join_inputs(df, lookup, hot_keys, salt_expr)
    keys = [*hot_keys.columns[:-1], "_lane"]
    return salted.join(
        broadcast(replicated) if _fits_broadcast(lookup) else replicated, keys
    )


def _fits_broadcast(df: DataFrame) -> bool:
    def build_size_expr(column: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            fields = (
                build_size_expr(
                    f"{column}.{quote_identifier(field.name)}", field.dataType
                )
                for field in data_type
            )
            return " + ".join(["8L", *fields])
        is_variable_length = isinstance(data_type, StringType | BinaryType)
        return (
            f"8L + coalesce(octet_length({column}), 0)" if is_variable_length else "8L"
        )

    total_bytes_expr = f"coalesce(sum({build_size_expr('lookup', df.schema)}), 0)"
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return df.alias("lookup").selectExpr(total_bytes_expr).first()[0] <= int(max_bytes)


def skew_threshold(spark: SparkSession, num_rows: int) -> int:
    """Return the row count above which a key skews a shuffle of ``num_rows`` rows.

    At most a few keys per shuffle partition can exceed it, so those keys are safe to broadcast.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return num_rows // (_SHARES_PER_PARTITION * num_partitions) + 1


def find_hot_keys(
    counts: DataFrame, keys: Sequence[str], count_col: str, min_threshold: int = 0
) -> DataFrame:
    """Return the keys whose row count exceeds both the skew threshold and ``min_threshold``.

    The ``_lanes`` column holds the number of salt buckets for each key.
    """
    total_rows = counts.selectExpr(f"coalesce(sum({count_col}), 0)").first()[0]
    threshold = skew_threshold(counts.sparkSession, total_rows)
    hot_keys = counts.filter(f"{count_col} > {max(threshold, min_threshold)}")
    return materialize(
        summarize(hot_keys, keys, {"_lanes": f"ceil(max({count_col}) / {threshold})"})
    )


def _salt_join_inputs(
    df: DataFrame, lookup: DataFrame, hot_keys: DataFrame, salt_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row one of its key's salt buckets, and replicate lookup rows to all of them."""

    def add_salt(side: DataFrame, bucket_expr: str) -> DataFrame:
        joined = side.join(broadcast(hot_keys), hot_keys.columns[:-1], "left")
        return derive_columns(joined, {"_lane": bucket_expr}).drop("_lanes")

    return (
        add_salt(df, f"coalesce(1 + pmod({salt_expr}, _lanes), 0)"),
        add_salt(lookup, "explode(coalesce(sequence(1L, _lanes), array(0L)))"),
    )


def join_feature_tables(
    keys: Sequence[str], base: DataFrame, *tables: DataFrame
) -> DataFrame:
    """Left-join tables with one row per key, filling nulls in the added numeric columns with 0."""
    joined = reduce(
        lambda left, right: left.join(right, list(keys), "left"), tables, base
    )
    return joined.fillna(
        0, [name for name in joined.columns if name not in base.columns]
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), frames)


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "split") -> DataFrame:
    """Union DataFrames with a leading column naming each row's source. Missing columns are null."""
    tagged = [df.select(lit(name).alias(tag_col), "*") for name, df in frames.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
