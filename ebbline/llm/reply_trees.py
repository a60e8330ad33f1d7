"""Select the best root-to-leaf branches of reply trees by iterative self-joins in pure Spark SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, row_number, struct

from ebbline.llm.texts import text_or_empty
from ebbline.operators.joins import union_all
from ebbline.runtime import stored

_MESSAGE_KEYS = ["conv_id", "message_id"]
_MAX_TURN = (1 << 63) - 1


def build_linear_branches(turns: DataFrame) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows to ``select_best_branches`` output.

    Each turn replies to the previous one, so each tree has a single branch. Null turns sort last.
    Rows with the same turn, including duplicates, are all kept at the same position in the branch.
    """
    messages = _prepare_messages(
        turns, expr(f"coalesce(turn, {_MAX_TURN}) AS message_id")
    )
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    edges = (
        messages.select(*_MESSAGE_KEYS).distinct().withColumn("parent_id", previous_id)
    )
    return _select_best_path_messages(
        messages, edges.withColumn("score", lit(0.0)), per_tree=1
    )


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top-ranked root-to-leaf paths.

    Branches are ranked by mean message score, then by length (both descending), then by leaf id.
    Each self-join doubles the ancestor distance (pointer jumping), so depth ``d`` takes
    ``log2(d)`` joins to rank the leaves and as many to expand the selected paths. These joins
    shuffle only ids and sums, and no step collects a whole tree.

    A message with a null or missing parent is a root. Messages with a null id or a cycle in their
    ancestry are excluded. Rows are deduplicated by id, keeping the highest score. Null scores
    default to 0, null roles and texts default to empty strings, and a null ``conv_id`` is treated
    as a regular tree id. Empty input produces no rows, and extra columns are ignored.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
        per_tree: Number of branches to select per tree. ``None`` selects all, in which case a
            single task ranks all the leaves of a tree.

    Returns:
        ``conv_id``, ``branch`` (1-based), ``branch_score``, ``turn`` (0-based), ``role``, ``text``.
    """
    score = expr("coalesce(nanvl(double(score), 0), 0) AS score")
    prepared = _prepare_messages(
        messages.filter("message_id IS NOT NULL"), "message_id", "parent_id", score
    )

    def deduplicate(*columns: str) -> DataFrame:
        best = F.max(struct("score", "parent_id", *columns)).alias("best")
        return (
            prepared.groupBy(*_MESSAGE_KEYS).agg(best).select(*_MESSAGE_KEYS, "best.*")
        )

    return _select_best_path_messages(
        deduplicate("role", "text"), deduplicate(), per_tree
    )


def _prepare_messages(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Fill null roles and texts, and wrap ``conv_id`` in a struct for null-safe joins."""
    text_columns = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return df.select(struct("conv_id").alias("conv_id"), *columns, *text_columns)


def _select_best_path_messages(
    messages: DataFrame, edges: DataFrame, per_tree: int | None
) -> DataFrame:
    """Select paths using the ids and scores in ``edges``, adding text only in the final join."""
    edges = stored(edges)
    ancestor_tables, rooted = _build_ancestor_tables(edges)

    parents = edges.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves = rooted.join(parents, _MESSAGE_KEYS, "left_anti")
    window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("turn"), "message_id"
    )
    leaf_scores = leaves.selectExpr(
        *_MESSAGE_KEYS, "total / length AS score", "length - 1 AS turn"
    )
    paths = leaf_scores.withColumn("branch", row_number().over(window))
    if per_tree is not None:
        paths = paths.filter(col("branch") <= per_tree)

    # Given the last 2**k messages of a path, their ancestors at distance 2**k extend it upward.
    paths = stored(paths)
    for ancestor_table in ancestor_tables:
        ancestors = paths.join(ancestor_table, _MESSAGE_KEYS).selectExpr(
            "conv_id",
            "ancestor AS message_id",
            "score",
            "turn - length AS turn",
            "branch",
        )
        paths = paths.unionByName(stored(ancestors))
    return paths.join(
        messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS
    ).selectExpr(
        "conv_id.conv_id", "branch", "score AS branch_score", "turn", "role", "text"
    )


def _build_ancestor_tables(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor tables for distances 1, 2, 4, ... and the messages connected to a root.

    Each row covers a path of ``length`` messages, from the message itself up to but excluding
    ``ancestor``, and ``total`` is the sum of their scores. Rows that reach their root are resolved
    and are not extended in later iterations.
    """
    parents = messages.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    joined = messages.join(parents, ["conv_id", "parent_id"], "left")
    paths = stored(
        joined.selectExpr(*_MESSAGE_KEYS, "ancestor", "1L AS length", "score AS total")
    )
    ancestor_tables = []
    resolved = [paths.filter("ancestor IS NULL")]
    # If an iteration resolves no messages, all remaining paths lead into a cycle.
    while all(
        paths.selectExpr("count(ancestor)", "count_if(ancestor IS NULL)").first()
    ):
        unresolved = paths.filter("ancestor IS NOT NULL")
        ancestor_paths = union_all([unresolved, *resolved]).selectExpr(
            "conv_id",
            "struct(ancestor, length, total) AS rest",
            "message_id AS ancestor",
        )
        sum_exprs = [f"{name} + rest.{name} AS {name}" for name in ("length", "total")]
        extended = unresolved.join(ancestor_paths, ["conv_id", "ancestor"])
        paths = stored(extended.selectExpr(*_MESSAGE_KEYS, "rest.ancestor", *sum_exprs))
        ancestor_tables.append(unresolved)
        resolved.append(paths.filter("ancestor IS NULL"))
    return ancestor_tables, union_all(resolved)
