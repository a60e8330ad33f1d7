"""Format conversations as training text with a loss mask, and parse them back, in pure Spark SQL.

A turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline.
Roles and texts are escaped by inserting a backslash after any ``<`` followed by a pipe or a
backslash. This keeps content from being read as a control token and is fully reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ebbline.llm.reply_trees import select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BRANCH_KEYS = ["conv_id", "branch"]


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return _replace(text, "<\\", "<")


def format_reply_trees(
    messages: DataFrame,
    per_tree: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Select the best branches of each reply tree and format each as a conversation.

    See ``select_best_branches`` for the input schema and the handling of nulls, ties and
    duplicates. Texts are never truncated. Trees can be any size, but a branch must fit in one row.

    Returns:
        ``conv_id``, ``branch``, ``branch_score``, ``text``, and ``loss_spans``. Each span holds
        the ``start`` and exclusive ``end`` of a message text from one of the ``trained_roles``,
        measured in UTF-8 bytes to match token offsets.
    """
    return format_branches(select_best_branches(messages, per_tree), trained_roles)


def format_branches(
    branches: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format preselected branches as conversations, as in ``format_reply_trees``.

    Ties on ``turn`` are broken by role, then text.
    """
    escaped_role = _replace(escape(col("role")), "\n", "<\\n")
    body = escape(col("text"))
    rendered = concat(lit(TURN_START), escaped_role, lit("\n"), body, lit(TURN_END))
    window = Window.partitionBy(*_BRANCH_KEYS).orderBy("turn", "role", "text")
    offset = F.sum(octet_length(rendered)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = branches.withColumn("end", offset - len(TURN_END))
    start = (col("end") - octet_length(body)).alias("start")
    span = when(col("role").isin(*trained_roles), struct(start, "end"))
    sorted_turns = sort_array(collect_list(struct("end", rendered.alias("text"))))
    return with_offsets.groupBy(*_BRANCH_KEYS).agg(
        F.max("branch_score").alias("branch_score"),
        array_join(sorted_turns["text"], "").alias("text"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        role = unescape(_replace(parts[0], "<\\n", "\n"))
        return struct(role.alias("role"), unescape(parts[1]).alias("text"))

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Extract and unescape the text of each loss span, in order."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substr(
                text_bytes, span["start"] + 1, span["end"] - span["start"]
            )
            return unescape(span_bytes.cast("string"))

        return transform(spans, extract_span)

    # Bind the bytes to a lambda variable so the cast runs once rather than once per span.
    return transform(array(text.cast("binary")), extract_spans)[0]
