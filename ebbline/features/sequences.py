"""Encode each user's first events as sequences of page tokens and inter-event gaps."""

from pyspark.sql import DataFrame

from ebbline.features.window import WINDOW_DAYS, filter_observation_window
from ebbline.functions.clock import HOUR, whole_elapsed
from ebbline.functions.events import EVENT_SORT_KEY
from ebbline.functions.formulas import (
    derive_columns,
    flag,
    to_aliased_columns,
    summarize,
)
from ebbline.operators.joins import join_lookup
from ebbline.operators.ordering import with_rank
from ebbline.schema import USER_KEY

SEQUENCE_LENGTH = 200
MAX_GAP_HOURS = 168

_EVENT_ORDER_WINDOW = "OVER (PARTITION BY user_id ORDER BY ts, event_id)"


def build_page_vocabulary(events: DataFrame) -> DataFrame:
    """Assign each page a 1-based ``token`` by first appearance; 0 is reserved for padding."""
    first_seen = summarize(
        events, ["page"], {"debut": f"min({EVENT_SORT_KEY})", "first_ts": "min(ts)"}
    )
    return with_rank(first_seen, ["debut", "page"]).selectExpr(
        "page", "int(rank) AS token", "first_ts"
    )


def event_sequences(
    events: DataFrame,
    vocabulary: DataFrame,
    length: int = SEQUENCE_LENGTH,
    days: float | None = WINDOW_DAYS,
) -> DataFrame:
    """Build ``tokens`` and integer ``gap_hours`` arrays of each user's first events in the window.

    ``vocabulary`` should be materialized. Out-of-vocabulary pages map to token 0. Pass
    ``days=None`` to disable the window filter.
    """
    gap_hours = whole_elapsed(f"lag(ts) {_EVENT_ORDER_WINDOW}", "ts", HOUR)
    steps = derive_columns(
        _get_first_events(filter_observation_window(events, days), length),
        {"gap": f"int(least(coalesce({gap_hours}, 0), {MAX_GAP_HOURS}))"},
    )
    tokenized = join_lookup(steps, vocabulary.select("page", "token"), ["page"], "left")
    sorted_steps = (
        "sort_array(collect_list(struct(step, coalesce(token, 0) AS token, gap)))"
    )
    output_exprs = {
        "seq_length": "size(steps)",
        "tokens": "steps.token",
        "gap_hours": "steps.gap",
    }
    return summarize(tokenized, USER_KEY, {"steps": sorted_steps}).select(
        "user_id", *to_aliased_columns(output_exprs)
    )


def pad_sequences(sequences: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Truncate or right-pad both arrays with zeros to ``length``; add a nonzero-token ``mask``."""
    padding_exprs = {
        name: f"slice(concat(coalesce({name}, array()), array_repeat(0, {length})), 1, {length})"
        for name in ("tokens", "gap_hours")
    }
    mask_expr = f"transform(tokens, token -> {flag('token != 0')})"
    return derive_columns(derive_columns(sequences, padding_exprs), {"mask": mask_expr})


def _get_first_events(events: DataFrame, length: int) -> DataFrame:
    """Return each user's first ``length`` events, numbered by ``step``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit within each input partition before
    the shuffle, which avoids skew from large accounts. Above the threshold, the per-partition
    limit is applied explicitly.
    """
    projected = events.select("user_id", "ts", "event_id", "page")
    threshold = events.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if length > int(threshold):
        local_row_number = (
            "row_number() OVER (PARTITION BY user_id, source ORDER BY ts, event_id)"
        )
        with_partition_id = derive_columns(
            projected, {"source": "spark_partition_id()"}
        )
        projected = derive_columns(
            with_partition_id, {"step": local_row_number}
        ).filter(f"step <= {length}")
    return derive_columns(
        projected, {"step": f"row_number() {_EVENT_ORDER_WINDOW}"}
    ).filter(f"step <= {length}")
