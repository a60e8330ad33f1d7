"""Streaming aggregation of user labels and sessions.

Every column is a count, minimum or maximum, so each micro-batch can be aggregated independently and
merged into the stored rows by key, regardless of arrival order. The stored table is the only state.
No watermark is used because late events must always be counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbline.features.labels import LABEL_AGGREGATES, LABEL_MERGE_AGGREGATES
from ebbline.features.sessions import (
    SESSION_MERGE_AGGREGATES,
    SESSION_KEYS,
    SESSION_AGGREGATES,
)
from ebbline.functions.events import EVENT_SORT_KEY
from ebbline.functions.formulas import Formulas, summarize
from ebbline.runtime import cached
from ebbline.schema import USER_KEY
from ebbline.sources.outputs import JobOutput
from ebbline.sources.versioned import KeyedTable
from ebbline.streaming.live import LiveTable, start_updates


def maintain_labels(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain ``labels``: churn label, first and last activity, and event count per user."""
    agg_exprs = {**LABEL_AGGREGATES, "events": "count(*)"}
    merge_exprs = {**LABEL_MERGE_AGGREGATES, "events": "sum(events)"}
    return _maintain_aggregate(
        events, USER_KEY, agg_exprs, merge_exprs, "labels", output_dir, interval
    )


def maintain_sessions(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain ``sessions``: time range, songs, votes, errors, ads and ``last_position``."""
    agg_exprs = {**SESSION_AGGREGATES, "last_position": f"max({EVENT_SORT_KEY})"}
    return _maintain_aggregate(
        events,
        SESSION_KEYS,
        agg_exprs,
        SESSION_MERGE_AGGREGATES,
        "sessions",
        output_dir,
        interval,
    )


def _maintain_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    agg_exprs: Formulas,
    merge_exprs: Formulas,
    table_name: str,
    output_dir: str,
    interval: str | None,
) -> LiveTable:
    out = JobOutput(events.sparkSession, output_dir)
    table = KeyedTable(out.spark, out.path(table_name), keys)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        with cached(
            summarize(batch_df.dropna(subset=keys), keys, agg_exprs)
        ) as partials:
            if version > 0:
                partials = partials.unionByName(table.read(version - 1, only=partials))
            table.upsert(version, summarize(partials, keys, merge_exprs))

    checkpoint_path = out.path("checkpoints", table_name)
    return LiveTable(
        table, start_updates(events, upsert_batch, checkpoint_path, interval)
    )
