"""Schema-agnostic helpers for applying keep/drop decisions to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from ebbline.operators.joins import join_lookup
from ebbline.runtime import stored


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents kept by ``decisions`` (``doc_id``, ``kept``), preserving all columns.

    Rows with the same ``doc_id``, including null, are retained if any of them is kept, and are
    deduplicated by text. Only dropped or duplicate ids are joined, which avoids shuffling text as
    long as those ids can be broadcast.
    """
    key = struct("doc_id").alias("key")
    per_id = decisions.groupBy(key).agg(
        expr("any(kept) AS kept"), expr("count(*) AS rows")
    )
    dropped_or_duplicate = stored(per_id.filter("NOT kept OR rows > 1"))
    keyed = documents.select(key, pack_row())
    result = join_lookup(
        keyed, dropped_or_duplicate.select("key"), ["key"], "left_anti"
    ).select("row")
    duplicate_keys = dropped_or_duplicate.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        duplicates = join_lookup(keyed, duplicate_keys, ["key"], "left_semi")
        deduped = duplicates.groupBy("key", "row.text").agg(
            expr("min_by(row, to_json(row)) AS row")
        )
        result = result.union(deduped.select("row"))
    return result.select("row.*")
