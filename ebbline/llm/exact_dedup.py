"""Exact deduplication in pure Spark SQL, using a 128-bit hash and byte-for-byte verification."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, sha2, unhex

from ebbline.llm.texts import lowercase_ascii, text_or_empty
from ebbline.operators.joins import join_lookup
from ebbline.runtime import stored

_KEEP_STRATEGIES = {"smallest": F.min, "largest": F.max}


def _md5(content: Column) -> Column:
    return unhex(md5(content))


def exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
    content_hash: Callable[[Column], Column] = _md5,
) -> DataFrame:
    """Map each (``doc_id``, ``text``) row to the row to keep among those with identical text.

    Most rows are resolved by hash alone. Texts that share a hash are re-read and grouped by their
    bytes, so a hash collision never merges different texts. Groups use partial aggregation and are
    never collected, so group sizes can be arbitrarily skewed.

    Null text is treated as empty, and texts of any length are compared in full. Duplicate rows
    are all counted and get the same result. A row with a null id is kept only if no row with the
    same text has an id. Empty input returns no rows, and other columns are ignored.

    Args:
        keep: Which ``doc_id`` to keep in each group of duplicates.
        fold_case: Whether to lowercase ASCII letters before comparing.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
        ``text_sha256``, a digest of the compared text that is stable across corpora.
    """
    text = lowercase_ascii(text_or_empty()) if fold_case else text_or_empty()
    content_df = documents.select("doc_id", text.cast("binary").alias("content"))
    hashed_df = content_df.withColumn("hash", content_hash(col("content")))
    text_sha256 = sha2("content", 256).alias("text_sha256")

    digests_df = stored(hashed_df.select("doc_id", "hash", text_sha256))
    duplicate_hashes_df = stored(
        digests_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    unique_df = join_lookup(
        digests_df, duplicate_hashes_df, ["hash"], "left_anti"
    ).selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "text_sha256")

    candidates_df = stored(
        join_lookup(hashed_df, duplicate_hashes_df, ["hash"], "left_semi")
    )
    groups_df = candidates_df.groupBy("hash", "content").agg(
        _KEEP_STRATEGIES[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        text_sha256,
    )
    verified_df = candidates_df.join(stored(groups_df), ["hash", "content"]).select(
        *unique_df.columns
    )
    return unique_df.union(verified_df).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )
