"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` and preserve
its schema, regardless of column names. Every stage treats null text as empty, processes text
without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm import queries
from ebbline.llm.simhash import simhash_duplicates
from ebbline.llm.tables import select_kept_documents
from ebbline.runtime import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is scored toxic by a model fit on the labelled data in ``sf_dir``."""
    training_tables = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        queries.fit_toxicity_model(*training_tables).probability()
        < queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping one row with the largest id per group."""
    return select_kept_documents(docs, queries.mark_latest_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping one row with the smallest id per group."""
    return select_kept_documents(
        docs, simhash_duplicates(docs, shingle_words=3, radius=2)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the domain weights. Duplicate rows are sampled identically."""
    return queries.fit_language_mixture(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a digest of the decoded text for every row, including duplicates."""
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
