"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the ``documents``, ``labels``, ``embeddings`` and ``conversations`` Parquet
tables. Large outputs, such as token ids and formatted conversations, are reported as SHA-256
digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    format_string,
    length,
    octet_length,
    sha2,
)

from ebbline.llm import bpe
from ebbline.llm.chat_template import format_branches, extract_loss_texts, parse_turns
from ebbline.llm.embedding_dedup import GraphSearch
from ebbline.llm.exact_dedup import exact_duplicates
from ebbline.llm.language_model import LanguageModel
from ebbline.llm.mixing import Mixture, fit_mixture
from ebbline.llm.reply_trees import build_linear_branches
from ebbline.llm.secret_scan import DETECTORS, format_spans, scan_secrets
from ebbline.llm.sharding import assign_shards
from ebbline.llm.simhash import simhash_duplicates
from ebbline.llm.texts import text_or_empty
from ebbline.llm.toxicity import FactorizationMachine, ToxicityModel

TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 8
LOW_QUALITY = "low_quality"

# Relative token shares in the mixture; unlisted languages default to a weight of 1.
DOMAIN_WEIGHTS = {"en": 4.0, LOW_QUALITY: 0.25}

_FOLDED_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the factorization machine, holding out one third of the labels."""
    return FactorizationMachine().fit(documents, labels.filter(~_is_held_out(3, 1)))


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    documents = read_table(spark, data_dir)
    scores = fit_toxicity_model(documents, read_table(spark, data_dir, "labels")).score(
        documents
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "score", predicted
    )


def find_embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95 and its connected component."""
    return (
        GraphSearch().near_duplicates(read_table(spark, data_dir, "embeddings")).vectors
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return sizes and digests of the re-parsed turns and loss text."""
    text = col("text")
    parsed = format_branches(build_linear_branches(turns)).select(
        "conv_id",
        parse_turns(text).alias("turns"),
        array_join(extract_loss_texts(text, col("loss_spans")), "").alias("trained"),
        length(text).cast("bigint").alias("formatted_chars"),
    )
    serialized_turns = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def tokenize_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count and encode/decode round-trip digests."""
    return bpe.encode(documents, bpe.read_ranks(), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(read_table(spark, data_dir)).drop("ids")


def mark_latest_duplicates(documents: DataFrame) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return exact_duplicates(documents, keep="largest", fold_case=True)


def query_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the row retained from its exact-duplicate group."""
    return mark_latest_duplicates(read_table(spark, data_dir))


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_FOLDED_SQL} AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one seventh from model training."""
    documents = read_table(spark, data_dir)
    held_out = _is_held_out(7, 2)
    scores = LanguageModel.fit(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def assign_shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled shards, balanced by row count."""
    doc_stats = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(doc_stats, NUM_SHARDS, doc_stats.columns).selectExpr(
        *doc_stats.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def fit_language_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a mixture over the labelled documents' languages plus a low-quality domain."""
    labelled = labels.select("doc_id", "quality").join(
        documents.select("doc_id", "lang"), "doc_id"
    )
    domain_expr = (
        f"CASE quality WHEN 0 THEN '{LOW_QUALITY}' WHEN 1 THEN lang END AS domain"
    )
    return fit_mixture(
        documents, labelled.selectExpr("doc_id", domain_expr), DOMAIN_WEIGHTS
    )


def compute_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posterior, sampling rate and copies for the target weights."""
    mixture = fit_language_mixture(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return mixture.rates.select(
        "doc_id", "n_tokens", "domain", "rate", "copies", "posterior"
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the unencoded ones."""
    scanned = scan_secrets(read_table(spark, data_dir), whole_matches=True)
    counts = [
        expr(f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in DETECTORS
    ]
    plaintext_findings = expr("filter(findings, span -> size(span.layers) = 0)")
    return scanned.withColumn("plain", plaintext_findings).select(
        "doc_id",
        *counts,
        sha2(format_spans(col("plain")), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def find_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents by three-word shingles and cluster them within Hamming distance 2."""
    components = simhash_duplicates(read_table(spark, data_dir))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))
