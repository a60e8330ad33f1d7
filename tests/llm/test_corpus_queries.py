"""Test the queries and pipeline on sample data, and each stage on edge-case and empty inputs."""

import hashlib

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from ebbline.llm import queries
from ebbline.runtime import stored
from tests.comparing import assert_same_table, roc_auc, to_pandas
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, folded


def test_exact_duplicates_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
    assert_same_table(queries.query_exact_duplicates(spark, str(data_dir)), expected)


def test_secret_spans_cover_full_matches(spark, tmp_path):
    # These are fake test credentials.
    text = f"\N{GRINNING FACE} Token = '{'0a' * 16}' secret=short passwd%3Dnotarealone"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:2:43,hex:11:43"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},assign:58:78",
    )
    assert queries.find_secret_spans(spark, str(tmp_path)).collect() == [expected]


@pytest.mark.slow
def test_toxicity_has_high_recall_and_few_false_positives_on_holdout(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = to_pandas(
        queries.compute_toxicity_scores(spark, str(data_dir)).where("held_out")
    )
    labeled_scores = scores.merge(pd.read_parquet(data_dir / "labels.parquet"))
    flag_rate_by_label = labeled_scores.groupby("toxic").predicted.mean()
    assert (
        flag_rate_by_label[1] > 0.85
        and flag_rate_by_label[0] < 0.005
        and roc_auc(labeled_scores.toxic, labeled_scores.score) > 0.98
    )


@pytest.mark.slow
def test_each_pipeline_stage_produces_expected_output(
    spark, data_root, tmp_path, monkeypatch
):
    stage_outputs = []

    def store_and_capture(df):
        stage_outputs.append(to_pandas(stored_df := stored(df)))
        return stored_df

    input_docs = pd.read_parquet(data_root / "sf0.01" / "documents.parquet")
    labels = pd.read_parquet(data_root / "sf0.01" / "labels.parquet")
    # Add synthetic near-duplicates.
    longest_docs = input_docs.nlargest(10, "n_chars")
    near_duplicates = longest_docs.assign(
        doc_id=longest_docs.doc_id + len(input_docs), text=longest_docs.text + " coda"
    )
    pd.concat([input_docs, near_duplicates]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    labels.to_parquet(tmp_path / "labels.parquet")

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    corpus_pipeline.run(spark, str(tmp_path))
    non_toxic, exact_deduped, near_deduped, mixed, encoded = stage_outputs
    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )

    assert all(list(output) == list(input_docs) for output in stage_outputs[:-1])
    assert retention_by_label[0] > 0.99 and retention_by_label[1] < 0.3
    assert set(exact_deduped.doc_id) == set(
        non_toxic.groupby(non_toxic.text.map(folded)).doc_id.max()
    )
    assert set(mixed.doc_id) < set(near_deduped.doc_id) < set(exact_deduped.doc_id)
    assert (mixed.lang == "es").mean() > (near_deduped.lang == "es").mean()
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id)
    assert list(encoded.ids.map(len)) == list(encoded.n_tokens)


@pytest.fixture(scope="module")
def run_case(spark, data_root):
    def run_stage(stage_name: str):
        stage = dict(corpus_pipeline.STAGES)[stage_name]
        data_dir = str(data_root / "sf0.001")
        input_df = documents(spark, EDGE_CASE_DOCUMENTS).withColumn(
            "lang", expr("IF(doc_id > 5, 'en', NULL)")
        )
        assert stage(spark, input_df.limit(0), data_dir).collect() == []
        return input_df.collect(), stage(spark, input_df, data_dir).collect()

    return run_stage


@pytest.mark.parametrize("case", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_edge_case_rows_unmodified(outcome):
    input_rows, output_rows = outcome
    assert len(output_rows) > 5 and set(output_rows) <= set(input_rows)


@pytest.mark.parametrize("case", [corpus_pipeline.STAGES[-1][0]])
def test_final_stage_encodes_all_edge_case_rows(outcome):
    input_rows, output_rows = outcome
    assert sorted(str(row.doc_id) for row in output_rows) == sorted(
        str(row.doc_id) for row in input_rows
    )
