import re
from collections import Counter

import pandas as pd
import pytest

from ebbline.llm.sharding import assign_shards, write_shards
from tests.comparing import physical_plan, to_pandas
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents


def make_doc_ids_df(spark, num_rows: int, num_partitions: int = 2):
    return spark.range(0, 7 * num_rows, 7, num_partitions).toDF("doc_id")


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 1025])
def test_each_shard_slot_is_assigned_exactly_once(spark, size):
    assignments = assign_shards(make_doc_ids_df(spark, size), 3).collect()
    assert sorted(row.slot * 3 + row.shard for row in assignments) == list(range(size))
    assert len({row.doc_id for row in assignments}) == size


def test_shuffle_order_depends_on_seed_not_partitioning(spark, spark_at_scale):
    baseline = to_pandas(assign_shards(make_doc_ids_df(spark, 2000), 8), "doc_id")
    assert baseline.equals(
        to_pandas(assign_shards(make_doc_ids_df(spark_at_scale, 2000, 7), 8), "doc_id")
    )
    reseeded = to_pandas(
        assign_shards(make_doc_ids_df(spark, 2000), 8, seed=1), "doc_id"
    )
    for order in (reseeded.slot, baseline.index.to_series(), baseline.slot.shift()):
        assert abs(baseline.slot.corr(order)) < 0.1


def test_edge_case_rows_are_preserved_and_written_in_slot_order(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, EDGE_CASE_DOCUMENTS), 4)
    assert not re.search("Python|Pandas|Arrow", physical_plan(assigned_df))
    assert Counter(assigned_df.select("doc_id", "text").collect()) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, size in enumerate([5, 4, 4, 4]):
        written = pd.read_parquet(tmp_path / "shards" / f"shard={shard}")
        assert list(written.slot) == list(range(size)) and set(written.position) == {
            "other"
        }
