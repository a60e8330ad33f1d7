"""Stream the edge-case log with the newest events first, so late data shifts the windows earlier."""

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from ebbline.features.window import (
    COMPACT_FEATURES,
    compact_features,
    filter_observation_window,
)
from ebbline.models.base import Classifier
from ebbline.models.trees import Forest
from ebbline.operators.decisions import flag_threshold
from ebbline.plans import streams
from ebbline.queries import behaviour, histories, windows
from ebbline.sources.tables import read_log
from ebbline.sources.versioned import KeyedTable
from ebbline.streaming.aggregates import maintain_labels
from ebbline.streaming.live import read_log_stream
from ebbline.streaming.retention import RetainedEvents
from ebbline.transforms.design import Design
from tests.comparing import assert_same_table, run_sql
from tests.stopping import stopped_before_completing

LABELS_WITH_EVENTS_SQL = f"""
SELECT * FROM ({histories.CHURN_LABELS_SQL})
JOIN (SELECT user_id, count(*) AS events FROM train_log GROUP BY user_id) USING (user_id)
"""


def split_into_batches(log_path: Path) -> list:
    """Return a no-op batch of rows with a null user_id, then three out-of-order time slices."""
    events = pq.read_table(log_path).sort_by([("ts", "descending")])
    user_events = events.filter(pc.field("user_id").is_valid())
    batch_size = user_events.num_rows // 3 + 1
    slices = [
        user_events.slice(start, batch_size)
        for start in (0, 2 * batch_size, batch_size)
    ]
    return [events.filter(pc.field("user_id").is_null()), *slices]


def write_batch_files(input_dir: Path, batches: list) -> str:
    """Write each batch atomically to a Parquet file, with modification times in arrival order."""
    input_dir.mkdir(exist_ok=True)
    for batch in batches:
        file_index = len(list(input_dir.iterdir()))
        staging_path = input_dir / ".arriving"
        pq.write_table(batch, staging_path)
        os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
        staging_path.rename(input_dir / f"{file_index}.parquet")
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_labels_job, LABELS_WITH_EVENTS_SQL),
        (streams.stream_sessions_job, behaviour.SESSION_STATS_SQL),
        (streams.stream_window_features_job, windows.COMPACT_WINDOW_FEATURES_SQL),
    ],
    ids=["labels", "sessions", "window_features"],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, tmp_path, job, statement
):
    input_dir = write_batch_files(
        tmp_path / "in", split_into_batches(odd_dir / "train_log.parquet")
    )
    with stopped_before_completing("changes/version=2"):
        job(spark, input_dir, str(tmp_path / "out"), files_per_batch=1)
    resumed_df = job(spark, input_dir, str(tmp_path / "out"), files_per_batch=1)
    assert_same_table(resumed_df, run_sql(statement, odd_dir))


@pytest.mark.slow
def test_files_scanned_per_batch_stay_bounded_as_history_grows(spark, tmp_path):
    events = RetainedEvents(spark, str(tmp_path / "events"))
    keyed_table = KeyedTable(
        spark, str(tmp_path / "rows"), ["user_id"], snapshot_every=8
    )
    first_user_df = spark.range(1).toDF("user_id")
    file_counts = []
    for version in range(33):
        batch_df = spark.sql(f"SELECT {version}L AS user_id, {version} AS ts")
        events.add(version, batch_df)
        keyed_table.upsert(version, batch_df)
        file_counts.append(
            [
                len(df.inputFiles())
                for df in (events.near(first_user_df, version), keyed_table.read())
            ]
        )
    assert all(
        retained <= 5 and keyed <= 8 for retained, keyed in file_counts
    ) and file_counts[-1] == [2, 1]
    assert (
        events.near(first_user_df, 32).collect()
        == keyed_table.read(only=first_user_df).collect()
        == [(0, 0)]
    )
    all_users_df = spark.range(33).toDF("user_id")
    assert sorted(events.near(all_users_df, 30).collect()) == [
        (n, n) for n in range(31)
    ]


def test_running_stream_ingests_new_files(spark, odd_dir, tmp_path):
    batches = split_into_batches(odd_dir / "train_log.parquet")
    events_df = read_log_stream(spark, write_batch_files(tmp_path / "in", batches[:2]))
    stream = maintain_labels(
        events_df, str(tmp_path / "out"), interval="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        assert (
            stream.table.read().selectExpr("sum(events)").first()[0]
            == batches[1].num_rows
        )
        write_batch_files(tmp_path / "in", batches[2:])
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert_same_table(stream.table.read(), run_sql(LABELS_WITH_EVENTS_SQL, odd_dir))


def test_streaming_scores_match_batch_scores_from_saved_model(spark, odd_dir, tmp_path):
    batches = split_into_batches(odd_dir / "test_log.parquet")
    output_dir = str(tmp_path / "out")
    train_path = str(odd_dir / "train_log.parquet")
    input_dir = write_batch_files(tmp_path / "in", batches[:3])
    with stopped_before_completing("risk_scores/changes/version=1"):
        streams.stream_risk_job(
            spark,
            train_path,
            input_dir,
            output_dir,
            files_per_batch=2,
            forest=Forest(9),
        )
    write_batch_files(tmp_path / "in", batches[3:])
    streamed_df = streams.stream_risk_job(
        spark, "not read again", input_dir, output_dir
    )

    model = Classifier(RandomForestClassificationModel.load(f"{output_dir}/model"))
    window_df = filter_observation_window(
        read_log(spark, str(odd_dir / "test_log.parquet"))
    )
    features_df = compact_features(window_df).selectExpr(
        "user_id AS id", "events AS window_events", "*"
    )
    scored_df = model.score(Design(COMPACT_FEATURES).vectors(features_df)).drop(
        "user_id", "features"
    )
    assert_same_table(streamed_df, flag_threshold(scored_df))
