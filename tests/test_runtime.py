from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ebbline import runtime


def session_without_folder(master: str) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    session = session_without_folder("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_without_folder(master))


def test_local_mode_reuses_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_folder("local[2]")
    assert runtime.get_shared_folder(session) == runtime.get_shared_folder(session)


def test_materialize_writes_to_checkpoint_dir(spark):
    runtime.get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    materialized_df = runtime.materialize(spark.range(5))
    assert set(checkpoint_dir.iterdir()) - existing_paths
    assert materialized_df.count() == 5


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(3)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda n: 1 / n, [1, 0])
