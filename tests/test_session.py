from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from goingconcern.session import (
    checkpoint,
    computed_once,
    run_concurrently,
    new_scratch_folder,
    get_shared_folder,
)
from goingconcern.sources.folders import Folder


def test_checkpoint_writes_to_session_shared_folder(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    checkpoint_folder = Folder(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_folder.names("rdd-*"))
    df = checkpoint(spark.range(5))
    assert set(checkpoint_folder.names("rdd-*")) - existing_checkpoints
    assert df.count() == 5
    assert shared_folder.path == spark.conf.get(
        "spark.checkpoint.dir", shared_folder.path
    )
    assert checkpoint_folder.qualified().startswith(shared_folder.qualified())
    assert new_scratch_folder(spark).startswith(shared_folder.path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, lambda: 7]) == [3, 7]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 7, lambda: 1 / 0])


def test_computed_once_unpersists_on_error(spark):
    df = spark.range(11)
    with pytest.raises(RuntimeError), computed_once(df):
        assert df.storageLevel == StorageLevel.DISK_ONLY
        raise RuntimeError
    assert df.storageLevel == StorageLevel.NONE


def test_computed_once_preserves_existing_cache(spark):
    df = spark.range(12).persist(StorageLevel.MEMORY_ONLY)
    with computed_once(df):
        assert df.count() == 12
    assert df.storageLevel == StorageLevel.MEMORY_ONLY
    df.unpersist()
