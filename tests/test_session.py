from unittest import mock

import pytest

from tastemill.session import (
    CHECKPOINT_DIR,
    cached,
    new_scratch_path,
    get_shared_dir,
    stage_as_parquet,
)


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert new_scratch_path(spark, "work").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in stage_as_parquet(spark.range(3)).inputFiles()
    )


def test_shared_cache_is_unpersisted_when_last_context_exits(spark):
    with cached(spark.range(5)):
        with cached(spark.range(5)):
            pass
        assert spark.range(5).storageLevel.useMemory
    assert not spark.range(5).storageLevel.useMemory


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(spark)
