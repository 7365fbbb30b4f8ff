"""Tests for scratch directory location and cleanup."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from ledgersift import storage
from ledgersift.runtime import materialize


def mock_cluster_session(conf: dict[str, str]) -> MagicMock:
    spark = MagicMock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folder_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_scratch_folder(spark, "step").startswith(
        "hdfs:///shared/ledgersift/"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_folder(mock_cluster_session({}), "step")


def test_temporary_scratch_deletes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with storage.temporary_scratch(spark):
        files = materialize(existing_df).inputFiles()
        assert all(storage.exists(spark, file) for file in files)
    assert files and not any(storage.exists(spark, file) for file in files)
    assert existing_df.count() == 3


def test_rolling_scratch_retains_only_latest_iteration(spark):
    scratch = storage.RollingScratch(spark)
    first_df = materialize(spark.range(3), scratch)
    files = first_df.inputFiles()
    assert materialize(first_df.where("id > 0"), scratch).count() == 2
    assert files and not any(storage.exists(spark, file) for file in files)
