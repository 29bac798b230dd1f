from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest

from layover.storage import parallel
from layover.storage.scratch import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    scratch_space,
    shared_folder,
    store,
)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in path for path in store(spark.range(3), "numbers").inputFiles()
    )
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 3


def test_scratch_space_cleans_up_only_its_own_directories(spark):
    existing_df = store(spark.range(3), "numbers")
    shared_dir = Path(shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_space():
        parallel.run_concurrently(
            spark, lambda: store(spark.range(2), "numbers").count() / 0
        )
    assert set(shared_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_scratch_space_preserves_data_stored_by_unrelated_thread(spark):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(int).result()
        with scratch_space():
            stored_df = pool.submit(store, spark.range(3), "numbers").result()
    assert stored_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        parallel.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


def test_only_small_input_is_repartitioned_to_default_parallelism(spark, monkeypatch):
    single_file_df = store(spark.range(100).coalesce(1), "numbers")
    assert (
        parallel.repartition_if_small(single_file_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(parallel, "TASK_BYTES", 10)
    assert parallel.repartition_if_small(single_file_df) is single_file_df
