from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from stubmill.operators.scratch import materialize, release, temporary_results
from stubmill.session import run_concurrently, clone_session, get_shared_folder


def get_input_files(df):
    return [Path(urlsplit(file).path) for file in df.inputFiles()]


def test_temporary_results_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    outer_df = materialize(spark.range(2))
    with temporary_results():
        [files] = run_concurrently(
            spark, [lambda: get_input_files(materialize(outer_df))]
        )
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 2


def test_release_accepts_only_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(2))
    with pytest.raises(KeyError):
        release(spark.read.parquet(*materialized_df.inputFiles()))
    release(materialized_df)
    assert not any(file.exists() for file in get_input_files(materialized_df))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_cloned_session_inherits_config_and_isolates_overrides(spark, as_if_large):
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "77"})
    assert cloned_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])
