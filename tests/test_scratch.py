"""Tests for intermediate result storage and concurrent job failures."""

from types import SimpleNamespace

import pytest

from playa.concurrency import run_concurrently
from playa.scratch import materialize, get_checkpoint_dir
from tests.support import Stop, stop


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_other_concurrent_jobs_complete_when_one_fails(spark):
    counts = []
    with pytest.raises(Stop):
        run_concurrently(spark, stop, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]
