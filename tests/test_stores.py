"""Tests for persisted tables: overwrite by key, writer crash recovery and merging updates."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyline.errors import JobError
from tallyline.sources.paths import open_tracker
from tallyline.storage import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    materialize,
    temporary_table,
)
from tests.builders import make_df, make_tracker, update, updates, values


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def keys(spark, *key_values):
    return make_df(spark, zip(key_values), "key string")


def get_bucket_folders(df) -> set[str]:
    return {uri.rpartition("/")[0] for uri in df.inputFiles()}


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with temporary_table(spark.range(3)) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.is_relative_to(checkpoint_dir) and df.count() == 3
    assert not table_dir.exists() and Path(checkpoint_dir).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "scratch")
