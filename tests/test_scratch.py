from __future__ import annotations

from types import SimpleNamespace

import pytest

from changelake.folders import Folder
from changelake.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_folder,
    scratch_scope,
)
from changelake.session import run_concurrently


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert (
        folder.path.startswith(f"{checkpoint_dir.rstrip('/')}/test-")
        and folder.exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark, "test"),
            *run_concurrently(spark, [lambda: scratch_folder(spark, "test")]),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert not any(folder.exists() for folder in scoped_folders)
    assert unscoped_df.count() == 3


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    parent = tmp_path / "with, comma"
    parent.mkdir()
    assert (
        Folder(spark, parent).names() == Folder(spark, parent / "absent").names() == []
    )
    for name in ("a,b", "c d}"):
        (parent / name).touch()
    assert sorted(Folder(spark, parent).names()) == ["a,b", "c d}"]
