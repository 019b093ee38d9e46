"""Scratch space lives under the session's shared checkpoint folder."""

from fleetlens.session import checkpoint_root, scratch_path


def test_scratch_paths_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(root + "/fleetlens-work/job-") and b.startswith(root + "/fleetlens-work/job-")
    assert checkpoint_root(spark) == root
