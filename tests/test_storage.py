"""Storage checks go through Hadoop, with and without a scheme."""

from __future__ import annotations

from panelfx.session import list_subdirs, path_exists, work_dir


def test_paths_with_and_without_scheme(spark):
    path = work_dir(spark, "test-storage")
    spark.range(3).write.parquet(f"{path}/a")
    bare = path.removeprefix("file://").removeprefix("file:")
    for form in (bare, f"file:{bare}", f"file://{bare}"):
        assert path_exists(spark, f"{form}/a") and not path_exists(spark, f"{form}/b")
        assert list_subdirs(spark, form) == ["a"] and list_subdirs(spark, f"{form}/none") == []
