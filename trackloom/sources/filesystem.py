"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import fnmatch
from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Write the `_SUCCESS` marker that `iter_committed_folders` checks for, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the file system scheme that Spark resolves it to."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, parent: str, pattern: str = "*") -> list[str]:
    """List the names in `parent` that match a glob pattern, in descending order. Return [] if `parent` is missing."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, parent)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(
        fnmatch.filter([status.getPath().getName() for status in statuses], pattern),
        reverse=True,
    )


def iter_committed_folders(
    spark: SparkSession, parent: str, marker: str = "_SUCCESS"
) -> Iterator[str]:
    """Yield the names of folders in `parent` that contain the commit `marker`, in descending order.

    Markers are checked lazily, so finding the latest folders takes only a few file system calls.
    """
    return (
        name
        for name in list_child_names(spark, parent)
        if exists(spark, f"{parent}/{name}/{marker}")
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = f"{hadoop_path.getParent().toString()}/_draft-{uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename a file or folder to `path`, which must not already exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _get_filesystem_and_path(spark, source_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} exists already or cannot be created")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


class OwnFolder:
    """A folder created and owned by this object, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _get_filesystem_and_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    @classmethod
    def temporary(cls, spark: SparkSession, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named folder in `parent` that is deleted on application exit unless removed earlier."""
        folder = cls(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        folder._filesystem.deleteOnExit(folder._location)
        return folder

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)
