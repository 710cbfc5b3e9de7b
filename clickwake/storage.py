"""Shared storage utilities for scratch directories and small job metadata files."""

from __future__ import annotations

import functools
import re
import tempfile
from contextlib import closing
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession


@functools.cache
def _get_local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clickwake-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{_get_local_temp_root().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted on application exit, and return its URI."""
    folder = Folder(spark, new_scratch_path(spark, prefix))
    folder.make()
    folder._files.deleteOnExit(folder._path)
    return folder.uri()


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for tasks that open files directly."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def is_single_file(self) -> bool:
        """Return whether the path is a single file, as it may be for a small dataset."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        return [status.getPath().getName() for status in self._matches("*")]

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def move_into(self, destination: Folder, pattern: str) -> None:
        """Move the files matching a glob pattern to `destination`, one at a time."""
        for path in (status.getPath() for status in self._matches(pattern)):
            if not self._files.rename(path, destination._child(path.getName())):
                raise OSError(f"could not move {path} into {destination.uri()}")

    def date_by_number(self, pattern: str) -> None:
        """Set modification times of matching files one second apart, ordered by the first number in each name."""
        for path in (status.getPath() for status in self._matches(pattern)):
            mtime_ms = 1000 * (int(re.search("[0-9]+", path.getName())[0]) + 1)
            self._files.setTimes(path, mtime_ms, -1)
            if self._files.getFileStatus(path).getModificationTime() != mtime_ms:
                raise OSError(f"the file system of {self.uri()} cannot set file times")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, content: str | bytes) -> None:
        """Atomically create a file with the given content. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri()}/{name} was written by another job")

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
