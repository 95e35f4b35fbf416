"""File system utilities for any storage that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from holdfast.runtime import new_workspace


def watch_options(max_files: int | None = None) -> dict:
    """Return options for a recursive file stream, with at most ``max_files`` files per micro-batch.

    By default Spark skips files over a week older than the newest, as moved and restored files often are.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": "3650000d"}
    return options | {"maxFilesPerTrigger": max_files} if max_files else options


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Create a unique temporary directory on shared storage, and delete it on exit.

        This is the only place where the library deletes anything.
        """
        scratch_dir = cls(spark, new_workspace(spark, prefix))
        scratch_dir.make(".")
        try:
            yield scratch_dir
        finally:
            scratch_dir._system.delete(scratch_dir._to_path(scratch_dir.path), True)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists."""
        return self._system.exists(self._to_path(self / name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._to_path(self.path))

    def first_data_file(self) -> str | None:
        """Return the first file name found at or under the path, skipping files that Spark treats as hidden."""
        root = self._to_path(self.path)
        if self._system.exists(root):
            files = self._system.listFiles(root, True)
            while files.hasNext():
                name = files.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name
        return None

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in the subdirectory ``name``, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._to_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._system.getContentSummary(self._to_path(self / name)).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory, along with any missing parents."""
        self._system.mkdirs(self._to_path(self / name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Fails if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._system.rename(
            self._to_path(self / name), self._to_path(self / new_name)
        ):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if ``name`` already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._to_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._system.mkdirs(self._to_path(self / name).getParent())
        self.move(temp_name, name)
