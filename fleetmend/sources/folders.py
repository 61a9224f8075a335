"""Folder operations on any Hadoop-compatible file system: HDFS, object stores or local."""

import uuid
from posixpath import dirname

from pyspark.sql import SparkSession

# Marker file that Spark creates in the output folder when a write is committed.
SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A folder that may not exist yet. Handles file metadata only, never file contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here: set[str] = set()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._child(name))

    def finished_at(self) -> int | None:
        """Return the success marker's modification time in epoch milliseconds, or None."""
        if not self.has(SUCCESS_MARKER):
            return None
        return self._files.getFileStatus(
            self._child(SUCCESS_MARKER)
        ).getModificationTime()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(s.getPath().toString().split("/")[-depth:]) for s in statuses
        )

    def finished_writes(self, pattern: str) -> list[str]:
        """Return the sorted subfolders that match a glob pattern and have a success marker."""
        return [
            dirname(marker) for marker in self.matching(f"{pattern}/{SUCCESS_MARKER}")
        ]

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._files.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        statuses = self._files.globStatus(self._root) or []
        return sum(
            self._files.getContentSummary(s.getPath()).getLength() for s in statuses
        )

    def files_that_spark_skips(self) -> dict[str, int]:
        """Return the sizes, by name, of empty files and hidden files (``.`` or ``_`` prefix)."""
        empty = [
            s for s in self._files.globStatus(self._child("*")) or [] if not s.getLen()
        ]
        hidden = self._files.globStatus(self._child("[._]*")) or []
        return {
            s.getPath().getName(): s.getLen() for s in (*empty, *hidden) if s.isFile()
        }

    def create(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._child(name))

    def new_subfolder(self, prefix: str, temporary: bool = False) -> str:
        """Create a unique subfolder and return its name. A temporary one is deleted on JVM exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._made_here.add(name)
        if temporary:
            self._files.deleteOnExit(self._child(name))
        return name

    def discard(self, name: str) -> None:
        """Delete a path only if it is at or under a subfolder this instance created."""
        subfolder, *subpath_parts = name.split("/")
        if subfolder in self._made_here and ".." not in subpath_parts:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
