"""Folder listing and small marker file I/O through the session's Hadoop file systems."""

import os
import re
import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

from barwise.errors import ConcurrentWriteError


def arrow_path(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve an unescaped URI to a PyArrow file system and path, for use on executors."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", address), safe="/:@")
    )


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists, even if it is empty."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists.

        Only one concurrent writer succeeds, except on object stores without atomic rename.
        """
        temp_path = self._hadoop_path(self._path, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._hadoop_path(self._path, name)
        try:
            if not self.has_links():
                return not self._files.exists(target) and self._files.rename(
                    temp_path, target
                )
            # A local rename would overwrite a concurrent writer's file, whereas a hard link fails.
            os.link(temp_path.toUri().getPath(), target.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)

    def has_links(self) -> bool:
        """Return whether links are supported, which requires a locally mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def link(self, name: str, target: str, seen_from: str) -> None:
        """Create a relative symlink to ``target``, valid once this folder moves to ``seen_from``."""
        folder_path, target, seen_from = (
            os.path.realpath(self._files.makeQualified(path).toUri().getPath())
            for path in (
                self._path,
                self._hadoop_path(target),
                self._hadoop_path(seen_from),
            )
        )
        os.symlink(os.path.relpath(target, seen_from), os.path.join(folder_path, name))

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise ConcurrentWriteError(
                f"{self.address()} could not be moved to {path}."
            )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. Use only on folders created by this run."""
        self._files.deleteOnExit(self._path)
