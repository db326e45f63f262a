"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Object stores implement rename as a server-side copy, so run many renames concurrently.
CONCURRENT_RENAMES = 64


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._root).getLength()

    def file_version(self) -> tuple | None:
        """Return ``(path, mtime, size)`` to detect rewrites, or ``None`` if this is not a file."""
        if not self._files.isFile(self._root):
            return None
        status = self._files.getFileStatus(self._root)
        return self.path, status.getModificationTime(), status.getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        matches = self._files.globStatus(self._as_path(self._root, pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._as_path(self._root, name))) as stream:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Publish an entry atomically by calling ``write`` on a temporary path and renaming it."""
        tmp_path = f"{self.path}/_draft-{uuid4().hex}"
        target = self._as_path(self._root, name)
        write(tmp_path)
        if self._files.exists(target) or not self._files.rename(
            self._as_path(tmp_path), target
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def publish_text(self, name: str, text: str) -> None:
        """Publish a small text file atomically."""

        def write(path: str) -> None:
            with closing(self._files.create(self._as_path(path), False)) as stream:
                stream.write(text.encode())

        self.publish(name, write)

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename newly written files to use a suffix that Spark's writer can't produce."""

        def rename(status: object) -> None:
            path = status.getPath()
            target = self._as_path(
                self._root, path.getName().removesuffix(old_suffix) + new_suffix
            )
            if not self._files.rename(path, target):
                raise OSError(f"{path} could not be renamed")

        with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    rename,
                    self._files.globStatus(self._as_path(self._root, f"*{old_suffix}")),
                )
            )

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        child = self._as_path(self._root, name)
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return f"{self.path}/{name}"


class OwnedFolder(Folder):
    """A uniquely named directory with no pre-existing data, so the only kind safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._root, True)
