"""Folder operations on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, so other libraries resolve the same location as Spark."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, path: str = ".") -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._at(path))

    def names(self, path: str = ".") -> set[str]:
        """Return the names of a folder's direct children, or an empty set if it does not exist."""
        if not self.exists(path):
            return set()
        return {
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(path))
        }

    def files(self, path: str) -> Iterator[str]:
        """Recursively yield the paths of all files under a folder."""
        for entry in self._files.listStatus(self._at(path)):
            child = f"{path}/{entry.getPath().getName()}"
            yield from self.files(child) if entry.isDirectory() else [child]

    def make(self, path: str = ".") -> None:
        """Create a folder and any missing parents."""
        self._files.mkdirs(self._at(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to a target path, which must not already exist."""
        if not self.exists(parent := posixpath.dirname(target) or "."):
            self.make(parent)
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {source} to {target} in {self.uri}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small new file under a temporary name, then rename it once complete."""
        stream = self._files.create(self._at(f"{path}.unfinished"))
        stream.write(text.encode())
        stream.close()
        self.move(f"{path}.unfinished", path)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Recursively delete a path. Callers use this only for paths they created in the same run."""
        self._files.delete(self._at(path), True)

    def _at(self, path: str):
        return self._new_path(self._root, path)


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = generate_unique_path(parent, prefix)
        super().__init__(spark, self.path)
        self.make()
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete this temporary folder."""
        self.delete(".")
        self._files.cancelDeleteOnExit(self._root)


def generate_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    return Folder(spark, path).exists()


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's direct children, or an empty set if it does not exist."""
    return Folder(spark, folder).names()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI."""
    return Folder(spark, path).uri
