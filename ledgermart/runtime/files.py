"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

_THIS_RUN = uuid4().hex[:16]


def generate_unique_name() -> str:
    """Return a unique file name, prefixed with the run ID so this run can identify the files it created."""
    return f"{_THIS_RUN}{uuid4().hex[:8]}"


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def holds(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def changed_at(self, name: str) -> int:
        """Return the modification time of a file, or the time a directory's listing last changed."""
        return self._system.getFileStatus(self._child(name)).getModificationTime()

    def remove_if_own(self, name: str) -> bool:
        """Delete a subdirectory if this run created it, and return whether it was deleted.

        The first path component must contain a name from this run's :func:`generate_unique_name`.
        """
        return _THIS_RUN in name.partition("/")[0] and self._system.delete(
            self._child(name), True
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Move a file from one relative path to another."""
        if not self._system.rename(self._child(src), self._child(dst)):
            raise OSError(f"could not rename {src} to {dst} in {self._path.toString()}")

    def create_temporary(self) -> TemporaryFolder:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        return TemporaryFolder(self._system, self._path)


class TemporaryFolder:
    """A temporary directory created by this run. The library never deletes files from earlier runs or other writers."""

    def __init__(self, fs, path) -> None:
        self._system = fs
        self._path = path
        self.path: str = path.toString()

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
