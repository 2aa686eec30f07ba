"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on the Hadoop file system that the session resolves from its URI."""

    def __init__(self, spark: SparkSession, uri: str | os.PathLike) -> None:
        self.spark = spark
        self.uri = os.fspath(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        """The parent directory."""
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def entries(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in seconds."""
        if not self.exists():
            return {}
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._fs.listStatus(self._path)
        }

    def write_text(self, text: str) -> None:
        """Write ``text`` to this path, overwriting any existing file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_child(self, prefix: str) -> TempPath:
        """Return a unique temporary path in this directory."""
        return TempPath(self, prefix)


class TempPath(SharedPath):
    """A randomly named path generated by this process. Only these paths support deletion."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{os.urandom(12).hex()}")

    def touch(self) -> None:
        """Write an empty file at this path, updating the modification time."""
        self._fs.create(self._path, True).close()

    def make_temporary_folder(self) -> None:
        """Create a directory at this path that is deleted when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the file or directory immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
