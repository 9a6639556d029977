"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark.sparkContext._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(uri)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._make_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, without fetching the other names."""
        matches = self._fs.globStatus(self._make_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def entry_count(self) -> int:
        """Count the files and subdirectories, including hidden ones, without fetching their names."""
        return len(self._fs.listStatus(self._path))

    def move_to(self, uri: str) -> None:
        """Move the directory within its file system. Fails if the target already exists."""
        target_path = self._make_path(uri)
        if self._fs.exists(target_path) or not self._fs.rename(self._path, target_path):
            raise FileExistsError(uri)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_path = self._make_path(self._path, f".{uuid.uuid4().hex}")
        target_path = self._make_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A randomly named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/reviewmart-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
