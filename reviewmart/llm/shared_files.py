"""Task-side file writes and byte-range reads in a directory shared by all executors."""

import re
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def unique_attempt_name() -> str:
    """Return a name unique to this task attempt, so a retry never overwrites a file in use."""
    context = TaskContext.get()
    return f"{context.partitionId():06d}-{context.taskAttemptId()}"


class SharedFiles(AbstractContextManager):
    """File access under a path or URI on any Arrow-supported file system. Keeps the most recently read file open."""

    def __init__(self, base_path: str):
        if re.match(r"(?!file:)\w+://", base_path):
            self._system, self._root = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", base_path)
            )
        else:
            self._system = fs.LocalFileSystem()
            self._root = re.sub("^file:/*", "/", base_path)
        self._open: dict[str, pa.NativeFile] = {}

    def create(self, name: str) -> pa.NativeFile:
        """Create a file and return its output stream."""
        path = f"{self._root}/{name}"
        self._system.create_dir(path.rpartition("/")[0])
        return self._system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range of a file, or the whole file by default."""
        if name not in self._open:
            self.close()
            self._open[name] = self._system.open_input_file(f"{self._root}/{name}")
        file = self._open[name]
        return file.read_at(file.size() - offset if length is None else length, offset)

    def close(self) -> None:
        """Close the most recently read file."""
        while self._open:
            self._open.popitem()[1].close()

    def __exit__(self, *exc_info) -> None:
        self.close()
