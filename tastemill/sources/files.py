"""Directory and small metadata file operations, using the Hadoop FileSystem that Spark resolves for the path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Marks a directory as written by `Folder.replacing`. Readers skip names that start with an underscore.
_PUBLISHED_MARKER = "_PUBLISHED"


class Folder:
    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def base(self) -> str:
        """Return the fully qualified URI of the directory, or of the parent directory for a file."""
        return self._base().toString().rstrip("/")

    def depth(self) -> int:
        """Return the number of path components in `base`."""
        return self._base().depth()

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes, including hidden files."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._path_class(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path_class(self._path, name)
        ):
            raise FileExistsError(f"{self._path}/{name} was written by another job")

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that is renamed to the subdirectory `name` if the block succeeds.

        Only a directory published by this method can be replaced. The old version is moved to `_replaced`.
        """
        unique_name = f"{name}-{uuid.uuid4().hex}"
        if self.has(name) and not self.has(f"{name}/{_PUBLISHED_MARKER}"):
            raise FileExistsError(
                f"{self._path}/{name} was not published by this library, so is left alone"
            )
        yield f"{self._path}/_drafts/{unique_name}"
        self.publish_text(f"_drafts/{unique_name}/{_PUBLISHED_MARKER}", "")
        if self.has(name):
            self._move(name, f"_replaced/{unique_name}")
        self._move(f"_drafts/{unique_name}", name)

    def _move(self, name: str, new_name: str) -> None:
        target = self._path_class(self._path, new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path_class(self._path, name), target):
            raise OSError(f"could not move {self._path}/{name} to {target}")

    def _base(self):
        path = self._fs.makeQualified(self._path)
        return path.getParent() if self.is_file() else path
