"""File system helpers built on the Hadoop API, so they work on any storage Spark can read."""

from __future__ import annotations

import json
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def get_arrow_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and path, for Python workers that cannot call Hadoop."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def uri_path(self, path: str) -> str:
        """Return the absolute path without scheme and host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob, in order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(
                bytes(
                    getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(
                        stream
                    )
                )
            )
        finally:
            stream.close()

    def create_json(self, path: str, value: Any) -> None:
        self.create(path, json.dumps(value, default=str).encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        parent_dir = path.rpartition("/")[0]
        temp_path = self._path(f"{parent_dir}/.pending-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)


class UniqueDirectory:
    """A directory with a unique name, so its creator can safely delete it."""

    def __init__(self, file_system: HadoopFileSystem, parent: str):
        self._files = file_system
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        self._files._system.delete(self._files._path(self.path), True)
