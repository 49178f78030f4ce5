"""File access for any file system available to the Spark session. This module never deletes files."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system, for small driver-side metadata operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._path, name))

    def matches(self, pattern: str, only_files: bool = False) -> list[str]:
        """List the names in this directory that match the glob pattern."""
        statuses = self._files.globStatus(self._make_path(self._path, pattern)) or []
        return [
            status.getPath().getName()
            for status in statuses
            if not only_files or status.isFile()
        ]

    def read(self, name: str) -> str:
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a new file in this directory."""
        temp_path = self._make_path(self._path, f".{uuid.uuid4().hex}.tmp")
        target_path = self._make_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{target_path} was written by another run")

    def for_tasks(self) -> "TaskFolder":
        """Create this directory and return a handle that tasks can use to write to it."""
        self._files.mkdirs(self._path)
        uri = self._files.resolvePath(self._path).toUri().toASCIIString()
        return TaskFolder(re.sub(r"^s3[an]:", "s3:", uri))


class TaskFolder:
    """A directory where tasks write files with custom names, which Spark's writers do not support."""

    def __init__(self, uri: str):
        self._uri = uri
        self._connection = None

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success, so that task retries are safe."""
        fs, folder = self._connect()
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temp_path) as stream:
            yield stream
        fs.move(temp_path, f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in this directory for random-access reads."""
        fs, folder = self._connect()
        return fs.open_input_file(f"{folder}/{name}")

    def _connect(self) -> tuple[FileSystem, str]:
        self._connection = self._connection or FileSystem.from_uri(self._uri)
        return self._connection
