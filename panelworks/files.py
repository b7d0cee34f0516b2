"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, resolved against its own file system."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._fs.getConf())
            .makeQualified(hadoop_path)
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
        return [status.getPath().toString() for status in self._glob(folder, pattern)]

    def last_match(self, folder: str, pattern: str) -> str | None:
        statuses = self._glob(folder, pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def _glob(self, folder: str, pattern: str) -> Sequence:
        escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
        return self._fs.globStatus(self._path(f"{escaped_folder}/{pattern}")) or []

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths that the caller has just created."""
        self._fs.delete(self._path(path), True)

    def claim(self, folder: str, filename: str, content: str) -> bool:
        """Atomically create ``folder`` containing one file, unless a concurrent writer created it first.

        Stages a whole folder because a rename never replaces a non-empty folder, but may silently replace a file.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging_path = f"{folder.rpartition('/')[0]}/{staging_name}"
        self.create(f"{staging_path}/{filename}", content.encode())
        try:
            self._fs.rename(self._path(staging_path), self._path(folder))
        except Py4JJavaError:
            if not self.exists(folder):
                raise
        if self.read_text(f"{folder}/{filename}") == content:
            return True
        # After a lost race, the staging folder is either unmoved or nested in the target, depending on the file system.
        self.remove(staging_path)
        self.remove(f"{folder}/{staging_name}")
        return False
