"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another run committed first, so this run's changes were not published."""


class Folder:
    """A local or remote location, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.location).getFileSystem(hadoop_conf)

    @property
    def is_on_local_disk(self) -> bool:
        return self._files.getScheme() == "file"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._new_path(self.location)).toString()

    @property
    def is_single_file(self) -> bool:
        return self._files.getFileStatus(self._new_path(self.location)).isFile()

    def create(self) -> None:
        self._files.mkdirs(self._new_path(self.location))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._path(name)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise ConcurrentWriteError(
                f"{self.location}/{name} was published by another run"
            )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder. The target must not already exist."""
        target_path = self._path(new_name)
        self._files.mkdirs(target_path.getParent())
        if self.has(new_name) or not self._files.rename(self._path(name), target_path):
            raise ConcurrentWriteError(
                f"could not move {name} to {self.location}/{new_name}"
            )

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")


class CommitLog:
    """Log of versioned JSON commits in `_commits/`. The latest lists the current data folders.

    Writers write data to new folders before publishing the next commit, so an aborted run never
    exposes partial writes. Nothing is overwritten or deleted.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._number = 0
        self._content: dict = {}

    def current(self) -> dict:
        """Return the content of the latest commit, or an empty dict if there is none."""
        version = self._highest_number()
        if version != self._number:
            self._content = json.loads(self._folder.read_text(self._name(version)))
            self._number = version
        return self._content

    def publish(self, content: dict) -> None:
        """Publish the next commit. Fails if another run committed since the last `current` call."""
        self._folder.publish_text(self._name(self._number + 1), json.dumps(content))

    def _highest_number(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""
        version, step = self._number, 1
        while step:
            if self._folder.has(self._name(version + step)):
                version += step
                step *= 2
            else:
                step //= 2
        return version

    @staticmethod
    def _name(version: int) -> str:
        return f"_commits/{version:010d}.json"
