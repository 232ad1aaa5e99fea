"""Folder operations on any file system that Spark can access, using the session's Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder path that may not exist yet. `folder / name` returns the child path `name`."""

    uri: str
    _path: JavaObject
    _files: JavaObject

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        path = fs.makeQualified(path)
        return cls(path.toString(), path, fs)

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self._path.suffix(f"/{name}"), self._files)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Like `exists`, but treat the path as a glob pattern."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths matching the glob `pattern`, which may span multiple folder levels."""
        depth = pattern.count("/") + 1
        entries = self._files.globStatus((self / pattern)._path) or []
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def notes(self) -> dict[str, str]:
        """Return the values of the marker files written by `note`, keyed by name."""
        return dict(entry.split("=", 1) for entry in self.names())

    def note(self, name: str, value: object) -> None:
        """Store a short value as an empty `name=value` marker file, so that a single rename can update it."""
        old_value = self.notes().get(name)
        if old_value is None:
            self.write(f"{name}={value}")
        elif old_value != str(value):
            (self / f"{name}={old_value}").rename_to(self / f"{name}={value}")

    def create(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")

    def write(self, name: str, content: bytes = b"") -> None:
        """Write a small file to the folder."""
        with closing(self._files.create((self / name)._path)) as file:
            file.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file from the folder."""
        with closing(self._files.open((self / name)._path)) as file:
            return bytes(file.readAllBytes())

    def rename_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on a folder that the caller created in the current run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
