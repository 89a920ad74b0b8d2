"""Directory operations on any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory path with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._made_here = self._made_here and ".." not in name.split("/")
        return child

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._location).toString()

    @property
    def mounted_uri(self) -> str:
        """The URI on the underlying file system, with any ViewFS mount point resolved."""
        if not self.uri.startswith("viewfs:"):
            return self.uri
        if self.exists():
            return self._fs.resolvePath(self._location).toString()
        parent, _, name = self.uri.rpartition("/")
        return f"{Folder(self.spark, parent).mounted_uri}/{name}"

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._fs.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def create_new(self) -> None:
        """Create the directory, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._made_here = True

    def create_temporary(self) -> None:
        """Create the directory, which must not exist yet, and mark it for deletion on application exit."""
        self.create_new()
        self._fs.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory recursively. Only allowed for one created by ``create_new``, or a child derived from it."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made here.")
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file to the directory."""
        temp_name = f"{name}.{uuid.uuid4().hex}.part"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        self.write_bytes(name, "".join(f"{line}\n" for line in lines).encode())

    def read_lines(self, name: str) -> list[str]:
        return self.read_bytes(name).decode().splitlines()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to the directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def rename(self, old_name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(old_name), self._child(new_name)):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _location(self):
        return self._path_class(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(get_hadoop_conf(self.spark))


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()
