"""Directory and marker-file operations on any Hadoop-compatible file system. Does not read or write table rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed via the Hadoop FileSystem API with the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = path
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", parent=self)

    @cached_property
    def _path_class(self) -> JavaClass:
        return (
            self._parent._path_class
            if self._parent
            else getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        )

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._path_class(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> Location:
        """Return the fully qualified location, with its scheme and absolute path."""
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding markers and checksums, or an empty list if the directory is missing."""
        return sorted(self._entries())

    def any_name(self) -> str | None:
        """Return any one of `names`, or None, without listing a potentially large directory in full."""
        return next(self._entries(), None)

    def _entries(self) -> Iterator[str]:
        if self.exists():
            entries = self._file_system.listStatusIterator(self._hadoop_path)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"Could not create {self.path}")

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories that the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def write_text(self, text: str = "") -> None:
        """Atomically create a small text file."""
        temp_file = (
            Location(self.spark, self._hadoop_path.getParent().toString())
            / f".{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
