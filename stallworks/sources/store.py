"""Path and metadata operations for any file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    size: int


@dataclass(frozen=True)
class ManagedFolder:
    """A directory created by this run, and therefore safe to `remove`."""

    path: str
    remove: Callable[[], object]


class Store:
    """Wrapper for the Hadoop FileSystem at `location`: a mounted disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path(location)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.is_mounted = self._fs.getUri().getScheme() == "file"

    @property
    def can_concatenate(self) -> bool:
        """Whether the file system supports `concatenate`."""
        return self._fs.hasPathCapability(self._location, "fs.capability.paths.concat")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def require(self, path: str) -> str:
        """Return the fully qualified path, or raise `FileNotFoundError` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self.qualified(path)

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its URI scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str:
        """Return the local OS path for a location on a mounted disk."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory's direct children sorted by name; empty if it does not exist."""
        if not self.exists(directory):
            return []
        children = []
        for status in self._fs.listStatus(self._path(directory)):
            name = status.getPath().getName()
            children.append(FileEntry(name, f"{directory}/{name}", status.getLen()))
        return sorted(children, key=lambda entry: entry.name)

    def count_entries(self, directory: str) -> int:
        """Return the number of entries in a directory, or 0 if it does not exist."""
        return (
            len(self._fs.listStatus(self._path(directory)))
            if self.exists(directory)
            else 0
        )

    def has_match(self, directory: str, pattern: str) -> bool:
        """Return whether any name in a directory matches a glob pattern."""
        return len(self._matching(directory, pattern)) > 0

    def hidden_names(self, directory: str, pattern: str) -> list[str]:
        """List the names in a directory that match a glob pattern and begin with "_" or "."."""
        paths = (status.getPath() for status in self._matching(directory, "[_.]*"))
        return sorted(
            path.getName() for path in paths if self._glob(pattern).accept(path)
        )

    def touch(self, path: str) -> None:
        """Create an empty marker file, which cannot be left partially written."""
        self._fs.createNewFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move_file(self, source: str, target: str) -> None:
        """Move a completed file to `target`, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        rename = self._replace if self._fs.exists(target_path) else self._fs.rename
        if not rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    def concatenate(self, paths: list[str], target: str) -> None:
        """Natively concatenate `paths` into a new file `target`. All must share a directory."""
        self.touch(target)
        sources = self._array(self._path, [self._path(path) for path in paths])
        self._fs.concat(self._path(target), sources)

    def make_folder_until_exit(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def own_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named directory under `parent`."""
        directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        return ManagedFolder(
            directory, lambda: self._fs.delete(self._path(directory), True)
        )

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a staging directory in `parent`, hidden from Spark readers and deleted on exit."""
        staging_dir = self.own_folder(parent, "_work")
        try:
            yield staging_dir.path
        finally:
            staging_dir.remove()

    def _matching(self, directory: str, pattern: str):
        if not self.exists(directory):
            return []
        return self._fs.listStatus(self._path(directory), self._glob(pattern))

    def _glob(self, pattern: str):
        return getattr(self._gateway.jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)

    def _replace(self, source, destination) -> bool:
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        if self.is_mounted:
            # The generic rename below would leave the overwritten file's stale checksums behind.
            local_fs = hadoop.LocalFileSystem()
            local_fs.initialize(self._fs.getUri(), self._fs.getConf())
            return local_fs.rename(source, destination)
        rename_enum = getattr(hadoop, "Options$Rename")
        rename_options = self._array(rename_enum, [rename_enum.OVERWRITE])
        hadoop.FileUtil.rename(self._fs, source, destination, rename_options)
        return True

    def _array(self, java_class, values: list):
        array = self._gateway.new_array(java_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array
