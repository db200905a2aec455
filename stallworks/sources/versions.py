"""Replace a table atomically by writing to a standby directory and switching readers to it."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stallworks.sources.store import Store


class VersionedFolder:
    """A table that alternates between two directories. Version markers determine the active one.

    A write that fails at any point affects only the standby (`spare`) directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._store = Store(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() > 0

    def current(self) -> str:
        """Return the active directory for readers."""
        version = self._version()
        if not version:
            raise FileNotFoundError(f"nothing has been stored at {self._path}")
        return self._folder(version)

    def spare(self) -> str:
        """Return the standby directory for writing the next version."""
        return self._folder(self._version() + 1)

    def switch(self) -> str:
        """Commit the standby directory as the current version and return its path."""
        version = self._version() + 1
        self._store.touch(f"{self._path}/_versions/{version:06d}")
        return self._folder(version)

    def _version(self) -> int:
        return self._store.count_entries(f"{self._path}/_versions")

    def _folder(self, version: int) -> str:
        return f"{self._path}/copy-{version % 2}"
