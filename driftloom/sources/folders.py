"""Basic file operations within a folder on any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from driftloom.scratch import resolve_hadoop_path

ARCHIVE_DIR = "_earlier"


class ManagedFolder:
    """A folder accessed by relative path. An instance can only delete entries that it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files, hadoop_path = resolve_hadoop_path(spark, path)
        self._root = self._files.makeQualified(hadoop_path)
        self._made: set[str] = set()

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        prefix_length = len(self._root.toString()) + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return [match.getPath().toString()[prefix_length:] for match in matches]

    def holds(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def read(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(staging_name, name)
        self._made.add(name)

    def make(self, name: str) -> str:
        """Create a new subfolder and return its name."""
        self._refuse_existing(name)
        self._files.mkdirs(self._at(name))
        self._made.add(name)
        return name

    def reveal(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        self._refuse_existing(target)
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {self._at(target).toString()}")

    def archive(self, name: str) -> None:
        """Move an entry to ``_earlier/<time>/<name>``, which readers of the folder ignore."""
        archive_dir = (
            f"{ARCHIVE_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self._files.mkdirs(self._at(archive_dir))
        self.reveal(name, f"{archive_dir}/{name}")

    def discard_all_but(self, retained: Collection[str]) -> None:
        """Delete entries this instance created, except ``retained`` and their direct parents."""
        for name in self._made - {
            *retained,
            *(path.rpartition("/")[0] for path in retained),
        }:
            self._files.delete(self._at(name), True)
            self._made.remove(name)

    def _refuse_existing(self, name: str) -> None:
        if self.holds(name):
            raise FileExistsError(
                f"another writer has made {self._at(name).toString()}"
            )

    def _at(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
