"""Path utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @property
    def sql_literal(self) -> str:
        return "'" + self.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def absolute(self) -> Location:
        return Location(self.spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[Location]:
        """List entries sorted by name, skipping those that start with ``_`` or ``.`` as Spark does."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> Location:
        self._files.mkdirs(self._path)
        return self

    def move_to(self, target: Location) -> None:
        """Atomically rename this path to ``target``, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a new hidden staging path in this folder, to be written and then moved into place.

        Anything left at the staging path is deleted on exit.
        """
        staging = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            staging.remove()

    def remove(self) -> None:
        """Delete the file or folder recursively. Use only on paths created by the current run."""
        self._files.delete(self._path, True)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with version subfolders ``v1``, ``v2``, ..., of which the highest is current."""

    folder: Location

    def _numbers(self) -> list[int]:
        names = (child.name for child in self.folder.children())
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def current(self) -> Location:
        """Return the location of the current version, or of ``v1`` if none exists yet."""
        return self.folder / f"v{max(self._numbers(), default=1)}"

    def next(self) -> Location:
        return self.folder / f"v{max(self._numbers(), default=0) + 1}"

    def superseded(self) -> list[Location]:
        """List previous versions and the folders retired from any version."""
        return [self.folder / f"v{number}" for number in self._numbers()[:-1]] + (
            self.folder / "_retired"
        ).children()

    def retire(self, subfolder: Location) -> Location:
        """Move a subfolder of the current version to ``_retired`` and return its new location."""
        retired_folder = (
            self.folder / "_retired" / f"{uuid.uuid4().hex[:8]}-{subfolder.name}"
        )
        subfolder.move_to(retired_folder)
        return retired_folder
