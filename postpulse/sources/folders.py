"""Helpers for folders on Hadoop-compatible file systems and for shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property, lru_cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession

from postpulse.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@lru_cache(maxsize=1)
def _path_class(jvm: JVMView) -> JavaClass:
    return jvm.org.apache.hadoop.fs.Path


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return _path_class(self.spark._jvm)(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> Folder:
        """Create the folder and its parents if they are missing."""
        self._files.mkdirs(self._location)
        return self

    def children(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def partition_values(self, name: str) -> list[str]:
        """Return the values of the `<name>=<value>` partitions, sorted lexicographically."""
        prefix = f"{name}="
        return [
            child.removeprefix(prefix)
            for child in self.children()
            if child.startswith(prefix)
        ]

    def numbered(self, name: str) -> dict[int, Folder]:
        """Return the `<name>=<number>` partition folders, keyed by number in ascending order."""
        return {
            n: self / f"{name}={n}"
            for n in sorted(map(int, self.partition_values(name)))
        }

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder. The file must not already exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to the folder. The file must not already exist."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")


class ManagedFolders:
    """Tracks folders for cleanup. Only folders created by the owner are ever deleted."""

    def __init__(self) -> None:
        self._made: dict[str, Folder] = {}
        self._inherited: dict[str, tuple[Folder, Folder]] = {}

    def add(self, folder: Folder) -> None:
        """Register a folder that the owner has just created."""
        self._made[folder.path] = folder

    def inherit(self, folder: Folder, archive: Folder) -> None:
        """Register a folder from a previous run, to be moved to `archive` when no longer needed."""
        self._inherited[folder.path] = folder, archive

    def remove_except(self, retained_paths: set[str]) -> None:
        """Delete created folders and archive inherited ones, except those in `retained_paths`."""
        for path in sorted(self._inherited.keys() - retained_paths):
            folder, archive = self._inherited.pop(path)
            if folder.exists():
                folder.rename_to(archive.create() / uuid.uuid4().hex)
        for path in sorted(self._made.keys() - retained_paths, reverse=True):
            folder = self._made.pop(path)
            folder._files.delete(folder._location, True)


_scope: ContextVar[ManagedFolders | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str, lasting: bool = False) -> Folder:
    """Create a scratch folder under `spark.checkpoint.dir`.

    That location is shared by all executors and survives executor loss. The folder is deleted when
    the enclosing `scratch_scope` exits. If there is no scope, or `lasting` is set, it is deleted
    when the Spark application ends.
    """
    folder = (
        Folder(spark, _shared_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    ).create()
    if not lasting and (scope_folders := _scope.get()):
        scope_folders.add(folder)
    else:
        folder._files.deleteOnExit(folder._location)
    return folder


def workspace_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder for a job's state and output: `path` if given, else a scratch folder."""
    return Folder(spark, path) if path else scratch_folder(spark, "workspace")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the context."""
    scope_folders = ManagedFolders()
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_folders.remove_except(set())


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_scratch_root()


@lru_cache(maxsize=1)
def _local_scratch_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='postpulse-')}"
