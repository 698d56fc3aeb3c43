"""Directory and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions raised when reading a file whose write is still in progress or was interrupted.
_PARTIAL_WRITE_EXCEPTIONS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


class StoragePath:
    """A path on HDFS, an object store or the local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._file_system.makeQualified(path)
        self._is_own = False

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri_path(self) -> str:
        """Return the path without scheme and host, percent-encoded as in Spark's ``_metadata.file_path``."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"Cannot create {self}")

    def new_child(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory. Only directories created this way and their contents can be removed."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        child.make_folder()
        child._is_own = True
        return child

    def remove(self) -> None:
        if not self._is_own:
            raise PermissionError(f"{self} was not made in this run")
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def temporary_child(self, prefix: str) -> StoragePath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self.new_child(f"{prefix}-")
        self._file_system.deleteOnExit(child._path)
        return child

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a temporary subdirectory that is deleted when the ``with`` block exits."""
        child = self.temporary_child(prefix)
        try:
            yield child
        finally:
            child.remove()

    def rename(self, target: StoragePath) -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")

    def write_text(self, text: str, *, overwrite: bool = False) -> None:
        """Write a small text file. Raise ``FileExistsError`` if it exists, unless ``overwrite`` is set."""
        if not overwrite and self.exists():
            raise FileExistsError(str(self))
        stream = self._file_system.create(self._path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class JsonStateStore:
    """A single-writer, multi-reader store for small JSON state that needs no directory listings or renames.

    Versions alternate between two files, so the previous version stays intact if a write is interrupted.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self._slots = [folder / f"_state-{slot}.json" for slot in range(2)]

    def read(self) -> dict | None:
        return self._latest()[1]

    def write(self, state: dict) -> None:
        version = self._latest()[0] + 1
        self._slots[version % 2].write_text(
            json.dumps([version, state]), overwrite=True
        )

    def _latest(self) -> tuple[int, dict | None]:
        return max(
            map(self._held_by, self._slots),
            key=lambda versioned_state: versioned_state[0],
        )

    @staticmethod
    def _held_by(slot: StoragePath) -> tuple[int, dict | None]:
        try:
            return json.loads(slot.read_text()) if slot.exists() else (0, None)
        except json.JSONDecodeError:
            return 0, None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                not in _PARTIAL_WRITE_EXCEPTIONS
            ):
                raise
            return 0, None
