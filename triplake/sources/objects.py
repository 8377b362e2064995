"""Object-level storage operations: look up, list, read, write and move.

Spark scans skip empty files and names that start with ``_`` or ``.``. Queue processing and monthly
output checks need to see every object, so these operations call the file system directly.
`HadoopStore` runs them on the driver through Hadoop. `ExecutorStore` runs the same operations on the
executors through Arrow; `triplake.sources.bulk` distributes work to it.
"""

import errno
import itertools
import os
import re
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from triplake import storage

# Prefix for soft-deleted objects. The library never deletes anything under it.
RETIRED_PREFIX = "retired/"

# Splits a fully qualified URI into scheme, optional authority (host or bucket) and path.
URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(//[^/]*)?(/.*)", re.DOTALL)

_EPOCH = datetime(1970, 1, 1)
# Keys that a file system would resolve to a different path, possibly outside the root (path traversal).
_UNSAFE_KEY_PATTERN = re.compile(r"(?:\A|/)\.\.?(?:/|\Z)|\A/|//|\x00")


class StoredObject(NamedTuple):
    """File or directory metadata. Directory keys end in a slash. ``modified_at`` is UTC with millisecond precision."""

    key: str
    size: int
    modified_at: datetime

    @property
    def is_folder(self) -> bool:
        return self.key.endswith("/")


class Store(ABC):
    """Accesses objects by key relative to ``root``. Lookups tolerate missing objects; other errors propagate."""

    root: str

    @abstractmethod
    def entries(self, prefix: str) -> Iterator[StoredObject]:
        """List the direct children of the directory ``prefix`` in arbitrary order."""

    @abstractmethod
    def read(self, key: str, offset: int = 0) -> bytes:
        """Read a file from ``offset`` to the end. Raise ``FileNotFoundError`` if it does not exist."""

    @abstractmethod
    def overwrite(self, key: str, content: bytes) -> None:
        """Write a file in place. The write is not atomic, so readers may see partial content."""

    @abstractmethod
    def _status(self, name: str) -> StoredObject | None:
        """Return metadata for the file or directory ``name``, given without a trailing slash."""

    @abstractmethod
    def _rename(self, key: str, new_key: str) -> None:
        """Rename an object to ``new_key``, which must not already exist."""

    def lookup(self, key: str) -> StoredObject | None:
        """Return the file or directory at ``key``, ignoring any trailing slash."""
        return (
            None
            if _UNSAFE_KEY_PATTERN.search(key)
            else self._status(key.removesuffix("/"))
        )

    def find(self, key: str) -> StoredObject | None:
        """Return the exact match for ``key``: a directory if it ends in a slash, otherwise a file."""
        obj = self.lookup(key)
        return obj if obj and obj.key == key else None

    def skim(self, prefix: str, stat_limit: int) -> Iterator[StoredObject | str]:
        """List as `entries` does, but if each entry needs a stat call, yield only keys after ``stat_limit`` entries."""
        return self.entries(prefix)

    def walk(self, prefix: str) -> Iterator[StoredObject]:
        """Recursively yield the files and empty directories under ``prefix``, sorted by name."""
        entries = sorted(self.entries(prefix))
        if not entries:
            yield from filter(None, [self.find(prefix)])
        for entry in entries:
            yield from self.walk(entry.key) if entry.is_folder else [entry]

    def write(self, key: str, content: bytes) -> None:
        """Write to a temporary key and move it into place, so readers never see a partial file."""
        temp_key = f"{key}.{uuid.uuid4().hex}.draft"
        self.overwrite(temp_key, content)
        self.move(temp_key, key)

    def move(self, key: str, new_key: str, only_if: StoredObject | None = None) -> None:
        """Move a file or directory idempotently, doing nothing if it is missing or differs from ``only_if``.

        Any existing object at ``new_key`` is soft-deleted first.
        """
        # Check the target first, so an object just moved by a concurrent task attempt is not treated as a conflict.
        target = self.lookup(new_key)
        source = self.find(key)
        if source and only_if in (None, source):
            if target:
                self.retire(target.key)
            self._rename(key, new_key)

    def retire(self, key: str) -> None:
        self.move(key, f"{RETIRED_PREFIX}{generate_sortable_id()}/{key}")


class HadoopStore(Store):
    """A driver-side store backed by any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root).rstrip("/") + "/"
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        # Bypass Hadoop's local checksum layer, which hides some files and creates others.
        if self._files.getClass().getSimpleName().endswith("LocalFileSystem"):
            self._files = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
            self._files.initialize(
                self._path("").toUri(), spark._jsc.hadoopConfiguration()
            )

    def entries(self, prefix: str) -> Iterator[StoredObject]:
        if not self._files.exists(path := self._path(prefix)):
            return
        with suppress(FileNotFoundError), _translate_file_not_found():
            statuses = self._files.listStatusIterator(path)
            while statuses.hasNext():
                status = statuses.next()
                yield _described(prefix + status.getPath().getName(), status)

    def read(self, key: str, offset: int = 0) -> bytes:
        with _translate_file_not_found(), closing(
            self._files.open(self._path(key))
        ) as stream:
            stream.seek(offset)
            return bytes(stream.readAllBytes())

    def overwrite(self, key: str, content: bytes) -> None:
        with closing(self._files.create(self._path(key))) as stream:
            stream.write(content)

    def _status(self, name: str) -> StoredObject | None:
        # An existence check is much faster than propagating an exception from the JVM.
        if self._files.exists(path := self._path(name)):
            with suppress(FileNotFoundError), _translate_file_not_found():
                return _described(name, self._files.getFileStatus(path))
        return None

    def _rename(self, key: str, new_key: str) -> None:
        target = self._path(new_key)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path(key), target):
            raise OSError(f"Cannot move {self.root}{key} to {new_key}")

    def _path(self, key: str):
        return self._path_class(self.root + key)


class ExecutorStore(Store):
    """A PyArrow-backed store for Python workers, which cannot use Hadoop. Credentials come from their environment."""

    def __init__(self, root: str):
        self.root = root
        scheme, authority, path = URI_PATTERN.fullmatch(root).groups("//")
        self._files, base = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
        )
        self._base = base.rstrip("/") + path

    def entries(self, prefix: str) -> Iterator[StoredObject]:
        file_infos = self._files.get_file_info(
            fs.FileSelector(self._path(prefix), allow_not_found=True)
        )
        return filter(
            None,
            (self._described(prefix + info.base_name, info) for info in file_infos),
        )

    def skim(self, prefix: str, stat_limit: int) -> Iterator[StoredObject | str]:
        if not isinstance(self._files, fs.LocalFileSystem):
            yield from self.entries(prefix)
            return
        with suppress(FileNotFoundError), os.scandir(
            self._path(prefix).encode()
        ) as entries:
            keys = (
                prefix + entry.name.decode() + "/" * entry.is_dir() for entry in entries
            )
            yield from filter(None, map(self.find, itertools.islice(keys, stat_limit)))
            yield from keys

    def read(self, key: str, offset: int = 0) -> bytes:
        with self._files.open_input_file(self._path(key)) as file:
            file.seek(offset)
            return file.read()

    def overwrite(self, key: str, content: bytes) -> None:
        self._make_parent(key)
        with self._files.open_output_stream(self._path(key), compression=None) as file:
            file.write(content)

    def _status(self, name: str) -> StoredObject | None:
        try:
            return self._described(name, self._files.get_file_info(self._path(name)))
        except OSError as exc:
            if exc.errno != errno.ENAMETOOLONG:
                raise
            return None

    def _rename(self, key: str, new_key: str) -> None:
        # The parent directory almost always exists, so create it only on failure to save a call per move.
        try:
            self._files.move(self._path(key), self._path(new_key))
        except OSError:
            self._make_parent(new_key)
            self._files.move(self._path(key), self._path(new_key))

    def _make_parent(self, key: str) -> None:
        self._files.create_dir(self._path(key).rpartition("/")[0] or "/")

    def _path(self, key: str) -> str:
        return (self._base + key).removesuffix("/") or "/"

    @staticmethod
    def _described(name: str, info: fs.FileInfo) -> StoredObject | None:
        if info.type == fs.FileType.NotFound:
            return None
        return _to_stored_object(
            name,
            info.type == fs.FileType.Directory,
            info.size,
            (info.mtime_ns or 0) // 1_000_000,
        )


def generate_sortable_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{time.time_ns() // 1000}-{uuid.uuid4().hex[:16]}"


def _described(name: str, status) -> StoredObject:
    return _to_stored_object(
        name, status.isDirectory(), status.getLen(), status.getModificationTime()
    )


def _to_stored_object(
    name: str, is_folder: bool, size: int | None, mtime_ms: int
) -> StoredObject:
    key, size = (name + "/", 0) if is_folder else (name, size or 0)
    return StoredObject(key, size, _EPOCH + timedelta(milliseconds=mtime_ms))


@contextmanager
def _translate_file_not_found():
    try:
        yield
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
        raise FileNotFoundError(exc.java_exception.getMessage()) from None
