"""File operations on any file system that Spark can access. Table data never passes through this module."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_encode


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same journal version."""


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def is_hidden(name: str) -> bool:
    """Return whether `name` starts with an underscore or a dot, as marker, checksum and temporary files do."""
    return name.startswith(("_", "."))


def without_wildcards(path: str) -> str:
    """Escape glob characters such as `*` and brackets so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def to_arrow_uri(path: Column) -> Column:
    """Convert a qualified Hadoop path to a URI that tasks can open with Arrow's file systems."""
    uri = url_encode(regexp_replace(path, r"\As3[an]:", "s3:"))
    for encoded, replacement in (
        ("+", "%20"),
        ("%2F", "/"),
        ("%3A", ":"),
        ("%40", "@"),
    ):
        uri = replace(uri, lit(encoded), lit(replacement))
    return uri


class Storage:
    """Wraps a session's Hadoop file systems. Methods accept plain paths or URIs."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def _statuses(self, folder: str) -> list:
        fs, hadoop_path = self._locate(folder)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def names(self, folder: str) -> list[str]:
        """Return the sorted file and directory names directly in `folder`, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses(folder))

    def folders(self, folder: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of `folder`."""
        return sorted(
            status.getPath().getName()
            for status in self._statuses(folder)
            if status.isDirectory()
        )

    def partition_folders(self, folder: str, depth: int) -> list[str]:
        """Return the relative paths of the `name=value` partition directories `depth` levels below `folder`."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self.names(folder + parent)
                if "=" in name
            ]
        return [path.lstrip("/") for path in paths]

    def sizes(self, folder: str) -> Iterator[tuple[str, int]]:
        """Yield the relative path and size in bytes of every file under `folder`, including hidden and empty files."""
        for status in self._statuses(folder):
            name = status.getPath().getName()
            if status.isDirectory():
                yield from (
                    (f"{name}/{rel_path}", size)
                    for rel_path, size in self.sizes(f"{folder}/{name}")
                )
            else:
                yield name, status.getLen()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = posixpath.join(posixpath.dirname(path), unique_name("_draft"))
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file or directory through the driver. `target` must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(*self._locate(source), *self._locate(target), False, self._conf)


class ManagedFolders:
    """Allocates unique directory paths and restricts deletion to those directories.

    All deletes in the library go through this class, which protects other runs' data and caller-supplied paths.
    """

    def __init__(self, storage: Storage):
        self._storage = storage
        self._made: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        folder = f"{parent}/{unique_name(prefix)}"
        self._made.add(folder)
        return folder

    def owns(self, path: str) -> bool:
        return any(
            path == folder or path.startswith(f"{folder}/")
            for folder in tuple(self._made)
        )

    def discard(self, path: str) -> None:
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")
        fs, hadoop_path = self._storage._locate(path)
        fs.delete(hadoop_path, True)


class Journal:
    """An append-only log of versioned JSON entries in a directory. The latest entry is the current state."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder

    def _entry_path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Versions are contiguous, which allows an exponential search."""
        low, high = 0, 1
        while self._storage.exists(self._entry_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._storage.exists(self._entry_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int) -> dict:
        return json.loads(self._storage.read_text(self._entry_path(version)))

    def last(self) -> dict | None:
        version = self.last_number()
        return self.read(version) if version else None

    def add(self, entry: dict, version: int | None = None) -> int:
        """Append an entry. If `version` is given, fail if another writer has already committed that version."""
        version = version or self.last_number() + 1
        try:
            self._storage.write_text(
                self._entry_path(version), json.dumps(entry, indent=1, default=str)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder} was changed by another writer"
            ) from error
        return version
