"""Directory operations and atomic directory writes on a Hadoop file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a file system with atomic renames, such as HDFS, ABFS or a local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not a plain file name")
        return Folder(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves identically on every node."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names, excluding hidden files and uncommitted writes."""
        if not self.exists():
            return []
        # Join the paths in the JVM in a single call to avoid Py4J round trips for each entry.
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        entries = self._java("commons.collections4.IteratorUtils").getIterator(paths)
        listing = self._java("commons.lang3.StringUtils").join(entries, "\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def read_json(self, name: str) -> Any:
        with closing(self._file_system.open((self / name)._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, value: Any) -> None:
        with closing(self._file_system.create((self / name)._path, False)) as stream:
            stream.write(json.dumps(value, indent=2).encode())

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a unique hidden staging path in this directory and delete it recursively on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._path, True)

    @contextmanager
    def create(self) -> Iterator["Folder"]:
        """Yield a hidden staging directory and atomically rename it to this path if the block succeeds.

        Raises FileExistsError if this path already exists or a concurrent writer commits first.
        """
        if self.exists():
            raise FileExistsError(f"{self.uri} already exists")
        with Folder(
            self.spark, self._path.getParent().toString()
        ).scratch() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self)

    def move_to(self, target: "Folder") -> None:
        moved = not target.exists() and self._file_system.rename(
            self._path, target._path
        )
        # If the target was created concurrently, Hadoop nests the source inside it instead of failing.
        nested_dir = target / self.name
        if moved and nested_dir.exists():
            self._file_system.rename(nested_dir._path, self._path)
            moved = False
        if not moved:
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"could not move {self.uri} to {target.uri}")

    def _java(self, apache_class: str) -> Any:
        return getattr(self.spark.sparkContext._jvm, f"org.apache.{apache_class}")

    @cached_property
    def _path(self) -> Any:
        return self._java("hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
