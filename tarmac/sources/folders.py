"""Folder operations and atomic Parquet writes on any file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A folder on a Hadoop file system. ``folder / "name"`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute_path(self) -> str:
        """Return the fully qualified path, which the catalog and file readers resolve to the same location."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._location).getLength()

    def make(self) -> None:
        self._system.mkdirs(self._location)

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Create a temporary subfolder and delete it when the ``with`` block exits."""
        child = self / f"tarmac-temporary-{uuid.uuid4().hex}"
        child.make()
        try:
            yield child
        finally:
            self._system.delete(child._location, True)

    def move_to(self, target: "Folder") -> None:
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def draft(self) -> "Folder":
        """Return a unique, hidden sibling folder for staging writes to this one."""
        return Folder(
            self.spark,
            f"{self._location.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Recursively read all Parquet files in the folder."""
        if not self.exists():
            raise FileNotFoundError(f"No rows have been written to {self.path} yet")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def publish(self, rows: DataFrame, within: str = "") -> None:
        """Atomically write ``rows`` to this folder or its subfolder ``within``. Do nothing if this folder exists.

        The rows are written to a staging folder that is then renamed, so the write is idempotent and safe to interrupt.
        """
        if not self.exists():
            staging_folder = self.draft()
            rows.write.parquet((staging_folder / within).path)
            staging_folder.move_to(self)
