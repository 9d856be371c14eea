"""The output store that load jobs append to.

All data is stored as plain Parquet::

    tables/TABLE/VERSION/LOAD/     rows appended by one load; the highest version is current
    quarantine/JOB/VERSION/LOAD/   rejected rows with their reasons; a retry creates a new version
    pending/JOB/LOAD/              validation results for every input row, while the load is being written
    journal/JOB/LOAD/              the same validation results, once the load has committed
    archive/TABLE/run=N/month=M/   rows archived when version N of the table was created
    retired/TABLE/                 keys of rows that were deleted without being archived
    by_date/VERSION-BUCKETS/       flights, bookings and passengers, partitioned by flight date
    answers/LOAD/                  seat search results
    streams/JOB/                   a streaming job's checkpoints and output tables

Data is never overwritten or deleted. A store assumes a single writer and atomic folder renames.
"""

import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.operators.joins import union_by_name
from tarmac.session import concurrently, overridden
from tarmac.sources.folders import Folder
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.scratch import create_scratch_folder
from tarmac.sources.tables import Tables, conform_to_schema

_ARCHIVED = "_archived"

# Month partitions a task writes concurrently before falling back to a sort. Each writer buffers one row group.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_ROW_GROUP_BYTES = 32 << 20

# The table part that represents the input folder's rows, whether or not they have been copied yet.
_COPY = "copy"
_INPUT_PART = f"{1:06d}/{_COPY}"


class Store(Tables):
    """A writable copy of the tables in ``data_dir``, stored in ``store_dir`` or, by default, a new scratch folder.

    Tables are copy-on-write: until its first write, a table is read from ``data_dir``, which is never modified.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        super().__init__(spark, data_dir)
        self.root = (
            Folder(spark, store_dir)
            if store_dir
            else create_scratch_folder(spark, "store")
        )
        self._copying = {table: Lock() for table in STORED_TABLES}

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. A load becomes visible in all of its tables atomically on commit."""
        version = self._current_version(table)
        if version is None:
            return super().read(table)
        return self.read_parts(
            table, self.parts(table) if self.pending_loads() else [version.name]
        )

    def parts(self, table: str) -> list[str]:
        """List the committed parts of the table's current version as ``VERSION/LOAD``. Parts are immutable."""
        version = self._current_version(table)
        if version is None:
            return [_INPUT_PART]
        pending_labels = {
            load_label(job, load_id) for job, load_id in self.pending_loads()
        }
        return [
            f"{version.name}/{label}"
            for label in version.names()
            if label not in pending_labels
        ]

    def read_parts(self, table: str, parts: Iterable[str]) -> DataFrame:
        """Read the given parts of a table, which must already have been written to the store."""
        paths = (f"{self.root.path}/tables/{table}/{part}" for part in parts)
        return self.spark.read.schema(STORED_TABLES[table].ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def with_retired(self, table: str) -> DataFrame:
        """Return the table plus a key-only tombstone row for each archived or deleted key.

        Key validation and generation use these rows so that a key is never reused. All other rules ignore nulls,
        so they only see the live rows.
        """
        self.file_archived(table)
        dfs = [self.read(table)]
        key = STORED_TABLES[table].key
        if (self.root / f"archive/{table}").names():
            dfs.append(self.archive(table).select(key))
        if (retired_dir := self.root / f"retired/{table}").names():
            dfs.append(retired_dir.read(dfs[0].select(key).schema))
        return union_by_name(dfs)

    def retire_keys(self, table: str, rows_to_delete: DataFrame) -> None:
        """Record the keys of rows being permanently deleted. Call this before deleting them; it is safe to retry."""
        (self.root / f"retired/{table}/{uuid.uuid4().hex}").publish(
            rows_to_delete.select(STORED_TABLES[table].key)
        )

    def create_table(self, table: str) -> None:
        """Create an empty table with its schema. Raises ``FileExistsError`` if it already exists in the store."""
        if self._current_version(table) is not None:
            raise FileExistsError(f"Table {table} exists in {self.root.path}")
        self.replace_rows(
            table, self.spark.sql(f"SELECT {_typed_nulls(table)} WHERE false")
        )

    def copy_tables(self, *tables: str) -> None:
        """Copy the given tables from the input folder, skipping any that are already in the store."""
        concurrently(
            self.spark, *(partial(self._copy_table, table) for table in tables)
        )

    def append_rows(self, table: str, rows: DataFrame, label: str) -> None:
        """Append rows, matching columns by name and casting them to the table's schema. Idempotent per label."""
        self._copy_table(table)
        (self._current_version(table) / label).publish(conform_to_schema(rows, table))

    def replace_rows(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` as the table's next version. They may be derived from the current version."""
        self._next_version(table).publish(conform_to_schema(rows, table), within="base")

    def archive_rows(self, tables: Mapping[str, DataFrame]) -> None:
        """Archive each table's rows with a non-null ``month`` and write the rest as its next version.

        The tables are written concurrently and published in order. A single rename commits a table's archived and
        live rows together, so an interruption cannot lose or duplicate rows.
        """
        versions = {table: self._next_version(table) for table in tables}
        dfs = {
            table: tables[table].select(*STORED_TABLES[table].columns, "month")
            for table in tables
        }
        with overridden(self.spark, _CONCURRENT_WRITER_CONF):
            staging_dirs = concurrently(
                self.spark,
                *(
                    partial(_write_split_draft, dfs[table], versions[table])
                    for table in tables
                ),
            )
        for table, staging_dir in zip(tables, staging_dirs, strict=True):
            staging_dir.move_to(versions[table])
            self.file_archived(table)

    def file_archived(self, table: str) -> None:
        """Move a table's archived partitions to the archive folder, including any left by an interrupted run."""
        table_dir = self.root / f"tables/{table}"
        for version in table_dir.names():
            if (archived_dir := table_dir / f"{version}/{_ARCHIVED}").exists():
                archived_dir.move_to(self.root / f"archive/{table}/run={version}")

    def archive(self, table: str) -> DataFrame:
        """Read a table's archived rows with their ``month``. Filtering on that column prunes partitions."""
        archive_dir = self.root / f"archive/{table}"
        archive_dir.make()
        return (
            self.spark.read.schema(f"{STORED_TABLES[table].ddl}, run int, month string")
            .parquet(archive_dir.path)
            .drop("run")
        )

    def journal(self, job: str, schema: StructType | None = None) -> DataFrame:
        """Read the validation results of all of a job's committed loads, including retries."""
        return (self.root / f"journal/{job}").read(schema)

    def has_journal(self, job: str) -> bool:
        return bool((self.root / f"journal/{job}").names())

    def quarantine(self, job: str) -> DataFrame:
        """Read a job's rejected rows that have not been recovered by a retry."""
        return self.quarantine_folder(job).read()

    def quarantine_version(self, job: str) -> int:
        return max(map(int, (self.root / f"quarantine/{job}").names()), default=1)

    def quarantine_folder(self, job: str, version: int | None = None) -> Folder:
        return (
            self.root
            / f"quarantine/{job}/{version or self.quarantine_version(job):06d}"
        )

    def has_quarantine(self, job: str) -> bool:
        return (self.root / f"quarantine/{job}").exists()

    def pending_loads(self) -> list[tuple[str, str]]:
        """Return the job and load ID of each load that has been validated but not yet committed."""
        pending_dir = self.root / "pending"
        return [
            (job, load_id)
            for job in pending_dir.names()
            for load_id in (pending_dir / job).names()
        ]

    def require_no_pending_loads(self) -> None:
        """Raise ``RuntimeError`` if an interrupted load has rows and keys that are not yet visible in the tables."""
        if pending := self.pending_loads():
            raise RuntimeError(f"Unfinished loads have to be resumed first: {pending}")

    def _copy_table(self, table: str) -> None:
        with self._copying[table]:
            if self._current_version(table) is None:
                self._next_version(table).publish(
                    conform_to_schema(super().read(table), table), within=_COPY
                )

    def _next_version(self, table: str) -> Folder:
        table_dir = self.root / f"tables/{table}"
        return table_dir / f"{max(map(int, table_dir.names()), default=0) + 1:06d}"

    def _current_version(self, table: str) -> Folder | None:
        table_dir = self.root / f"tables/{table}"
        versions = table_dir.names()
        return table_dir / versions[-1] if versions else None


def load_label(job: str, load_id: str) -> str:
    """Return the label that identifies a load's append to a table."""
    return f"{job}-{load_id}"


def _write_split_draft(rows: DataFrame, version: Folder) -> Folder:
    """Stage a version and return its staging folder. Rows with a null ``month`` stay live; the rest are archived."""
    staging_dir = version.draft()
    writer = (
        rows.fillna("none", "month")
        .write.partitionBy("month")
        .option("parquet.block.size", _ROW_GROUP_BYTES)
    )
    writer.parquet((staging_dir / _ARCHIVED).path)
    if (live_partition := staging_dir / f"{_ARCHIVED}/month=none").exists():
        live_partition.move_to(staging_dir / "base")
    else:
        (staging_dir / "base").make()
    return staging_dir


def _typed_nulls(table: str) -> str:
    return ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in STORED_TABLES[table].columns.items()
    )
