"""Snapshots of flights, bookings and passengers partitioned by flight date, the last two bucketed by booking number.

    VERSION-BUCKETS/flights/flight_date=D/
    VERSION-BUCKETS/bookings/flight_date=D/               one sorted file per bucket, plus one for its newest rows
    VERSION-BUCKETS/passengers/flight_date=D/crowded=C/   same layout as bookings
    VERSION-BUCKETS/contents/                             one metadata row listing included parts and reused partitions

Partition pruning limits a single-day read to that day's files, and matching buckets let passengers join to bookings
without a shuffle. A bucket cannot be split, so passengers of skewed (``crowded``) bookings are stored separately and
use a regular join. Spark only supports bucketing through its catalog, so the folders are registered as external tables
while in use.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tarmac.operators.joins import (
    broadcast_if_small,
    lookup,
    prefilter_by_batch,
    union_by_name,
)
from tarmac.session import concurrently, overridden
from tarmac.sources.folders import Folder
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.scratch import materialize, materialize_counted, temporary_scratch
from tarmac.sources.tables import Tables

PARTITION_COLUMNS = {
    "flights": {"flight_date": "date"},
    "bookings": {"flight_date": "date"},
    "passengers": {"flight_date": "date", "crowded": "boolean"},
}

# Target passenger rows per bucket across all dates, and the row count above which a booking is skewed. A query over all
# dates sorts a whole bucket and its bookings in one task, which takes about 100 bytes per passenger row.
ROWS_PER_BUCKET = 2_000_000
SKEW_THRESHOLD_ROWS = 100_000

# Hash groups of bookings per bucket for skew detection, chosen so a typical group is well below the skew threshold.
_GROUPS_PER_BUCKET = 256

_BUCKET_KEY = "booking_number"

# Force bucketed scans. By default, Spark reads one bucket per task only if a join or an aggregation follows.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}

# Spark's placeholder for null in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionNames = dict[str, set[str]]


@dataclass(frozen=True)
class Contents:
    """Metadata for one snapshot version.

    ``parts`` maps each store table to the parts included in the snapshot. ``borrowed`` maps each earlier version that
    is still referenced to the date partitions reused from it.
    """

    passenger_rows: int = 0
    parts: PartitionNames = field(default_factory=dict)
    borrowed: PartitionNames = field(default_factory=dict)

    def write(self, folder: Folder) -> None:
        map_type = pa.map_(pa.string(), pa.list_(pa.string()))
        map_columns = (
            [{key: sorted(names) for key, names in mapping.items()}]
            for mapping in (self.parts, self.borrowed)
        )
        row = pa.table(
            [
                [self.passenger_rows],
                *(pa.array(column, map_type) for column in map_columns),
            ],
            list(vars(self)),
        )
        folder.spark.createDataFrame(row).write.parquet(folder.path)

    @classmethod
    def read(cls, folder: Folder) -> "Contents":
        if not folder.exists():
            return cls()
        passenger_rows, *mappings = folder.read().first()
        return cls(
            passenger_rows,
            *(
                {key: set(names) for key, names in mapping.items()}
                for mapping in mappings
            ),
        )


class DayFiles:
    """An immutable, date-partitioned snapshot of flights, bookings and passengers."""

    def __init__(self, root: Folder, version: str):
        self.spark = root.spark
        self.root = root
        self.folder = root / version
        self.buckets = int(version.partition("-")[2])

    @classmethod
    def latest(cls, root: Folder) -> "DayFiles | None":
        versions = root.names()
        return cls(root, versions[-1]) if versions else None

    @staticmethod
    def write(
        root: Folder,
        tables: Tables,
        bucket_rows: int = ROWS_PER_BUCKET,
        crowd_rows: int = SKEW_THRESHOLD_ROWS,
        parts: PartitionNames | None = None,
    ) -> "DayFiles":
        """Atomically publish the tables as the next version. Rows without a known date go to the null partition."""
        contents = Contents(tables.passengers.count(), parts or {})
        buckets = compute_bucket_count(root.spark, contents.passenger_rows, bucket_rows)
        bookings = _with_flight_date(tables.bookings, tables.flights, "flight_code")
        flagged_passengers = _with_skew_flag(
            tables.passengers,
            _find_skewed_bookings(tables.passengers, crowd_rows, buckets),
        )

        # For most passengers, a single shuffle serves both the join to bookings and the bucketed write.
        is_skewed_or_null = col("crowded") | isnull(_BUCKET_KEY)
        booking_dates = (
            bookings.select(_BUCKET_KEY, "flight_date")
            .repartition(buckets, _BUCKET_KEY)
            .hint("merge")
        )
        passengers = (
            flagged_passengers.where(~is_skewed_or_null)
            .repartition(buckets, _BUCKET_KEY)
            .join(booking_dates, _BUCKET_KEY, "left")
        )
        if not (
            skewed_or_null_rows := flagged_passengers.where(is_skewed_or_null)
        ).isEmpty():
            passengers = union_by_name(
                [
                    passengers,
                    _repartition_by_date_and_bucket(
                        _with_flight_date(skewed_or_null_rows, bookings, _BUCKET_KEY),
                        buckets,
                    ),
                ]
            )
        rows = {
            "flights": tables.flights,
            "bookings": _repartition_by_date_and_bucket(bookings, buckets),
            "passengers": passengers,
        }
        # Otherwise the join would use the session's shuffle partition count and each task would write to every bucket.
        with overridden(root.spark, {"spark.sql.shuffle.partitions": str(buckets)}):
            return _publish_version(root, rows, contents, buckets)

    def add(
        self,
        new_rows: Mapping[str, DataFrame],
        crowd_rows: int = SKEW_THRESHOLD_ROWS,
        parts: PartitionNames | None = None,
    ) -> "DayFiles":
        """Publish the next version with ``new_rows`` appended to each table, reusing all unchanged date partitions.

        A new flight or booking also backfills the date of its child rows in the null partition. In unchanged
        partitions, only flight and booking keys are scanned and no passengers are read. Existing rows in changed
        partitions are copied within their buckets, without a shuffle.
        """
        with temporary_scratch(self.spark):
            pending_rows = self._date_loose_rows(new_rows)
            pending_dates = union_by_name(
                rows.select("flight_date", "is_new") for rows in pending_rows.values()
            )
            target_partitions = (
                pending_dates.where("is_new OR flight_date IS NOT NULL")
                .select(date_partition_name(), "is_new")
                .distinct()
                .collect()
            )
            changed_days = {day for day, _ in target_partitions} | {
                f"flight_date={_NULL_PARTITION}"
                for _, is_new in target_partitions
                if not is_new
            }

            days_by_version = self.contents.borrowed | {
                self.folder.name: self.own_days()
            }
            reused_days = {
                version: days - changed_days
                for version, days in days_by_version.items()
                if days - changed_days
            }
            contents = Contents(
                self.contents.passenger_rows + new_rows["passengers"].count(),
                parts or {},
                reused_days,
            )
            with self._with_loose_rows(pending_rows, changed_days, crowd_rows) as rows:
                return _publish_version(self.root, rows, contents, self.buckets)

    @contextmanager
    def _with_loose_rows(
        self, pending_rows: dict[str, DataFrame], days: set[str], crowd_rows: int
    ) -> Iterator[dict]:
        """Yield each table's existing and pending rows for the given date partitions. Write them inside the block."""
        pending_rows = {
            table: rows.drop("is_new").where(date_partition_name().isin(days))
            for table, rows in pending_rows.items()
        }
        should_copy = matches_flight_date(None) & date_partition_name().isin(days)
        existing_passengers = self.read("passengers").where(should_copy)
        skewed_bookings = _find_skewed_bookings(
            union_by_name([existing_passengers, pending_rows["passengers"]]),
            crowd_rows,
            self.buckets,
        )
        repartitioned_passengers = _repartition_by_date_and_bucket(
            _with_skew_flag(
                union_by_name(
                    [existing_passengers.where("crowded"), pending_rows["passengers"]]
                ),
                skewed_bookings,
            ),
            self.buckets,
        )
        with (
            overridden(self.spark, _BUCKETED_SCAN_CONF),
            self._in_buckets("bookings") as bookings,
            self._in_buckets("passengers") as passengers,
        ):
            yield {
                "flights": union_by_name(
                    [self.read("flights").where(should_copy), pending_rows["flights"]]
                ),
                "bookings": union_by_name(
                    [
                        bookings.where(should_copy),
                        _repartition_by_date_and_bucket(
                            pending_rows["bookings"], self.buckets
                        ),
                    ]
                ),
                "passengers": union_by_name(
                    [
                        _with_skew_flag(
                            passengers.where(should_copy & ~col("crowded")),
                            skewed_bookings,
                        ),
                        repartitioned_passengers,
                    ]
                ),
            }

    def _date_loose_rows(
        self, new_rows: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return each table's new and previously undated rows, with ``flight_date`` resolved where possible."""
        pending_rows = {}
        for table in PARTITION_COLUMNS:
            undated = (
                self.read(table)
                .where("flight_date IS NULL")
                .withColumn("is_new", lit(False))
            )
            pending_rows[table] = union_by_name(
                [undated, new_rows[table].withColumn("is_new", lit(True))]
            )
        for table, parent in (("bookings", "flights"), ("passengers", "bookings")):
            key = STORED_TABLES[parent].key
            rows = pending_rows[table]
            parents = union_by_name([self.read(parent), pending_rows[parent]]).where(
                matches_flight_date(None)
            )
            pending_rows[table] = materialize(
                _with_flight_date(
                    rows, prefilter_by_batch(parents, rows, rows.count(), [key]), key
                )
            )
        return pending_rows

    @cached_property
    def contents(self) -> Contents:
        return Contents.read(self.folder / "contents")

    def own_days(self) -> set[str]:
        """Return the folder names of the date partitions written by this version."""
        return {
            day for table in PARTITION_COLUMNS for day in (self.folder / table).names()
        }

    def read(self, table: str) -> DataFrame:
        """Read a table from the snapshot, including ``flight_date``. Filtering on that column prunes partitions."""
        dfs = [
            self.spark.read.schema(_build_schema_ddl(table)).parquet(
                (self.folder / table).path
            )
        ]
        for table_folder, days in self._borrowed_days(table):
            reader = self.spark.read.schema(_build_schema_ddl(table)).option(
                "basePath", table_folder.path
            )
            dfs.append(reader.parquet(*(f"{table_folder.path}/{day}" for day in days)))
        return union_by_name(dfs)

    @contextmanager
    def seats_held(self, day: date | None = None) -> Iterator[DataFrame]:
        """Yield passengers' ``flight_code`` and ``seat_id`` for one day or all days. Valid only inside the block."""

        def join_bookings(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
            return passengers.join(
                bookings.where(matches_flight_date(day)), _BUCKET_KEY
            ).select("flight_code", "seat_id")

        skewed_passengers = (
            self.read("passengers")
            .where(matches_flight_date(day) & col("crowded"))
            .select(_BUCKET_KEY, "seat_id")
        )
        with (
            self._in_buckets("bookings") as bookings,
            self._in_buckets("passengers") as passengers,
        ):
            non_skewed_seats = join_bookings(
                passengers.where(matches_flight_date(day) & ~col("crowded")), bookings
            )
            yield (
                non_skewed_seats
                if skewed_passengers.isEmpty()
                else non_skewed_seats.union(
                    join_bookings(skewed_passengers.distinct(), bookings)
                )
            )

    @contextmanager
    def _in_buckets(self, table: str) -> Iterator[DataFrame]:
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({_build_schema_ddl(table)}) USING parquet PARTITIONED BY ({", ".join(PARTITION_COLUMNS[table])})
                CLUSTERED BY ({_BUCKET_KEY}) SORTED BY ({_BUCKET_KEY}) INTO {self.buckets} BUCKETS
                LOCATION {_quote_path(self.folder / table)}"""
            )
            self.spark.catalog.recoverPartitions(name)
            if partition_clauses := " ".join(self._borrowed_partitions(table)):
                self.spark.sql(f"ALTER TABLE {name} ADD {partition_clauses}")
            yield self.spark.table(name)

    def _borrowed_partitions(self, table: str) -> Iterator[str]:
        """Yield a ``PARTITION ... LOCATION`` clause per dated, non-skewed partition reused from earlier versions."""
        for table_folder, days in self._borrowed_days(table):
            for day in days:
                if (date_value := day.partition("=")[2]) != _NULL_PARTITION:
                    subpartitions = (
                        ["crowded=false"]
                        if "crowded" in PARTITION_COLUMNS[table]
                        else []
                    )
                    partition_spec = ", ".join(
                        [f"flight_date='{date_value}'", *subpartitions]
                    )
                    if (
                        folder := table_folder / "/".join([day, *subpartitions])
                    ).exists():
                        yield f"PARTITION ({partition_spec}) LOCATION {_quote_path(folder)}"

    def _borrowed_days(self, table: str) -> Iterator[tuple[Folder, list[str]]]:
        """Yield the table's folder in each earlier version, with the date partitions reused from it."""
        for version, days in self.contents.borrowed.items():
            table_folder = self.root / f"{version}/{table}"
            if reused_days := [day for day in table_folder.names() if day in days]:
                yield table_folder, reused_days


def matches_flight_date(day: date | None) -> Column:
    """Return a predicate that ``flight_date`` equals ``day``, or is not null if ``day`` is ``None``."""
    return isnotnull("flight_date") if day is None else col("flight_date") == day


def date_partition_name() -> Column:
    """Return the partition folder name for a row's ``flight_date``."""
    return concat(
        lit("flight_date="),
        coalesce(col("flight_date").cast("string"), lit(_NULL_PARTITION)),
    )


def compute_bucket_count(
    spark: SparkSession, passenger_rows: int, bucket_rows: int = ROWS_PER_BUCKET
) -> int:
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(ceil(passenger_rows / bucket_rows), 2), max_buckets)


def _with_flight_date(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    return lookup(rows.drop("flight_date"), parents.select(key, "flight_date"), key)


def _find_skewed_bookings(
    passengers: DataFrame, crowd_rows: int, buckets: int
) -> DataFrame:
    """Return the bookings with more than ``crowd_rows`` passengers.

    Aggregating every booking would exhaust task memory. Rows are therefore counted per hash group first, then per
    booking only in the groups that exceed the threshold.
    """
    hash_group = pmod(xxhash64(_BUCKET_KEY), lit(buckets * _GROUPS_PER_BUCKET)).alias(
        "group"
    )
    keys = passengers.where(isnotnull(_BUCKET_KEY)).select(_BUCKET_KEY, hash_group)
    large_groups, large_group_count = materialize_counted(
        keys.groupBy("group").count().where(col("count") > crowd_rows)
    )
    candidates = (
        keys.join(
            broadcast_if_small(large_groups, large_group_count), "group", "left_semi"
        )
        if large_group_count
        else keys.where("false")
    )
    skewed_bookings = (
        candidates.groupBy(_BUCKET_KEY)
        .agg((count("*") > crowd_rows).alias("crowded"))
        .where("crowded")
    )
    return broadcast_if_small(*materialize_counted(skewed_bookings))


def _with_skew_flag(passengers: DataFrame, skewed_bookings: DataFrame) -> DataFrame:
    return (
        passengers.drop("crowded")
        .join(skewed_bookings, _BUCKET_KEY, "left")
        .fillna(False, "crowded")
    )


def _repartition_by_date_and_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Rebalance by date and bucket so that each pair is written as one file, unless it is too large for one task."""
    bucket = pmod(F.hash(_BUCKET_KEY), lit(buckets))
    return (
        rows.withColumn("bucket", bucket)
        .hint("rebalance", "flight_date", "bucket")
        .drop("bucket")
    )


def _publish_version(
    root: Folder, rows: dict[str, DataFrame], contents: Contents, buckets: int
) -> DayFiles:
    """Write each table's ``rows`` partitioned by date, and atomically publish them as the next version."""
    version_number = (
        max((int(name.partition("-")[0]) for name in root.names()), default=0) + 1
    )
    version_folder = root / f"{version_number:06d}-{buckets}"
    staging_folder = version_folder.draft()
    flights_writer = (
        rows["flights"]
        .hint("rebalance", "flight_date")
        .write.partitionBy("flight_date")
    )
    concurrently(
        root.spark,
        partial(flights_writer.parquet, (staging_folder / "flights").path),
        partial(_write_buckets, rows["bookings"], staging_folder, "bookings", buckets),
        partial(
            _write_buckets, rows["passengers"], staging_folder, "passengers", buckets
        ),
        partial(contents.write, staging_folder / "contents"),
    )
    staging_folder.move_to(version_folder)
    return DayFiles(root, version_folder.name)


def _quote_path(folder: Folder) -> str:
    return "'" + folder.absolute_path().replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_schema_ddl(table: str) -> str:
    return ", ".join(
        map(
            " ".join,
            {**STORED_TABLES[table].columns, **PARTITION_COLUMNS[table]}.items(),
        )
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table from the catalog on exit. Its external data files are kept."""
    name = f"tarmac_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _write_buckets(rows: DataFrame, folder: Folder, table: str, buckets: int) -> None:
    """Write a partitioned, bucketed table. Each task writes one file per partition and bucket it has rows for."""
    writer = rows.select(
        *STORED_TABLES[table].columns, *PARTITION_COLUMNS[table]
    ).write.partitionBy(*PARTITION_COLUMNS[table])
    with _temporary_table_name(folder.spark) as name:
        writer = writer.bucketBy(buckets, _BUCKET_KEY).sortBy(_BUCKET_KEY)
        writer.saveAsTable(
            name, "parquet", path=(folder / table).absolute_path(), compression="zstd"
        )
