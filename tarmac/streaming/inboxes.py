"""Streaming file sources: a landing folder for incoming files, or a stored table replayed as a stream."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.times import epoch_microsecond
from tarmac.operators.joins import union_by_name
from tarmac.session import apply_defaults, concurrently, overridden
from tarmac.sources.folders import Folder
from tarmac.sources.schemas import TABLES
from tarmac.sources.store import Store
from tarmac.sources.tables import scan_table, table_path, deduplicate_inbox_rows

BATCH_BYTES = 64 << 30

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BYTES_PER_TASK = 256 * 1024


class Inbox:
    """A landing folder for one table's incoming Parquet files."""

    deliveries = 1

    def __init__(self, spark: SparkSession, path: str, table: str):
        self.spark = apply_defaults(spark)
        self.folder = Folder(spark, path)
        self.table = table
        self.state_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))

    def stream(
        self, keep_copies: bool = False, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Read the inbox as a stream with the table's schema, deduplicating rows unless ``keep_copies`` is set.

        A backlog of files is processed in micro-batches of about ``batch_bytes``.
        """
        reader = self.spark.readStream.schema(TABLES[self.table].ddl).option(
            "maxBytesPerTrigger", batch_bytes
        )
        df = reader.parquet(self.folder.path, recursiveFileLookup=True)
        return df if keep_copies else deduplicate_inbox_rows(df, self.table)

    def arrived(self) -> DataFrame:
        """Read all rows received so far as a deduplicated batch DataFrame."""
        df = self.spark.read.schema(TABLES[self.table].ddl).parquet(
            self.folder.path, recursiveFileLookup=True
        )
        return deduplicate_inbox_rows(df, self.table)

    def deliver(self, delivery_id: int) -> None:
        """Do nothing: upstream producers write to a live inbox directly."""


class Replay(Inbox):
    """An inbox that replays a stored table in several deliveries.

    With ``in_key_order``, deliveries are range-partitioned by the table's key in ascending order. Otherwise rows are
    hash-partitioned, so they arrive arbitrarily late and duplicates are spread across deliveries.
    """

    deliveries = 3
    _area = "replay"

    def __init__(self, store: Store, table: str, in_key_order: bool = False):
        self._work = store.root / f"{self._area}/{table}"
        self._in_key_order = in_key_order
        super().__init__(store.spark, f"{self._work.path}/inbox", table)

        # Each state partition adds overhead to every micro-batch, so small tables use fewer than the session default.
        size_bytes = Folder(self.spark, table_path(store.data_dir, table)).size()
        self.state_partitions = min(
            self.state_partitions, 2 + size_bytes // _BYTES_PER_TASK
        )
        self._files_per_delivery = min(
            self.state_partitions, 1 + size_bytes // _BYTES_PER_TASK // self.deliveries
        )

        df = scan_table(self.spark, store.data_dir, table).selectExpr(
            "*", "_metadata.row_index"
        )
        (self._work / "backlog").publish(
            self._deal(df, self.deliveries * self._files_per_delivery).drop("row_index")
        )
        self.folder.make()

    def _deal(self, df: DataFrame, num_files: int) -> DataFrame:
        if self._in_key_order:
            return df.repartitionByRange(num_files, TABLES[self.table].key, "row_index")
        return df.repartition(num_files, "row_index")

    def deliver(self, delivery_id: int) -> None:
        """Atomically move a delivery's files into the inbox, unless they have already been delivered."""
        backlog_dir = self._work / "backlog"
        staging_dir = self._work / "parcel"
        target_dir = self.folder / str(delivery_id)
        if target_dir.exists():
            return
        staging_dir.make()
        for filename in backlog_dir.names():
            partition_id = int(filename.split("-")[1])
            if partition_id // self._files_per_delivery == delivery_id:
                (backlog_dir / filename).move_to(staging_dir / filename)
        staging_dir.move_to(target_dir)


class TimedReplay(Replay):
    """A replay split into deliveries by ``time_col``. ``cutoffs`` are exclusive upper bounds in epoch microseconds."""

    _area = "timed_replay"

    def __init__(self, store: Store, table: str, time_col: str, cutoffs: Sequence[int]):
        self.deliveries = len(cutoffs) + 1
        self._time = time_col
        self._cuts = list(cutoffs)
        super().__init__(store, table)

    def _deal(self, df: DataFrame, num_files: int) -> DataFrame:
        delivery_id = size(
            F.filter(lit(self._cuts), lambda cutoff: cutoff <= col("at"))
        )
        file_index = (
            delivery_id * self._files_per_delivery
            + col("row_index") % self._files_per_delivery
        )
        indexed_df = df.withColumn("at", epoch_microsecond(col(self._time))).withColumn(
            "file", file_index.cast("int")
        )
        return indexed_df.repartitionById(num_files, "file").drop("at", "file")


def create_aligned_replays(
    store: Store, time_cols: Mapping[str, str], batch_bytes: int
) -> list[Inbox]:
    """Create time-aligned replays delivering about ``batch_bytes`` at once. ``time_cols`` maps table to time column."""
    total_bytes = sum(
        Folder(store.spark, table_path(store.data_dir, table)).size()
        for table in time_cols
    )
    num_deliveries = max(Replay.deliveries, ceil(total_bytes / batch_bytes))
    event_times = union_by_name(
        scan_table(store.spark, store.data_dir, table).select(
            epoch_microsecond(col(time_col)).alias("at")
        )
        for table, time_col in time_cols.items()
    )
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    cutoffs = event_times.agg(
        percentile_approx("at", quantiles, 100 * num_deliveries)
    ).first()[0] or [0]
    return concurrently(
        store.spark,
        *(
            partial(TimedReplay, store, *table_and_col, cutoffs)
            for table_and_col in time_cols.items()
        ),
    )


def open_inbox(
    store: Store, table: str, inbox_dir: str | None, in_key_order: bool = False
) -> Inbox:
    """Open the table's live inbox in ``inbox_dir`` if given, otherwise a replay from the store's input folder."""
    return (
        Inbox(store.spark, f"{inbox_dir}/{table}", table)
        if inbox_dir
        else Replay(store, table, in_key_order)
    )


def run_until_caught_up(
    inboxes: Sequence[Inbox],
    *query_starters: Callable[[], StreamingQuery],
    all_delivered: Callable[[], None] | None = None,
) -> None:
    """After each delivery, resume a job's queries from their checkpoints, upstream first, and await termination.

    The ``all_delivered`` callback runs after the last delivery, before the queries' final run.
    """
    num_deliveries = max(inbox.deliveries for inbox in inboxes)
    for delivery_id in range(num_deliveries):
        for inbox in inboxes:
            inbox.deliver(delivery_id)
        if all_delivered and delivery_id == num_deliveries - 1:
            all_delivered()
        for start_query in query_starters:
            run_stream(inboxes, start_query)


def run_stream(
    inboxes: Sequence[Inbox], start_query: Callable[[], StreamingQuery]
) -> None:
    """Start a streaming query with as many state partitions as its inboxes need, and await termination."""
    with overridden(
        inboxes[0].spark,
        {_SHUFFLE_PARTITIONS: str(max(inbox.state_partitions for inbox in inboxes))},
    ):
        query = start_query()
    try:
        query.awaitTermination()
    finally:
        query.stop()
