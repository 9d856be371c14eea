"""Idempotent streaming sinks. Spark may replay a micro-batch, but each sink stores it only once.

``trigger`` holds the keyword arguments for ``DataStreamWriter.trigger``. By default a query processes all available
data and stops; ``{"processingTime": "1 minute"}`` keeps it running.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.sources.folders import Folder
from tarmac.sources.loads import LoadJob
from tarmac.sources.scratch import materialize, temporary_scratch
from tarmac.sources.store import Store

Trigger = Mapping[str, bool | str]

AVAILABLE_NOW: Trigger = {"availableNow": True}


def for_each_batch(
    stream: DataFrame,
    checkpoint_dir: Folder,
    batch_handler: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` with each micro-batch and its ID.

    The batch is materialized and read back in the caller's session. It can then be reused without recomputing
    stateful operators, and can use adaptive query execution, which Spark disables for stateful streams.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            batch_handler(materialize(batch_df, spark), batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint_dir.path)
    )
    return writer.foreachBatch(process_batch).start()


def load_continuously(
    job: LoadJob, offered: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Run a load job on each micro-batch, validating it against the data stored by earlier batches.

    The job's journal detects redelivered rows, so the stream itself is stateless.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.run(store, batch_df.dropDuplicates([job.key]), f"batch-{batch_id:09d}")

    writer = offered.writeStream.trigger(**trigger).foreachBatch(load_batch)
    return writer.option(
        "checkpointLocation", f"{store.root.path}/streams/{job.name}/progress"
    ).start()


def append_to_folder(
    stream: DataFrame, output: Folder, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream as Parquet to the ``rows`` subfolder of ``output``."""
    writer = stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{output.path}/progress"
    )
    return writer.start(f"{output.path}/rows", "parquet")


def read_appended(output: Folder, schema: StructType) -> DataFrame:
    """Read the rows committed by ``append_to_folder``."""
    return output.spark.read.schema(schema).parquet(f"{output.path}/rows")


def stream_appended(output: Folder, schema: StructType) -> DataFrame:
    """Stream the rows committed by ``append_to_folder``. Start the writing query first."""
    (output / "rows").make()
    return output.spark.readStream.schema(schema).parquet(f"{output.path}/rows")


class UpsertTable:
    """A merge-on-read Parquet table in which each upsert replaces all rows for the keys it contains.

    An upsert writes only its own rows, as a numbered version, and readers select the latest version of each key.
    After ``compact_after`` versions, the next upsert compacts the table into a full snapshot that readers start from.
    """

    def __init__(self, folder: Folder, key: Sequence[str], compact_after: int = 20):
        self.folder = folder
        self.key = list(key)
        self.compact_after = compact_after

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Write ``updates_df`` as ``version``. Do nothing if the table is already at that version or later."""
        live_versions = self._live_versions()
        if live_versions and int(live_versions[-1].partition("-")[0]) >= version:
            return
        updates_df = updates_df.withColumn("_version", lit(version).cast("bigint"))
        if len(live_versions) >= self.compact_after:
            (self.folder / f"{version:09d}-whole").publish(
                self._latest(self._scan(live_versions).unionByName(updates_df))
            )
        else:
            (self.folder / f"{version:09d}-changes").publish(updates_df)

    def read(self) -> DataFrame:
        return self._latest(self._scan(self._live_versions())).drop("_version")

    def _live_versions(self) -> list[str]:
        names = self.folder.names()
        return names[
            max(
                (index for index, name in enumerate(names) if name.endswith("-whole")),
                default=0,
            ) :
        ]

    def _scan(self, versions: list[str]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(
                f"No rows have been written to {self.folder.path} yet"
            )
        return self.folder.spark.read.parquet(
            *(f"{self.folder.path}/{name}" for name in versions)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
        return (
            df.withColumn("_age", rank().over(version_window))
            .where("_age = 1")
            .drop("_age")
        )
