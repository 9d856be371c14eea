"""Materialize intermediate results in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss and gives the optimizer its actual size.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tarmac.sources.folders import Folder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_scratch_root_lock = threading.Lock()


def _resolve_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _scratch_root_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_folder = tempfile.mkdtemp(prefix="tarmac-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder in scratch space."""
    return Folder(
        spark,
        f"{_temporary_folder.get() or _resolve_scratch_root(spark)}/tarmac-{label}-{uuid.uuid4().hex}",
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary folder that is deleted when the ``with`` block exits.

    Results are lazy and may read scratch data, so write or collect them inside the block.
    """
    with Folder(spark, _resolve_scratch_root(spark)).temporary_child() as temp_folder:
        token = _temporary_folder.set(temp_folder.path)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back using ``spark``, which defaults to their own session."""
    spark = spark or rows.sparkSession
    path = create_scratch_folder(spark, "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute whole-table aggregates during the same write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized_df, observation.get


def materialize_counted(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those that match the ``where`` predicate."""
    materialized_df, metrics = materialize_measured(rows, count=count_if(F.expr(where)))
    return materialized_df, metrics["count"]
