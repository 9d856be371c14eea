"""Sharding by extendible hashing: each shard is keyed by the shortest id hash prefix that meets the size limit."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    left,
    lit,
    lpad,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tarmac.llm.corpus import (
    releasing_shuffles,
    estimate_shuffle_partitions,
    sanitize_text,
    unique_column_name,
)
from tarmac.operators.joins import lookup
from tarmac.operators.numbering import number_within
from tarmac.sources.folders import Folder
from tarmac.sources.scratch import materialize, materialize_measured

SHARD_BYTES = 8 << 20

HASH_BITS = 62

# The hash directory starts this many bits deeper than the average shard, and each extra page adds this many more.
_PAGE_BITS = 4


def _hash_doc_id() -> Column:
    return shiftrightunsigned(xxhash64("doc_id"), 64 - HASH_BITS)


def _text_bytes() -> Column:
    return octet_length(sanitize_text()).cast("bigint")


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (text size), ``shard`` and ``local_depth`` (the number of bits in the shard's hash prefix).

    A bucket is split on the next bit only while its total text size exceeds ``shard_bytes``. The shard with prefix 01
    is named "h01", so a document can be located from its id alone, and adding documents only reassigns rows in the
    buckets that they push over the limit.

    Rows with the same id, including null, cannot be split by hash. If their combined size is too large, they go to
    overflow shards such as "h01-1". A shard exceeds the limit only if a single text does. Null text counts as zero
    bytes, and empty input gives empty output. Other columns pass through, unless overwritten by an added column of
    the same name.
    """
    return _assign_shards_with_size(docs, shard_bytes)[0]


@releasing_shuffles
def _assign_shards_with_size(
    docs: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the documents with their shard assignments, and the total text size in bytes."""
    if shard_bytes < 1:
        raise ValueError("A shard must hold at least one byte")
    slot_col, entry_col, bucket_col, row_number_col = (
        unique_column_name(docs, name) for name in ("slot", "entry", "bucket", "copy")
    )
    keys, metrics = materialize_measured(
        docs.select(_hash_doc_id().alias("hash"), _text_bytes().alias("size")),
        size=F.sum("size"),
    )
    total_bytes = metrics["size"] or 0
    pages, has_overflow = _build_directory(keys, total_bytes, shard_bytes)

    assigned = docs.withColumn(bucket_col, lit(None))
    for depth, page in pages.items():
        assigned = assigned.withColumn(
            slot_col, shiftright(_hash_doc_id(), HASH_BITS - depth)
        )
        assigned = assigned.join(page.toDF(slot_col, entry_col), slot_col, "left")
        assigned = assigned.withColumn(
            bucket_col, coalesce(bucket_col, entry_col)
        ).drop(slot_col, entry_col)

    depth = col(bucket_col)["depth"]
    rows_per_shard = col(bucket_col)["rows_per_shard"]
    name = concat(lit("h"), left(lpad(F.bin(_hash_doc_id()), HASH_BITS, "0"), depth))
    if has_overflow:
        overflow_rows = number_within(
            assigned.where(rows_per_shard.isNotNull()),
            [bucket_col],
            [xxhash64("text")],
            row_number_col,
        )
        assigned = (
            assigned.where(rows_per_shard.isNull())
            .withColumn(row_number_col, lit(None))
            .union(overflow_rows)
        )
        name = concat_ws("-", name, F.ceil(col(row_number_col) / rows_per_shard))
    return (
        assigned.withColumns(
            {"n_bytes": _text_bytes(), "shard": name, "local_depth": depth}
        ).drop(bucket_col, row_number_col),
        total_bytes,
    )


def _build_directory(
    keys: DataFrame, total_bytes: int, shard_bytes: int
) -> tuple[dict[int, DataFrame], bool]:
    """Return the hash directory's pages keyed by depth, and whether any bucket needs overflow shards.

    A page maps each occupied prefix at its depth to a bucket. The first page almost always resolves every key.
    Deeper pages cover only the slots that are still oversized, so a few large texts do not double the directory.
    """
    min_depth = 0
    depth = ceil(total_bytes / shard_bytes).bit_length()
    pages, has_overflow = {}, False
    while True:
        depth = min(depth + _PAGE_BITS, HASH_BITS)
        keys = keys.withColumn("slot", shiftright("hash", HASH_BITS - depth))
        page, metrics = materialize_measured(
            _build_directory_page(keys, min_depth, depth, shard_bytes),
            oversized=count_if(isnull("bucket")),
            overflowing=count("bucket.rows_per_shard"),
        )
        pages[depth], has_overflow = page, has_overflow or metrics["overflowing"] > 0
        if not metrics["oversized"]:
            return pages, has_overflow
        keys = materialize(keys.join(page.where("bucket IS NULL"), "slot", "left_semi"))
        min_depth = depth + 1


def _build_directory_page(
    keys: DataFrame, min_depth: int, depth: int, shard_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that fits in a shard or cannot be split, or to null if there is none."""
    agg_exprs = [
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.max("largest").alias("largest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    row_stats = keys.selectExpr(
        "slot",
        "size",
        "1 AS rows",
        "size AS largest",
        "hash AS lowest",
        "hash AS highest",
    )
    slots = (
        row_stats.groupBy("slot")
        .agg(*agg_exprs)
        .withColumn("depth", expr(f"explode(sequence({min_depth}, {depth}))"))
    )
    slots = slots.withColumn("prefix", expr(f"shiftright(slot, {depth} - depth)"))
    buckets = (
        slots.groupBy("prefix", "depth")
        .agg(*agg_exprs)
        .where(f"size <= {shard_bytes} OR lowest = highest")
    )
    rows_per_shard = f"IF(size > {shard_bytes} AND rows > 1, greatest({shard_bytes} DIV largest, 1), NULL)"
    buckets = buckets.selectExpr(
        "prefix",
        "depth",
        f"struct(depth, prefix, {rows_per_shard} AS rows_per_shard) AS bucket",
    )
    candidates = lookup(
        slots.select("slot", "prefix", "depth"), buckets, ["prefix", "depth"]
    )
    return candidates.groupBy("slot").agg(F.min("bucket").alias("bucket"))


def write_shards(
    docs: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Atomically create ``folder`` with one Parquet file per shard, and return the written rows."""
    target = Folder(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    sharded, total_bytes = _assign_shards_with_size(docs, shard_bytes)
    staging = target.draft()
    sorted_docs = sharded.repartition(
        estimate_shuffle_partitions(docs.sparkSession, total_bytes), "shard"
    ).sortWithinPartitions("shard", _hash_doc_id())
    sorted_docs.write.partitionBy("shard").parquet(staging.path)
    staging.move_to(target)
    return read_shards(docs.sparkSession, folder, sharded.schema)


def read_shards(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_shards``. Filters on ``shard`` use partition pruning to open only matching files."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(folder)
