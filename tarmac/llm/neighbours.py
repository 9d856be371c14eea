"""Approximate nearest neighbour search using learned partitions.

A router, trained on a bounded sample, assigns each vector to one partition and routes each query to the partitions
most likely to contain its neighbours, where candidates are ranked by exact distance. The number of partitions to
probe depends on the data, so it is calibrated against a brute-force search rather than configured manually.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tarmac.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_batch_slices,
    concat_ranges,
    group_offsets,
)
from tarmac.llm.corpus import deterministic_uniform
from tarmac.llm.distances import top_k_indices, find_nearest_rows
from tarmac.llm.router import Router
from tarmac.operators.joins import lookup
from tarmac.session import apply_defaults
from tarmac.sources.folders import Folder
from tarmac.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_RECALL = 0.97

# Maximum size of the router's training set, and minimum number of training vectors per partition.
MAX_EXAMPLES = 1 << 17
EXAMPLES_PER_PARTITION = 128

# Number of held-out sample vectors used to measure recall against all rows.
EVALUATION_QUERIES = 256

# Approximate per-task size limit, applied separately to the vectors and the queries being compared.
BLOCK_BYTES = 32 << 20

_ROUTING_BATCH_SIZE = 2048
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PartitionIndex:
    """An index holding every valid vector with its ``partition``, and the partition ``sizes``.

    ``recalls[n]`` is the measured fraction of true neighbours found in a query's top ``n + 1`` partitions.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    recalls: np.ndarray

    def probes_for(self, recall: float) -> int:
        """Return the minimum probes per query to reach ``recall``. A recall of 1 probes all partitions (exact search)."""
        return (
            len(self.sizes)
            if recall >= 1
            else int(np.searchsorted(self.recalls, recall)) + 1
        )

    def write(self, path: str) -> None:
        """Atomically write the vectors and the model to a new folder. Raises ``FileExistsError`` if it exists."""
        folder = Folder(self.rows.sparkSession, path)
        if folder.exists():
            raise FileExistsError(f"{path} exists already")
        staging, arrays = folder.draft(), vars(self.router) | {
            "sizes": self.sizes,
            "recalls": self.recalls,
        }
        model = pa.table(
            {name: [np.asarray(values).tolist()] for name, values in arrays.items()}
        )
        folder.spark.createDataFrame(model).write.parquet((staging / "model").path)
        self.rows.write.parquet((staging / "rows").path)
        staging.move_to(folder)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PartitionIndex":
        """Load a saved index, which returns exactly the same query results as the original."""
        model = apply_defaults(spark).read.parquet(f"{path}/model").first()
        layers = (np.array(layer, np.float32) for layer in (model.hidden, model.output))
        router = Router(np.array(model.centre), model.scale, *layers)
        return cls(
            spark.read.parquet(f"{path}/rows"),
            router,
            np.array(model.sizes),
            np.array(model.recalls),
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    recall: float = TARGET_RECALL,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Index ``vectors`` and find each query's ``k`` nearest neighbours. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in double precision.
    Ties go to the smaller id, and a query never matches its own id. About ``recall`` of the true neighbours are found.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, contains a null or non-finite value,
    or does not have the most common dimension. Duplicate rows count once. If queries share an id, the vector that
    sorts first is used. The result is empty if there are no valid vectors or queries. Other columns are ignored.
    """
    index = build_index(vectors, k, max_examples)
    if index is None:
        return _rank_matches(
            vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA), k
        )
    num_probes = index.probes_for(recall)
    log.info(
        "%d of %d partitions give a recall of %.3f",
        num_probes,
        len(index.sizes),
        index.recalls[num_probes - 1],
    )
    return search_index(index, queries, k, num_probes)


def build_index(
    vectors: DataFrame, k: int = 10, max_examples: int = MAX_EXAMPLES
) -> PartitionIndex | None:
    """Index all valid vectors and measure recall@k. Returns ``None`` if there are no valid vectors.

    The number of partitions grows with the square root of the row count, capped by what ``max_examples`` can train.
    Only the training examples and the ``EVALUATION_QUERIES`` held-out vectors are collected to the driver.
    """
    apply_defaults(vectors.sparkSession)
    rows = _filter_valid_vectors(vectors)
    dimension_counts = rows.groupBy(F.size("embedding").alias("length")).count()
    if (
        most_common := dimension_counts.orderBy(desc("count"), "length").first()
    ) is None:
        return None
    dimension, num_rows = most_common
    rows = rows.where(F.size("embedding") == dimension)

    bisections = int(
        log2(max(min(num_rows**0.5 / 2, max_examples / EXAMPLES_PER_PARTITION), 1))
    )
    sample_size = (
        min(EXAMPLES_PER_PARTITION << bisections, max_examples) + EVALUATION_QUERIES
    )
    sample_key = deterministic_uniform("vec_id", "embedding")
    ids, sample = _to_numpy(
        rows.where(sample_key < 1.5 * sample_size / num_rows)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    if not len(ids):
        # Duplicate rows share a sample key, so a table with very few distinct rows may yield an empty sample.
        ids, sample = _to_numpy(rows.orderBy(sample_key).limit(sample_size).toArrow())
    num_eval = min(EVALUATION_QUERIES, len(sample) // 4)
    router = Router.fit(np.unique(sample[num_eval:], axis=0), bisections)

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield batch.append_column(
                "partition", pa.array(router.scores(_to_numpy(batch)[1]).argmax(axis=1))
            )

    partitioned = materialize(
        rows.mapInArrow(
            assign_partitions,
            rows.withColumn("partition", lit(0).cast("bigint")).schema,
        )
    )
    partition_counts = dict(partitioned.groupBy("partition").count().collect())
    sizes = np.array(
        [partition_counts.get(partition, 0) for partition in range(router.partitions)]
    )
    return PartitionIndex(
        partitioned,
        router,
        sizes,
        _measure_recalls(partitioned, router, ids[:num_eval], sample[:num_eval], k),
    )


def search_index(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Rank the vectors in each query's top ``num_probes`` partitions, probing more if they contain too few vectors.

    Partitions are concatenated and divided into equal-sized shards (``shelf``), so large ones are split and small ones
    share a task. A shard that receives more than one block of queries is replicated across salt values (``lane``).
    """
    rows_per_block = max(block_bytes // (8 * len(index.router.centre)), 1)
    num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_shard = min(rows_per_block, ceil(index.sizes.sum() / num_tasks))
    routed_queries = materialize(
        _route_queries(index, queries, k, num_probes, rows_per_shard)
    )
    salt_counts = routed_queries.groupBy("shelf").agg(
        F.ceil(count("*") / rows_per_block).alias("lanes")
    )

    offset, size = (
        get(lit(values), col("partition").cast("int"))
        for values in (sizes_to_offsets(index.sizes), index.sizes)
    )
    sharded = index.rows.withColumn(
        "shelf", floor((offset + pmod(xxhash64("vec_id"), size)) / rows_per_shard)
    )
    replicated = lookup(sharded, salt_counts, "shelf", "inner").selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    salted_queries = lookup(routed_queries, salt_counts, "shelf").selectExpr(
        "*", "pmod(xxhash64(vec_id, shelf), lanes) AS lane"
    )

    def rerank(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
        return _rerank(shard_queries, shard, k)

    cogrouped = salted_queries.groupBy("shelf", "lane").cogroup(
        replicated.toDF(*replicated.columns).groupBy("shelf", "lane")
    )
    return _rank_matches(cogrouped.applyInArrow(rerank, _MATCHES_SCHEMA), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above infinity, and array_contains returns null if it finds no match in an array containing a null.
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        """vec_id IS NOT NULL AND array_max(embedding) < double('inf') AND NOT array_contains(embedding, float('-inf'))
        AND (array_min(embedding) != 0 OR array_max(embedding) != 0)"""
    )


def _to_numpy(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = np.asarray(pc.list_flatten(rows["embedding"]), np.float64)
    return np.asarray(rows["vec_id"]), values.reshape(
        len(rows), len(values) // max(len(rows), 1)
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_batch_slices(np.ones(len(batch), int), _ROUTING_BATCH_SIZE)
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).where(
        col("rank") <= k
    )


def _measure_recalls(
    partitioned: DataFrame,
    router: Router,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return recall@k for each probe count, using a brute-force search of all rows as the ground truth."""
    query_ids, first_indices = np.unique(query_ids, return_index=True)
    queries = queries[first_indices]

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vector_ids, vectors = _to_numpy(batch)
            query_indices, neighbour_indices, distances = find_nearest_rows(
                queries, query_ids, vectors, vector_ids, k
            )
            matches = {
                "query_id": query_indices,
                "vec_id": vector_ids[neighbour_indices],
                "score": distances,
            }
            yield pa.record_batch(
                matches | {"partition": batch["partition"].take(neighbour_indices)}
            )

    # Assume one extra neighbour in the lowest-ranked partition, so that small evaluation sets err towards more probes.
    probe_depths = [router.partitions - 1]
    if len(queries):
        ground_truth = _rank_matches(
            partitioned.mapInArrow(
                brute_force_search, f"{_MATCHES_SCHEMA}, partition bigint"
            ),
            k,
        ).toArrow()
        partition_ranks = np.argsort(router.ranking(queries), axis=1)
        probe_depths = np.r_[
            probe_depths,
            partition_ranks[
                np.asarray(ground_truth["query_id"]),
                np.asarray(ground_truth["partition"]),
            ],
        ]
    return np.cumsum(np.bincount(probe_depths)) / len(probe_depths)


def _route_queries(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    rows_per_shard: int,
) -> DataFrame:
    """Return one row per query and target shard (``shelf``), with the ``partitions`` to probe in that shard."""
    router = index.router
    sizes = index.sizes
    offsets = sizes_to_offsets(index.sizes)
    first_shards = offsets[:-1] // rows_per_shard
    shard_counts = np.where(
        sizes > 0, (offsets[1:] - 1) // rows_per_shard - first_shards + 1, 0
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ranking = router.ranking(_to_numpy(batch)[1])
            probe_mask = np.cumsum(sizes[ranking], axis=1) - sizes[ranking] <= k
            probe_mask[:, :num_probes] = True
            for chunk in iter_batch_slices(
                (shard_counts[ranking] * probe_mask).sum(axis=1),
                8 * _ROUTING_BATCH_SIZE,
            ):
                probed = ranking[chunk][probe_mask[chunk]]
                query_indices = np.repeat(
                    chunk.start + sizes_to_segment_ids(probe_mask[chunk].sum(axis=1)),
                    shard_counts[probed],
                )
                shards = concat_ranges(first_shards[probed], shard_counts[probed])
                order = np.lexsort((shards, query_indices))
                bounds = group_offsets(query_indices[order], shards[order])
                first_indices = order[bounds[:-1]]
                partitions = to_list_array(
                    np.repeat(probed, shard_counts[probed])[order], np.diff(bounds)
                )
                routed = batch.take(query_indices[first_indices]).append_column(
                    "shelf", pa.array(shards[first_indices])
                )
                yield routed.append_column("partitions", partitions)

    valid_queries = _filter_valid_vectors(queries).where(
        F.size("embedding") == len(router.centre)
    )
    valid_queries = valid_queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return valid_queries.mapInArrow(
        route, f"{valid_queries.schema.toDDL()}, shelf bigint, partitions array<bigint>"
    )


def _rerank(shard_queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in the shard, searching only the partitions it probes."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard_queries) and len(shard):
        (query_ids, queries), (vector_ids, vectors) = _to_numpy(
            shard_queries
        ), _to_numpy(shard)
        probe_lists = shard_queries["partitions"].combine_chunks()
        vector_partitions = np.asarray(shard["partition"])
        probe_partitions = np.asarray(probe_lists.flatten())
        probe_query_indices = np.asarray(probe_lists.value_parent_indices())
        for partition in np.intersect1d(probe_partitions, vector_partitions):
            query_rows = probe_query_indices[probe_partitions == partition]
            vector_rows = np.flatnonzero(vector_partitions == partition)
            query_indices, neighbour_indices, distances = find_nearest_rows(
                queries[query_rows],
                query_ids[query_rows],
                vectors[vector_rows],
                vector_ids[vector_rows],
                k,
            )
            results.append(
                (
                    query_ids[query_rows[query_indices]],
                    vector_ids[vector_rows[neighbour_indices]],
                    distances,
                )
            )
    matches = list(map(np.concatenate, zip(*results, strict=True)))
    return pa.table(matches, ["query_id", "vec_id", "score"]).take(
        top_k_indices(*matches, k)
    )
