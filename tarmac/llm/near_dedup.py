"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

The join is complete: any two texts whose signatures are within the index radius share a bucket, and are either
compared on their full shingle sets or connected through other verified edges. Bucket pairs are never fully enumerated:

1. Compare each text with two pivots from its buckets, which clusters most duplicates into components in linear time.
2. In hot buckets with many unmatched texts (e.g. pages sharing a template), find those with too many unique shingles to
   match each other. Assign them to one placeholder component, whose members are not compared with each other.
3. Run a tiled search for all close signatures in buckets that still contain multiple components.
4. Verify the resulting candidates in tiles as well, to avoid shuffling a text once per candidate pair.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tarmac.llm.arrays import to_list_array, apply_text_udf, to_struct_array
from tarmac.llm.corpus import (
    select_kept_rows,
    releasing_shuffles,
    row_key,
    sanitize_text,
    with_struct_fields,
)
from tarmac.llm.minhash import HammingIndex, ShingleSets, hamming_distances
from tarmac.llm.tiles import link_within_groups
from tarmac.operators.components import connected_components
from tarmac.operators.joins import (
    lookup,
    adaptive_broadcasts_only,
    bloom_filter_by_batch,
)
from tarmac.sources.scratch import materialize, materialize_counted

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5

# Probability that two texts exactly at the similarity threshold get signatures outside the Hamming radius.
# It drops steeply as similarity increases.
FALSE_NEGATIVE_RATE = 1e-5

# Size in bytes of the signatures or texts in one block of a tile.
BLOCK_BYTES = 1 << 20

# The pivot count scales with bucket size, so that one poor pivot cannot leave a large bucket fragmented.
_MEMBERS_PER_PIVOT = 64
_MAX_PIVOTS = 8

# Number of unmatched texts above which a bucket is worth counting shingles for, and the component id of isolated nodes.
_HOT_BUCKET_SIZE = 64
_ISOLATED = -1

# Per-row overhead in a tile, excluding the text. This bounds the number of pairs per tile.
_ROW_BYTES = 1024


@releasing_shuffles
def find_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = FALSE_NEGATIVE_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents that match, directly or transitively, on the Jaccard similarity of their shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id), ``kept``
    (whether the two ids are equal), ``row_key`` and the cluster's ``first_key``. Other columns are ignored.

    Null texts and texts without words never match. Null ids sort last, and duplicate rows get the same result.
    Texts are never truncated. Empty input produces an empty result.
    """
    index = HammingIndex.for_similarity(similarity, miss_rate)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets(texts, shingle_words)
        return to_struct_array(
            n_shingles=shingle_sets.sizes, signature=index.sign(shingle_sets)
        )

    texts = docs.select(
        "doc_id", row_key().alias("row_key"), sanitize_text().alias("text")
    )
    signatures = with_struct_fields(
        texts,
        apply_text_udf(
            compute_signatures,
            "n_shingles bigint, signature array<bigint>",
            col("text"),
        ),
    )
    signatures = materialize(
        signatures.withColumn("digest", unhex(sha2("text", 256))).drop("text")
    )

    # Collapse exact duplicates into a single node.
    deduplicated = (
        signatures.where("n_shingles > 0")
        .groupBy("digest", "signature")
        .agg(F.min("row_key").alias("row_key"))
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))
    matcher = _SimilarityMatcher(
        index, Fraction(similarity).limit_denominator(), shingle_words
    )
    with adaptive_broadcasts_only(docs.sparkSession):
        clustered = _with_component_id(
            nodes.select("node", "digest", "row_key"),
            _find_duplicate_components(nodes, texts, matcher, block_bytes),
        )
        first_keys = lookup(
            clustered,
            clustered.groupBy("family").agg(F.min("row_key").alias("first_key")),
            "family",
        )
        rows = materialize(
            lookup(
                signatures.drop("signature"),
                first_keys.select("digest", "first_key"),
                "digest",
            )
        )
    return rows.withColumn("first_key", coalesce("first_key", "row_key")).selectExpr(
        "doc_id",
        "n_shingles",
        "first_key.doc_id AS component_id",
        "doc_id <=> first_key.doc_id AS kept",
        "row_key",
        "first_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD, **options
) -> DataFrame:
    """Keep one row per cluster found by ``find_near_duplicates``, with all columns unchanged."""
    clusters = find_near_duplicates(docs, similarity, **options)
    return select_kept_rows(
        docs, clusters.selectExpr("row_key", "row_key = first_key AS kept")
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """The Hamming distance and Jaccard similarity checks that a match must pass, for row pairs and for tiles."""

    index: HammingIndex
    similarity: Fraction
    shingle_words: int

    def distances(self, left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            hamming_distances(self.index.values(left), self.index.values(right))
        )

    def confirm(self, left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets(pa.concat_arrays([left, right]), self.shingle_words)
        return pa.array(
            shingle_sets.similar(
                *np.arange(2 * len(left)).reshape(2, -1), self.similarity
            )
        )

    def close_signatures(self, rows: pa.RecordBatch) -> Callable:
        values = self.index.values(rows["signature"])
        return (
            lambda left, right: hamming_distances(values[left], values[right])
            <= self.index.radius
        )

    def similar_texts(self, rows: pa.RecordBatch) -> Callable:
        is_within_radius = self.close_signatures(rows)
        shingle_sets = ShingleSets(rows["text"], self.shingle_words)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_within_radius(left, right)
            mask[mask] = shingle_sets.similar(left[mask], right[mask], self.similarity)
            return mask

        return is_similar


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher, block_bytes: int
) -> DataFrame:
    """Return the connected components of the graph of verified matches."""
    bucketed = matcher.index.buckets(nodes)
    members = materialize(
        lookup(
            bucketed,
            bucketed.groupBy("group").count().where("count > 1"),
            "group",
            "inner",
        )
    )
    pivot_components = connected_components(
        _verify_pairs(
            _build_pivot_pairs(members, nodes, matcher), nodes, texts, matcher
        )
    )

    unmatched = members.where(f"count > {_HOT_BUCKET_SIZE}").join(
        pivot_components, "node", "left_anti"
    )
    component_labels = pivot_components.union(
        _find_isolated_nodes(unmatched, nodes, texts, matcher).withColumn(
            "component", lit(_ISOLATED)
        )
    )
    members = _with_component_id(
        members.select("group", "node", lit(_ROW_BYTES).alias("weight")),
        component_labels,
    )
    candidate_edges = link_within_groups(
        members,
        nodes.select("node", "signature"),
        matcher.close_signatures,
        block_bytes,
    )

    candidates = connected_components(candidate_edges).withColumnRenamed(
        "component", "group"
    )
    candidate_texts = _fetch_texts(candidates, nodes, texts)
    weights = candidate_texts.select(
        "node", (octet_length("text") + _ROW_BYTES).alias("weight")
    )
    candidates = _with_component_id(candidates.join(weights, "node"), component_labels)
    verified_edges = link_within_groups(
        candidates, candidate_texts, matcher.similar_texts, block_bytes
    )
    return connected_components(pivot_components.union(verified_edges))


def _find_isolated_nodes(
    unmatched: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    matcher: _SimilarityMatcher,
) -> DataFrame:
    """Return the unmatched nodes in hot buckets that cannot match each other.

    If u of a text's n shingles appear in none of the other texts, its similarity to a text with at least as many unique
    shingles is at most (n - u) / (n + u). Two texts whose bounds are both below the threshold therefore cannot match.
    """
    hot_buckets = (
        unmatched.groupBy("group")
        .agg((count("*") > _HOT_BUCKET_SIZE).alias("crowded"))
        .where("crowded")
    )
    hot_nodes, num_hot_nodes = materialize_counted(
        lookup(unmatched, hot_buckets, "group", "left_semi").select("node").distinct()
    )
    if not num_hot_nodes:
        return hot_nodes

    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets(batch, matcher.shingle_words)
        return to_list_array(shingle_sets.hashes().view(np.int64), shingle_sets.sizes)

    shingled = _fetch_texts(hot_nodes, nodes, texts).withColumn(
        "set", apply_text_udf(hash_shingles, "array<bigint>", col("text"))
    )
    node_shingles = shingled.selectExpr("node", "size(set) AS size", "set").selectExpr(
        "node", "size", "explode(set) AS shingle"
    )
    agg_exprs = (
        F.min("node").alias("node"),
        F.min("size").alias("size"),
        (count("*") == 1).alias("is_private"),
    )
    unique_counts = (
        node_shingles.groupBy("shingle")
        .agg(*agg_exprs)
        .where("is_private")
        .groupBy("node", "size")
        .count()
    )
    numerator, denominator = matcher.similarity.as_integer_ratio()
    return materialize(
        unique_counts.where(
            f"{denominator} * (size - count) < {numerator} * (size + count)"
        ).select("node")
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    return (
        lookup(rows, components, "node")
        .withColumn("family", coalesce("component", "node"))
        .drop("component")
    )


def _build_pivot_pairs(
    members: DataFrame, nodes: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Pair each node with two close pivots: the nearest (most likely to match) and the one most other nodes select.

    Each bucket is hashed into a few sub-buckets (``team``), and a node is compared with its sub-bucket's pivot.
    """
    num_pivots = expr(f"least(ceil(count / {_MEMBERS_PER_PIVOT}), {_MAX_PIVOTS})")
    members = members.withColumn("team", pmod(xxhash64("node", "group"), num_pivots))
    pivots = members.groupBy("group", "team").agg(
        min_by("node", xxhash64("node")).alias("other")
    )
    pairs = lookup(members, pivots, ["group", "team"], "inner").where("node != other")
    pairs = pairs.select("node", "other").distinct()

    distance_udf = arrow_udf(
        lambda left, right: matcher.distances(left, right), "smallint"
    )
    scored_pairs = _join_pair_attributes(pairs, nodes, "signature")
    scored_pairs = with_struct_fields(
        scored_pairs,
        struct(distance_udf("node_signature", "other_signature").alias("distance")),
    )
    selected_pivots = array(
        min_by("other", "distance"), min_by("other", xxhash64("other"))
    )
    close_pairs = scored_pairs.where(col("distance") <= matcher.index.radius)
    return materialize(
        close_pairs.groupBy("node").agg(
            explode(array_distinct(selected_pivots)).alias("other")
        )
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    node_texts = _fetch_texts(
        pairs.selectExpr("explode(array(node, other)) AS node"), nodes, texts
    )
    verify_udf = arrow_udf(lambda left, right: matcher.confirm(left, right), "boolean")
    checked_pairs = with_struct_fields(
        _join_pair_attributes(pairs, node_texts, "text"),
        struct(verify_udf("node_text", "other_text").alias("holds")),
    )
    return checked_pairs.where("holds").select("node", "other")


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for join_key in ("node", "other"):
        pairs = lookup(
            pairs,
            nodes.select("node", column).toDF(join_key, f"{join_key}_{column}"),
            join_key,
            "inner",
        )
    return pairs


def _fetch_texts(
    target_nodes: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``signature`` and ``text`` of each ``node`` in ``target_nodes``."""
    target_nodes = nodes.join(target_nodes, "node", "left_semi").select(
        "node", "signature", "row_key", "row_key.doc_id"
    )
    target_nodes, num_targets = materialize_counted(target_nodes)
    filtered_texts = (
        bloom_filter_by_batch(texts, target_nodes, num_targets, ["doc_id"])
        .select("row_key", "text")
        .dropDuplicates(["row_key"])
    )
    return materialize(
        target_nodes.join(filtered_texts, "row_key").select("node", "signature", "text")
    )
