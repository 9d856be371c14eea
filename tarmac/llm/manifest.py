"""A Merkle manifest of a corpus: one root hash that covers all documents, and an inclusion proof for each.

Each language has a tree over its documents, and a top-level tree combines the per-language subroots. Leaves are ranked
globally, and each node is labelled with the rank interval ``[low, high)`` that it covers. The intervals are nested, so
no pointer traversal is needed: a leaf's ancestors are the nodes that contain its rank, and its proof siblings are the
children of those ancestors that do not.

All digests are SHA-256 in lower-case hex. A node's digest is the hash of its children's concatenated hex digests.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    octet_length,
    posexplode,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.numbering import number_rows
from tarmac.sources.folders import Folder
from tarmac.sources.scratch import materialize, materialize_measured

ARITY = 8

# The columns included in a leaf digest, in hashing order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES_SCHEMA = (
    "level int, low bigint, high bigint, digest string, in_language boolean, "
    "children array<struct<low bigint, high bigint, digest string>>"
)


@dataclass(frozen=True)
class Manifest:
    """The ``leaves`` and internal ``nodes`` of a corpus's Merkle tree. Proofs are derived from them on demand.

    Each leaf has ``doc_id``, ``lang``, its digest ``leaf``, ``rank`` and ``run``. ``run`` is the rank of the first leaf
    under the same parent, so leaves in the same run share all ancestors.
    """

    leaves: DataFrame
    nodes: DataFrame

    def write(self, path: str) -> None:
        """Stage both tables and publish them together in a new folder. Raises ``FileExistsError`` if it exists."""
        output_dir = Folder(self.leaves.sparkSession, path)
        if output_dir.exists():
            raise FileExistsError(f"{path} exists already")
        staging_dir = output_dir.draft()
        for name, table in vars(self).items():
            table.write.parquet((staging_dir / name).path)
        staging_dir.move_to(output_dir)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(
            spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/nodes")
        )


def leaf_digest() -> Column:
    """Hash a document's ``FIELDS``, encoding each as ``<byte length>:<value>``, or as ``-`` if null."""
    return sha2(concat(*map(_length_prefix, FIELDS)), 256)


def build_manifest(docs: DataFrame, arity: int = ARITY) -> Manifest:
    """Build a Merkle tree bottom-up, with one leaf per row and up to ``arity`` adjacent children per node.

    Leaves are sorted by language (in byte order) and then by id, both nulls first. Ties are broken by digest, and
    duplicate rows each get a leaf. Null and empty values hash differently, and texts are never truncated. A language's
    only leaf is also its subroot, and an empty table has no root. Other columns are ignored.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least two children")
    hashed = materialize(docs.select("doc_id", "lang", leaf_digest().alias("leaf")))
    ranked = number_rows(hashed, ["lang", "doc_id", "leaf"], "rank").withColumn(
        "language", _length_prefix("lang")
    )
    language_ranges, metrics = materialize_measured(
        ranked.groupBy("language").agg(
            F.min("rank").alias("tree"), count("*").alias("peers")
        ),
        languages=count("*"),
        largest=F.max("peers"),
    )
    leaves = lookup(ranked, language_ranges, "language").withColumn(
        "place", expr("rank - tree")
    )
    leaf_nodes = leaves.selectExpr(
        "tree", "place", "peers", "rank AS low", "rank + 1 AS high", "leaf AS digest"
    )
    levels = _build_tree_levels(leaf_nodes, metrics["largest"] or 0, arity)
    num_language_levels = len(levels)

    if metrics["languages"] > 1:
        subroots = (
            union_by_name([leaf_nodes, *levels])
            .where("peers = 1")
            .select("low", "high", "digest")
        )
        subroots = number_rows(subroots, ["low"], "place").withColumns(
            {
                "tree": lit(0),
                "place": col("place") - 1,
                "peers": lit(metrics["languages"]),
            }
        )
        levels += _build_tree_levels(subroots, metrics["languages"], arity)

    empty_nodes = docs.sparkSession.createDataFrame([], _NODES_SCHEMA).limit(0)
    numbered_levels = (
        nodes.withColumns(
            {"level": lit(level), "in_language": lit(level <= num_language_levels)}
        )
        for level, nodes in enumerate(levels, 1)
    )
    return Manifest(
        leaves.selectExpr(
            "doc_id", "lang", "leaf", "rank", f"rank - place % {arity} AS run"
        ),
        union_by_name([empty_nodes, *numbered_levels]).select(empty_nodes.columns),
    )


def with_proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to any subset of a manifest's leaves. Rows without a rank get nulls.

    A proof lists the sibling digests ``before`` and ``after`` the path at each level, from the leaf up to the root.
    """
    rank = col("rank")
    ancestors = coalesce("ancestors", array())

    def get_sibling_digests(parent: Column) -> Column:
        before = F.filter(parent["children"], lambda child: child["high"] <= rank)
        after = F.filter(parent["children"], lambda child: child["low"] > rank)
        return struct(before["digest"].alias("before"), after["digest"].alias("after"))

    paths = _find_ancestors(leaves.select("run").dropna().distinct(), nodes)
    proof_columns = {
        "subroot": coalesce("subroot", "leaf"),
        "root": coalesce("root", "leaf"),
        "proof": when(rank.isNotNull(), transform(ancestors, get_sibling_digests)),
    }
    # Salt null join keys to avoid skew, using values that match no run.
    salted_key = coalesce("run", -shiftrightunsigned(xxhash64("*"), 1))
    joined = (
        leaves.drop(*proof_columns)
        .withColumn("run", salted_key)
        .join(paths, "run", "left")
    )
    return joined.withColumns(proof_columns).drop("run", "ancestors")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, without needing the rest of the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat_ws("", step["before"], acc, step["after"]), 256),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each document's current content against the manifest leaf for its id.

    Returns one row per input row: ``doc_id``, the recorded ``leaf``, ``subroot``, ``root`` and ``proof``, the
    ``folded_root`` recomputed from the document's current digest, and whether the two roots match (``verified``).

    Ids are matched null-safely. For duplicate ids, a row gets the first leaf with the same digest, falling back to the
    first with the same id. Ids missing from the manifest get nulls and fail verification. Texts are never truncated,
    empty input gives an empty result, and other columns are ignored.
    """
    first_leaf = F.min(struct("rank", "run", "leaf"))
    by_digest = manifest.leaves.groupBy(col("leaf").alias("present")).agg(
        first_leaf.alias("equal")
    )
    by_id = manifest.leaves.groupBy(_length_prefix("doc_id").alias("id")).agg(
        first_leaf.alias("namesake")
    )
    rows = docs.select(
        "doc_id", _length_prefix("doc_id").alias("id"), leaf_digest().alias("present")
    )
    rows = lookup(lookup(rows, by_digest, "present"), by_id, "id").withColumn(
        "entry", coalesce("equal", "namesake")
    )
    proofs = with_proofs(
        materialize(rows.select("doc_id", "present", "entry.*")), manifest.nodes
    )
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof(col("present"), col("proof"))
    )
    return recomputed.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        "(folded_root = root) IS TRUE AS verified",
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each ``doc_id`` with fewer rows than manifest leaves, and the number of missing rows (``n_lost``).

    Inclusion proofs cannot detect these. Only ids are read, and they are matched null-safely. If the input is empty,
    every document is reported as missing.
    """
    deltas = manifest.leaves.selectExpr("doc_id", "1 AS lost").union(
        docs.selectExpr("doc_id", "-1 AS lost")
    )
    return (
        deltas.groupBy("doc_id").agg(F.sum("lost").alias("n_lost")).where("n_lost > 0")
    )


def _length_prefix(column: str) -> Column:
    value = col(column).cast("string")
    return coalesce(
        concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
    )


def _build_tree_levels(
    nodes: DataFrame, max_level_size: int, arity: int
) -> list[DataFrame]:
    """Build the levels above ``nodes``, given each one's ``tree``, index (``place``) and level size (``peers``)."""
    levels = []
    while max_level_size > 1:
        parent_keys = expr(f"place DIV {arity} AS place"), expr(
            f"(peers + {arity - 1}) DIV {arity} AS peers"
        )
        children = sort_array(collect_list(struct("low", "high", "digest"))).alias(
            "children"
        )
        parents = nodes.where("peers > 1").groupBy("tree", *parent_keys)
        parents = parents.agg(
            F.min("low").alias("low"), F.max("high").alias("high"), children
        )
        parents = parents.withColumn(
            "digest", sha2(array_join("children.digest", ""), 256)
        )
        nodes, metrics = materialize_measured(parents, peers=F.max("peers"))
        levels.append(nodes)
        max_level_size = metrics["peers"]
    return levels


def _find_ancestors(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find the ``ancestors`` of each run, lowest level first, using a range join bucketed by rank.

    Each level's bucket width is its average node width, so a run is compared with only one or two nodes per level.
    Widths are capped at the square root of the leaf count, so nodes near the root are replicated across many buckets
    instead of becoming hot keys.
    """
    level_stats = (
        nodes.groupBy("level")
        .agg(count("*").alias("nodes"), F.max("high").alias("high"))
        .collect()
    )
    end_rank = max((row.high for row in level_stats), default=1)
    widths = lit(
        [min(end_rank // row.nodes, isqrt(end_rank)) for row in sorted(level_stats)]
    ).cast("array<bigint>")

    probes = runs.select("run", posexplode(widths)).selectExpr(
        "run", "pos + 1 AS level", "run DIV col AS bucket"
    )
    buckets = explode(expr("sequence(low DIV width, (high - 1) DIV width)"))
    bucketed_nodes = nodes.withColumn(
        "width", get(widths, col("level") - 1)
    ).withColumn("bucket", buckets)
    ancestors = probes.join(bucketed_nodes, ["level", "bucket"]).where(
        "low <= run AND run < high"
    )
    return ancestors.groupBy("run").agg(
        sort_array(collect_list(struct("level", "children"))).alias("ancestors"),
        max_by("digest", when(col("in_language"), col("level"))).alias("subroot"),
        max_by("digest", "level").alias("root"),
    )
