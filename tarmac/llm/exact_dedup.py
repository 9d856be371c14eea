"""Exact deduplication by deterministic block ranking.

Texts are split into fixed-size blocks, and each block is replaced by its rank among all distinct blocks (the ``name``
column). Adjacent ranks are paired and the pairs are ranked in turn, until one rank remains per text. Two texts reach
the same rank at the same level if and only if they are equal, so hash collisions cannot affect the result.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    transform,
    xxhash64,
)

from tarmac.llm.corpus import (
    select_kept_rows,
    releasing_shuffles,
    row_key,
    sanitize_text,
)
from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.numbering import number_rows
from tarmac.sources.scratch import materialize, materialize_counted

BLOCK_CHARS = 1024

_SORT_PREFIX_CHARS = 16

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# A text has fewer than 2**31 blocks, so it reduces to a single rank in fewer levels than this.
_MAX_LEVELS = 32


@releasing_shuffles
def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of the
    normalised text, its integer ``identity`` within this corpus, and the ``row_key``. Other columns are ignored.

    Exactly one row per group is kept, even if entire rows are duplicated: one with the smallest id, nulls last.
    Null text is treated as empty, and empty texts are equal. Empty input gives an empty result. To avoid skew,
    values are deduplicated before every sort, and long texts are distributed across tasks as blocks.
    """
    texts = docs.select(
        row_key().alias("row_key"),
        regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    blocks = regexp_extract_all("text", lit(rf"(?s).{{1,{block_chars}}}|\A\z"), 0)
    block_ranks, seed = _rank_blocks(texts.select(explode(blocks).alias("block")))
    documents = materialize(
        texts.select(
            "row_key",
            sha2("text", 256).alias("text_sha256"),
            transform(blocks, lambda block: _address(block, seed)).alias("addresses"),
            monotonically_increasing_id().alias("row"),
        )
    )
    exploded = documents.selectExpr(
        "row",
        "size(addresses) AS width",
        "posexplode(addresses) AS (position, address)",
    )
    identities = _reduce_rank_sequences(
        lookup(exploded, block_ranks, "address").drop("address")
    )

    with_identity = documents.drop("addresses").join(identities, "row")
    groups = with_identity.groupBy("identity").agg(
        F.min(struct("row_key", "row")).alias("first"), F.count("*").alias("group_size")
    )
    return lookup(with_identity, groups, "identity").selectExpr(
        "row_key.doc_id",
        "first.row_key.doc_id AS keep_id",
        "group_size",
        "row = first.row AS kept",
        "text_sha256",
        "identity",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return select_kept_rows(docs, find_exact_duplicates(docs, block_chars))


def _address(block: Column, seed: int) -> Column:
    return struct(
        *(
            xxhash64(lit(f"{field} {seed}"), block).alias(field)
            for field in ("high", "low")
        )
    )


def _rank_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate blocks by full content and rank them. Return the lookup table of ranks (``name``) and the hash seed.

    Texts look up their block ranks using a short hash, ``address``, as the join key, which avoids shuffling the corpus
    again. It also breaks ties between blocks with the same prefix, so the sort only shuffles and samples short keys.
    If any addresses collide, they are all recomputed with the next seed.
    """
    block = col("block")
    for seed in count():
        sort_keys = blocks.distinct().select(
            left(block, lit(_SORT_PREFIX_CHARS)), _address(block, seed)
        )
        block_ranks = number_rows(
            sort_keys.toDF("head", "address"),
            ["head", "address"],
            "name",
            drop=["head"],
        )
        if block_ranks.groupBy("address").count().where("count > 1").isEmpty():
            return block_ranks, seed


def _reduce_rank_sequences(ranks: DataFrame) -> DataFrame:
    """Reduce each ``row``'s ``width`` ranks pairwise to a single identity. Odd-length sequences are padded with 0."""
    finished = []
    for level in count():
        ranks, num_remaining = materialize_counted(ranks, "width > 1")
        finished.append(
            ranks.where("width = 1").selectExpr(
                "row", f"name * {_MAX_LEVELS} + {level} AS identity"
            )
        )
        if not num_remaining:
            return union_by_name(finished)
        pair_members = ranks.where("width > 1").selectExpr(
            "row",
            "(width + 1) DIV 2 AS width",
            "position DIV 2 AS position",
            "IF(position % 2 = 0, name, 0) AS front",
            "IF(position % 2 = 1, name, 0) AS back",
        )
        pairs = pair_members.groupBy("row", "width", "position").agg(
            *(F.max(c).alias(c) for c in ("front", "back"))
        )
        pair_ranks = number_rows(
            pairs.select("front", "back").distinct(), ["front", "back"], "name"
        )
        ranks = lookup(pairs, pair_ranks, ["front", "back"]).drop("front", "back")
