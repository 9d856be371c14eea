"""Document scoring with a maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Every token seen in
training gets its own symbol, its frequency rank, both as a target and as context. Training has no contexts for
out-of-vocabulary (OOV) words, so they keep their smoothed probability in every context. The vocabulary remains a Spark
DataFrame and grows with the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tarmac.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    split_lowercase_words,
    sizes_to_offsets,
    apply_text_udf,
    iter_batch_slices,
    group_offsets,
    segment_sums,
    to_struct_array,
    iter_text_batches,
)
from tarmac.llm.class_tree import WIDTH
from tarmac.llm.corpus import releasing_shuffles, sanitize_text, with_struct_fields
from tarmac.llm.maxent import HASH_BITS, UNSEEN, MaxEntModel
from tarmac.operators.numbering import number_rows
from tarmac.sources.scratch import materialize, materialize_measured

# Additive smoothing: added to every count, and used as the count of an OOV word.
SMOOTHING = 0.5

# Maximum size of the broadcast vocabulary, and maximum bytes per word in it. Other words are resolved with a join.
COMMON_WORDS = 1 << 18
_MAX_COMMON_WORD_LENGTH = 64

# By default, each template gets one weight row per ``TOKENS_PER_ROW`` training tokens, clamped between ``HASH_BITS``
# and ``MAX_HASH_BITS`` bits. The largest table takes 128 MiB, and a training task needs about four times that.
TOKENS_PER_ROW = 1024
MAX_HASH_BITS = 19

# Tokens each task trains on before the updates are averaged, and the number of averaging steps. Shards grow with the
# weight table so that transferring it remains a small fraction of the work.
SHARD_TOKENS = 4_000_000
STEPS = 4

# Texts are encoded as two bytes per token. Two sentinel values refer to the next entry in one of two side lists:
# common-word symbols that do not fit in two bytes, and rare-word symbols resolved by the join.
_WIDE, _RARE = 0xFFFE, 0xFFFF
_SEQUENCE_COLUMNS = ("symbols", "wide_symbols", "rare_symbols")

# Weight updates are packed into ranges of this many rows to reduce Spark's per-row and per-element overhead.
_RANGE_ROWS = 4096
_UPDATES_SCHEMA = "first_row bigint, rows binary, seen binary, change binary"

_BATCH_BYTES = 4 << 20


@releasing_shuffles
def score_documents(
    docs: DataFrame,
    held_out: Column,
    common_words: int = COMMON_WORDS,
    shard_tokens: int | None = None,
    hash_bits: int | None = None,
    steps: int = STEPS,
) -> DataFrame:
    """Train on every token of the documents that are not ``held_out``, and score all documents.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed unigram log10 probability), ``score`` (the model's log10 probability)
    and the model's ``perplexity``. Other columns are ignored. By default, ``hash_bits`` and ``shard_tokens`` scale
    with the corpus. More bits improve the model at any corpus size, at the cost of memory and time.

    Null or empty text is a single end-of-text token. A null ``held_out`` is treated as false. Duplicate rows all
    contribute to the counts, but only one of them updates the weights. Texts are never truncated. Without training
    documents every word is OOV, and empty input gives an empty result.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    partial_counts = (
        texts.where("NOT held_out")
        .select("text")
        .mapInArrow(_count, "word string, count bigint")
    )
    counts, totals = materialize_measured(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        words=count("*"),
    )
    train_tokens = totals["tokens"] or 0
    oov_symbol = totals["words"]
    oov_prob = SMOOTHING / (train_tokens + SMOOTHING * (totals["words"] + 1))
    ranked_words = number_rows(counts, [desc("count"), "word"], "rank").selectExpr(
        "word", "count", "rank - 1 AS symbol"
    )
    count_histogram = np.array(
        sorted(counts.groupBy("count").count().collect(), reverse=True) or [(0, 1)],
        np.int64,
    )

    encoded = _encode(
        texts, ranked_words, _Vocabulary.choose(ranked_words, common_words, oov_symbol)
    )
    hash_bits = hash_bits or choose_hash_bits(train_tokens)
    shards = max(
        ceil(
            train_tokens
            / steps
            / (shard_tokens or SHARD_TOKENS << max(hash_bits - HASH_BITS, 0))
        ),
        1,
    )
    untrained = MaxEntModel.from_counts(
        count_histogram[:, 0] + SMOOTHING, count_histogram[:, 1], hash_bits
    )
    model = train(untrained, encoded.where("NOT held_out"), shards, steps)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.arrays())

    @arrow_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trained = MaxEntModel.from_arrays(broadcast_model.value)
        scorer = trained.scorer()
        for sequences in batches:
            symbols, sizes = _unpack_symbols(*sequences.flatten())
            is_known = symbols != oov_symbol
            oov_adjustment = segment_sums(
                np.log10(np.where(is_known, 1 - oov_prob, oov_prob)), sizes
            )
            unigram_log_probs = (
                is_known
                * trained.tree.log_priors[trained.tree.runs_of(symbols * is_known)]
            )
            model_log_probs = scorer(np.where(is_known, symbols, UNSEEN), sizes)
            yield to_struct_array(
                n_tokens=sizes,
                n_known=segment_sums(is_known, sizes),
                base_score=oov_adjustment
                + segment_sums(unigram_log_probs, sizes) / np.log(10),
                score=oov_adjustment
                + segment_sums(model_log_probs, sizes) / np.log(10),
            )

    return with_struct_fields(
        encoded, score_batches(struct(*_SEQUENCE_COLUMNS))
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def choose_hash_bits(num_tokens: int) -> int:
    """Return the number of hash bits for the weight table, given the number of training tokens."""
    return min(
        max((num_tokens // TOKENS_PER_ROW).bit_length() - 1, HASH_BITS), MAX_HASH_BITS
    )


def train(
    model: MaxEntModel, sequences: DataFrame, shards: int, steps: int = STEPS
) -> MaxEntModel:
    """Train for one epoch over ``sequences`` using iterative parameter mixing.

    In each step, ``shards`` tasks run gradient descent from the same weights on disjoint documents. Spark averages
    their updates to each row, weighted by hit count. The ``draw`` hash column shards and orders the documents, so the
    model is independent of input partitioning and task retries.
    """
    inputs = sequences.select("draw", *_SEQUENCE_COLUMNS)
    sharded = inputs.withColumn("shard", expr(f"int(pmod(draw DIV {steps}, {shards}))"))
    for step in range(steps):
        _run_training_step(
            model, sharded.where(f"pmod(draw, {steps}) = {step}"), shards
        )
    return model


def _run_training_step(model: MaxEntModel, sharded: DataFrame, shards: int) -> None:
    broadcast_model = sharded.sparkSession.sparkContext.broadcast(model.arrays())

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        chunks = (
            shard[rows]
            for rows in iter_batch_slices(
                pc.binary_length(shard["symbols"]).to_numpy() // 2, SHARD_TOKENS
            )
        )
        unpacked = (
            _unpack_symbols(
                *(chunk[name].combine_chunks() for name in _SEQUENCE_COLUMNS)
            )
            for chunk in chunks
        )
        return pa.table(
            _pack_updates(
                *MaxEntModel.from_arrays(broadcast_model.value).learn_portions(unpacked)
            )
        )

    updates = (
        sharded.repartitionById(shards, "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(train_shard, _UPDATES_SCHEMA)
    )
    averaged = updates.groupBy("first_row").applyInArrow(
        _average_updates, _UPDATES_SCHEMA
    )
    for rows, hit_counts, deltas in _unpack_updates(averaged.toArrow().to_batches()):
        model.update(rows, hit_counts, deltas)
    broadcast_model.destroy()


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the shards' updates to one range of rows, weighted by each shard's hit count for the row."""
    totals = np.zeros(_RANGE_ROWS, np.int64)
    sums = np.zeros((_RANGE_ROWS, WIDTH), np.int64)
    for rows, hit_counts, deltas in _unpack_updates(batches):
        first_row = rows[0] // _RANGE_ROWS * _RANGE_ROWS
        totals[rows - first_row] += hit_counts
        sums[rows - first_row] += deltas * hit_counts[:, None]
    rows = np.flatnonzero(totals)
    yield _pack_updates(
        first_row + rows,
        totals[rows],
        np.rint(sums[rows] / totals[rows, None]).astype(np.int16),
    )


def _pack_updates(
    rows: np.ndarray, hit_counts: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    first_rows = rows // _RANGE_ROWS * _RANGE_ROWS
    offsets = group_offsets(first_rows)
    sizes = np.diff(offsets)
    packed = {
        "rows": _pack_binary(rows, sizes),
        "seen": _pack_binary(hit_counts, sizes),
        "change": _pack_binary(deltas.ravel(), sizes * WIDTH),
    }
    return pa.record_batch({"first_row": first_rows[offsets[:-1]], **packed})


def _unpack_updates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for packed in batch.to_pylist():
            rows, hit_counts = (
                np.frombuffer(packed[name], np.int64) for name in ("rows", "seen")
            )
            yield rows, hit_counts, np.frombuffer(packed["change"], np.int16).reshape(
                -1, WIDTH
            )


def _unpack_symbols(
    narrow_symbols: pa.Array, wide_symbols: pa.Array, rare_symbols: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(narrow_symbols)
    codes = data.view(np.uint16)
    symbols = codes.astype(np.int64)
    symbols[codes == _WIDE] = flatten_bytes(wide_symbols)[0].view(np.uint32)
    symbols[codes == _RARE] = rare_symbols.flatten().to_numpy()
    return symbols, np.diff(offsets) // 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts for each batch of texts. The empty string represents the end-of-text token."""
    for texts in iter_text_batches((batch["text"] for batch in batches), _BATCH_BYTES):
        words, counts = pc.value_counts(split_lowercase_words(texts)[0]).flatten()
        word_counts = pa.record_batch({"word": words, "count": counts})
        yield word_counts
        yield pa.record_batch([[""], [len(texts)]], schema=word_counts.schema)


def _encode(
    texts: DataFrame, ranked_words: DataFrame, vocabulary: "_Vocabulary"
) -> DataFrame:
    """Replace each text with a hash and its symbols, using a broadcast for common words and a join for the rest."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_batch(batch: pa.Array) -> pa.Array:
        return _Vocabulary(**broadcast_vocab.value).encode(batch)

    schema = "symbols binary, wide_symbols binary, rare_words array<string>"
    hashed = texts.withColumn("draw", xxhash64("doc_id", "text"))
    encoded = with_struct_fields(
        hashed, apply_text_udf(encode_batch, schema, col("text"), _BATCH_BYTES)
    )
    encoded = materialize(
        encoded.drop("text").withColumn("row", monotonically_increasing_id())
    )

    rare_words = encoded.selectExpr(
        "row", "posexplode(rare_words) AS (place, word)"
    ).join(ranked_words, "word", "left")
    indexed_symbol = struct(
        "place", coalesce("symbol", lit(vocabulary.unseen)).alias("symbol")
    )
    # The join scatters a text's rare words across partitions, so map-side aggregation would not reduce the shuffle.
    rare_words = rare_words.repartition("row").groupBy("row")
    rare_words = rare_words.agg(
        sort_array(collect_list(indexed_symbol))["symbol"].alias("rare_symbols")
    )
    joined = encoded.drop("rare_words").join(rare_words, "row", "left").drop("row")
    return materialize(
        joined.withColumn("rare_symbols", coalesce("rare_symbols", array()))
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Broadcast vocabulary: common words and their symbols, plus the end-of-text and OOV symbols."""

    words: pa.Array
    symbols: np.ndarray
    end: int
    unseen: int

    @classmethod
    def choose(
        cls, ranked_words: DataFrame, max_words: int, oov_symbol: int
    ) -> "_Vocabulary":
        common = ranked_words.where(
            f"symbol < {max_words} AND octet_length(word) <= {_MAX_COMMON_WORD_LENGTH} OR word = ''"
        )
        words, symbols = (
            column.combine_chunks()
            for column in common.select("word", "symbol").toArrow().columns
        )
        end_symbol = min(
            symbols.filter(pc.equal(words, "")).to_pylist(), default=oov_symbol
        )
        return cls(words, symbols.to_numpy(), end_symbol, oov_symbol)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as two-byte symbols and sentinels, wide symbols, and rare words left to resolve."""
        words, sizes = split_lowercase_words(texts)
        symbols = np.append(self.symbols, -1)[
            pc.index_in(words, self.words).fill_null(-1).to_numpy()
        ]
        is_rare = symbols < 0
        symbols = np.insert(symbols, sizes_to_offsets(sizes)[1:], self.end)
        is_wide = symbols >= _WIDE
        narrow_symbols = np.where(symbols < 0, _RARE, np.minimum(symbols, _WIDE))
        return to_struct_array(
            symbols=_pack_binary(narrow_symbols.astype(np.uint16), sizes + 1),
            wide_symbols=_pack_binary(
                symbols[is_wide].astype(np.uint32), segment_sums(is_wide, sizes + 1)
            ),
            rare_words=to_list_array(
                words.filter(is_rare), segment_sums(is_rare, sizes)
            ),
        )


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return to_binary_array(values, sizes_to_offsets(sizes)).cast(pa.binary())
