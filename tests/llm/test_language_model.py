"""Check count-based scores against brute force and evaluate the trained model on held-out documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from tarmac.llm import language_model
from tarmac.llm.arrays import splitmix64
from tarmac.llm.class_tree import WIDTH
from tarmac.llm.language_model import MAX_HASH_BITS, choose_hash_bits, score_documents
from tarmac.llm.maxent import HASH_BITS, TEMPLATES, MaxEntModel
from tarmac.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows


def test_count_scores_are_exact_and_model_outperforms_them(spark, corpus, texts):
    rows = collect_rows(language_model_scores(spark, corpus))
    assert_same_rows(
        sorted((row[:6] for row in rows), key=repr),
        sorted(brute_force.count_scores(texts), key=repr),
    )
    assert all(-np.inf < row.score < 0 for row in rows)
    if len(held_out := [row for row in rows if row.held_out]) > 100:
        assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


@pytest.mark.parametrize("size", [1024, 40_000])
def test_next_symbol_probabilities_sum_to_one(size):
    symbols = np.random.default_rng(0).zipf(1.3, 20_000) % size
    model = MaxEntModel.from_counts(np.bincount(symbols, minlength=size) + 0.5)
    model.update(*model.learn(symbols, np.array([20_000])))
    continuations = np.column_stack([np.full((size, 3), [1, 2, 1]), np.arange(size)])
    probs = np.exp(
        model.log_probabilities(continuations.ravel(), np.full(size, 4))[3::4]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-4)


def test_reference_scorer_reproduces_scores_from_weights():
    symbols = np.random.default_rng(0).zipf(1.2, 20_000) % 3000
    bits = 9
    counts = np.sort(np.bincount(symbols, minlength=3000))[::-1] + 0.5
    model = MaxEntModel.from_counts(counts, hash_bits=bits)
    model.update(
        *model.learn_portions(
            (batch, np.array([len(batch)])) for batch in np.split(symbols, 2)
        )
    )
    paths = model.tree.paths[:-1]
    max_depth = int(model.tree.depths[-1])

    def log_probability(history: list[int], symbol: int) -> float:
        total = 0.0
        for level in range(model.tree.depths[symbol]):
            classes, branches = np.divmod(
                paths // WIDTH ** (max_depth - level - 1), WIDTH
            )
            branch_weights = np.bincount(
                branches, counts * (classes == classes[symbol]), WIDTH
            )
            for template_index, template in enumerate(TEMPLATES):
                key = 1
                for offset in template:
                    key = int(
                        splitmix64(
                            np.array([(key + history[-offset]) % 2**64], np.uint64)
                        )[0]
                    )
                row = (
                    key + int(classes[symbol]) + WIDTH**level
                ) * 0x9E3779B97F4A7C15 % 2**64 >> 64 - bits
                branch_weights *= np.exp(
                    model.weights[(template_index << bits) + row] / 1024
                )
            total += np.log(branch_weights[branches[symbol]] / branch_weights.sum())
        return total

    sequence = symbols[500:700].tolist()
    expected = [
        log_probability([-1, -1, -1, *sequence[:i]], symbol)
        for i, symbol in enumerate(sequence)
    ]
    assert model.log_probabilities(
        np.array(sequence), np.array([200])
    ) == pytest.approx(expected, abs=1e-4)


def test_hash_bits_scale_with_corpus_size():
    assert [choose_hash_bits(tokens) for tokens in (0, 2**27, 2**28, 10**13)] == [
        HASH_BITS,
        17,
        18,
        MAX_HASH_BITS,
    ]


def test_untrained_model_matches_unigram_distribution_for_billions_of_symbols():
    counts = np.array([1e10, 5000.5, 1.5, 0.5])
    repeats = np.array([3, 70_001, 5_000_000_000, 1])
    last_symbols = np.cumsum(repeats) - 1
    symbols = np.r_[last_symbols - repeats + 1, last_symbols]
    scores = MaxEntModel.from_counts(counts, repeats).log_probabilities(
        symbols, np.array([8])
    )
    assert scores == pytest.approx(
        np.tile(np.log(counts / (counts @ repeats)), 2), abs=1e-4
    )


def test_distinguishes_rare_words_as_target_and_context(spark):
    # Synthetic documents in which 600 words are more frequent than the words in the two test phrases.
    rng = Random(0)
    frequent_words = [f"word{i}" for i in range(600)]
    phrases = 2 * frequent_words + ["brick house stands", "black horse sprints"]
    docs = [
        (doc_id, " ".join(rng.sample(phrases, len(phrases)))) for doc_id in range(100)
    ]
    docs += [
        (-1, "brick house"),
        (-2, "brick horse"),
        (-3, "house stands"),
        (-4, "horse stands"),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    scores = {
        row.doc_id: row.score
        for row in collect_rows(score_documents(df, col("doc_id") < 0))
    }
    assert scores[-1] > scores[-2] + 0.5 and scores[-3] > scores[-4] + 0.5


def test_join_and_broadcast_lookups_match_when_vocabulary_exceeds_uint16(spark):
    docs = [
        (doc_id, " ".join(f"w{(doc_id * 900 + i) % 70_000}" for i in range(1000)))
        for doc_id in range(100)
    ]
    df = spark.createDataFrame(
        [*docs, (-1, "w9999 unseen w1 w69999")], "doc_id bigint, text string"
    )
    joined = collect_rows(score_documents(df, col("doc_id") < 0, common_words=10))
    assert_same_rows(joined, collect_rows(score_documents(df, col("doc_id") < 0)))


def test_sharded_training_learns_skip_dependency_regardless_of_partitioning(
    spread_spark,
):
    rng = Random(0)

    def make_text():
        return " ".join(
            f"key{key} any{rng.randrange(40)} value{key}"
            for key in rng.choices(range(8), k=150)
        )

    docs = [(doc_id, make_text()) for doc_id in range(200)]
    df = spread_spark.createDataFrame(docs, "doc_id bigint, text string")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    options = {"common_words": 20, "shard_tokens": 10_000}
    rows, multi_partition_rows = (
        collect_rows(score_documents(df.coalesce(n), held_out, **options))
        for n in (1, 3)
    )
    assert_same_rows(rows, multi_partition_rows)
    assert_same_rows([row[:6] for row in rows], brute_force.count_scores(docs))
    # A bigram model has 8, 40 and 8 choices per triple; conditioning on the key fully determines the value.
    assert max(row.perplexity for row in rows if row.held_out) < (8 * 40 * 8) ** (1 / 3)


def test_shard_averaging_is_exact_without_shuffling_one_record_per_weight_row(
    spread_spark, monkeypatch
):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    texts = np.random.default_rng(0).zipf(1.2, (3, 5000)) % 3000
    sequences = spread_spark.createDataFrame(
        2
        * [
            (draw, text.astype(np.uint16).tobytes(), b"", [])
            for draw, text in enumerate(texts)
        ],
        "draw bigint, symbols binary, wide_symbols binary, rare_symbols array<bigint>",
    )
    model = MaxEntModel.from_counts(np.arange(3000, 0, -1) + 0.5, hash_bits=11)
    totals = np.zeros(model.seen.shape)
    weighted_sums = np.zeros(model.weights.shape)
    for rows, counts, deltas in (
        model.learn(text, np.array([len(text)])) for text in texts
    ):
        totals[rows] += counts
        weighted_sums[rows] += deltas * counts[:, None]
    shuffled_row_counts = []
    to_arrow = type(sequences).toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        if df.sparkSession is spread_spark:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return table

    monkeypatch.setattr(type(sequences), "toArrow", to_arrow_spy)
    language_model.train(model, sequences, shards=3, steps=1)
    assert (model.seen == totals).all() and (
        model.weights == np.rint(weighted_sums / totals.clip(1)[:, None])
    ).all()
    assert 0 < sum(shuffled_row_counts) < 30
