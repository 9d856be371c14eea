"""Tests for raking to target shares and sampling with the resulting probabilities."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tarmac.llm.mixing import Margin, calibrate, mix_documents
from tarmac.llm.queries import TRAINING_MIX, TRAINING_SHARE, mix_sources
from tarmac.llm.raking import PENALTY_STRENGTH
from tarmac.llm.topics import with_topics
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows

CELLS_SCHEMA = "doc_id bigint, text string, source string, lang string, n_tokens bigint"


def compute_token_shares(rows, column, weight_fn) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[getattr(row, column)] += row.n_tokens * weight_fn(row)
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_expected_token_shares_match_all_margin_targets(spark, corpus, texts):
    rows = collect_rows(mix_sources(spark, corpus))
    assert_same_rows(
        [(row.doc_id, row.n_tokens) for row in rows],
        [(i, len(brute_force.words(t))) for i, t in texts],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert sum(row.n_tokens * (row.probability - TRAINING_SHARE) for row in rows) < 1
    for margin in TRAINING_MIX:
        shares = compute_token_shares(rows, margin.column, lambda row: 1)
        weights = {
            value: share**margin.exponent
            for value, share in shares.items()
            if value is not None
        }
        targets = {
            value: weight / sum(weights.values()) * (1 - shares.get(None, 0))
            for value, weight in weights.items()
        }
        assert compute_token_shares(
            rows, margin.column, lambda row: row.probability
        ) == pytest.approx(shares | targets)


def test_downsamples_dominant_source_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "IF(id % 10 < 7, 'web', IF(id % 10 < 9, 'news', 'spam')) AS source",
        "IF(id % 10 + id % 7 < 10, 'en', 'de') AS lang",
        "1 + id % 13 AS n_tokens",
    )
    margins = [
        Margin("source", {"web": 1, "news": 1, "spam": 0, "absent": 5}),
        Margin("lang", {"en": 2, "de": 1}),
    ]
    rows = collect_rows(mix_documents(docs, margins, 0.3))
    assert compute_token_shares(
        rows, "source", lambda row: row.selected
    ) == pytest.approx({"web": 0.5, "news": 0.5, "spam": 0}, 0.03)
    assert compute_token_shares(
        rows, "lang", lambda row: row.selected
    ) == pytest.approx({"en": 2 / 3, "de": 1 / 3}, 0.04)
    assert compute_token_shares(rows, "selected", lambda row: 1)[True] == pytest.approx(
        0.3, 0.03
    )
    assert_same_rows(
        collect_rows(mix_documents(docs.repartition(3), margins, 0.3)), rows
    )


def test_meets_targets_for_high_cardinality_sources_and_languages(spark):
    docs = spark.range(1201 * 12).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "concat('site', id % 1201) AS source",
        "concat('lang', pmod(hash(id), 120)) AS lang",
        "'general' AS topic",
        "200 + id % 1201 AS n_tokens",
    )
    rows = collect_rows(mix_documents(docs, TRAINING_MIX, 0.2))
    for margin in TRAINING_MIX:
        weights = {
            value: share**margin.exponent
            for value, share in compute_token_shares(
                rows, margin.column, lambda row: 1
            ).items()
        }
        targets = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(
            rows, margin.column, lambda row: row.probability
        ) == pytest.approx(targets)


@pytest.mark.parametrize(
    "options", [{}, {"collected_cells": 0}], ids=["in memory", "as a table"]
)
def test_undersized_source_is_fully_sampled_and_mix_size_is_preserved(spark, options):
    sizes = {"large": 900, "middle": 400, "tiny": 1, None: 99}
    cells = [
        (0, "", source, lang, size)
        for source, size in sizes.items()
        for lang in ("en", "de")
    ]
    docs = spark.createDataFrame(cells, CELLS_SCHEMA)
    rows = collect_rows(mix_documents(docs, TRAINING_MIX[:2], 0.5, **options))
    remaining_budget = 0.5 * 1301 - 1
    expected = {
        "large": remaining_budget * 0.6 / 900,
        "middle": remaining_budget * 0.4 / 400,
        "tiny": 1,
        None: 0.5,
    }
    assert len(rows) == 8 and [row.probability for row in rows] == pytest.approx(
        [expected[row.source] for row in rows]
    )


def test_oversized_mix_shrinks_to_largest_feasible_size():
    probs = calibrate(
        np.array([90.0, 10.0]), [np.array([0, 1])], [np.array([0.5, 0.5])], 0.8
    )
    assert probs == pytest.approx([1 / 9, 1])


def test_conflicting_margins_log_warning(caplog):
    codes = np.array([0, 1])
    probs = calibrate(
        np.array([50.0, 50.0]),
        [codes, codes],
        [np.array([0.9, 0.1]), np.array([0.2, 0.8])],
        0.5,
    )
    assert "contradict" in caplog.text and ((0 <= probs) & (probs <= 1)).all()


def reference_raking_probabilities(
    token_counts: dict, exponents: tuple, token_budget: float, damping: float
) -> dict:
    """Compute sampling probabilities per (source, language) cell by dict-based raking. Assumes none is close to 1."""

    def sum_tokens(margin: int, prob_fn) -> Counter:
        return sum(
            (
                Counter({cell[margin]: count * prob_fn(cell)})
                for cell, count in token_counts.items()
            ),
            Counter(),
        )

    factors = defaultdict(lambda: 1.0)
    for margin in [0, 1] * 1000 + [0]:
        weights = {
            value: count ** exponents[margin]
            for value, count in sum_tokens(margin, lambda cell: 1).items()
        }
        for value, current_total in sum_tokens(
            margin, lambda cell: factors[cell[0]] * factors[cell[1]]
        ).items():
            factors[value] *= (
                token_budget * weights[value] / sum(weights.values()) / current_total
            )
            factors[value] **= damping if margin else 1
    return {cell: factors[cell[0]] * factors[cell[1]] for cell in token_counts}


def language_skewed_token_counts(minority_tokens: int) -> dict:
    """Return token counts per (source, language), with each source skewed towards one of two languages."""
    return {
        (f"site{site}", lang): (site + 1) ** 2
        * (1000 if (lang == "en") == (site % 4 > 0) else minority_tokens)
        for site in range(12)
        for lang in ("en", "de")
    }


@pytest.mark.parametrize(
    ("stray_tokens", "exponents", "options"),
    [
        (20, (0.5, 0.7), {}),
        (150, (0.5, 0.7), {"collected_cells": 0}),
        (0, (0.5, 0.1), {}),
    ],
    ids=["slow to converge", "as a table", "in conflict"],
)
def test_raking_matches_reference_when_source_and_language_are_highly_correlated(
    spark, stray_tokens, exponents, options
):
    counts = {
        cell: count
        for cell, count in language_skewed_token_counts(stray_tokens).items()
        if count
    }
    docs = spark.createDataFrame(
        [(0, "", *cell, count) for cell, count in counts.items()], CELLS_SCHEMA
    ).coalesce(2)
    margins = [
        Margin("source", exponent=exponents[0]),
        Margin("lang", exponent=exponents[1]),
    ]
    rows = collect_rows(mix_documents(docs, margins, 0.02, **options))

    damping = 1 if stray_tokens else PENALTY_STRENGTH / (PENALTY_STRENGTH + 1)
    expected = reference_raking_probabilities(
        counts, exponents, 0.02 * sum(counts.values()), damping
    )
    assert {(row.source, row.lang): row.probability for row in rows} == pytest.approx(
        expected, rel=1e-5
    )
    weights = {
        lang: share ** exponents[1]
        for lang, share in compute_token_shares(rows, "lang", lambda row: 1).items()
    }
    actual_shares = compute_token_shares(rows, "lang", lambda row: row.probability)
    for row in rows:
        assert row.source_miss == 0 and bool(row.lang_miss) == (not stray_tokens)
        assert 1 + row.lang_miss == pytest.approx(
            actual_shares[row.lang] * sum(weights.values()) / weights[row.lang]
        )


def test_penalised_raking_keeps_all_cell_probabilities_positive():
    sources = np.array([0, 0, 1])
    languages = np.array([0, 1, 1])
    probs = calibrate(
        np.full(3, 100.0),
        [sources, languages],
        [np.array([0.5, 0.5]), np.array([0.6, 0.4])],
        0.2,
    )
    share_ratios = np.bincount(languages, probs) / probs.sum() / [0.6, 0.4]
    assert probs[:2].sum() == pytest.approx(probs[2]) and probs.min() > 0.003
    assert probs[0] / probs[1] == pytest.approx(
        (share_ratios[1] / share_ratios[0]) ** PENALTY_STRENGTH, rel=1e-4
    )


def test_learned_topics_cluster_by_subject_not_language(spark):
    rng = Random(0)

    def make_text(lang: str, subject: int) -> str:
        return " ".join(
            f"{lang}{rng.randrange(40)}word {rng.randrange(30)}-{subject}term"
            for _ in range(40)
        )

    rows = [
        (lang, subject, make_text(lang, subject))
        for lang in ("en", "de")
        for subject in range(3)
        for _ in range(60)
    ]
    rows += [("en", None, None), (None, None, "a b")]
    docs = spark.createDataFrame(rows, "lang string, subject int, text string")
    topic_rows = collect_rows(with_topics(docs.coalesce(3)))

    def compute_purity(column: str) -> float:
        counts_by_topic = defaultdict(Counter)
        for row in topic_rows:
            counts_by_topic[row.topic][getattr(row, column)] += 1
        return sum(max(counts.values()) for counts in counts_by_topic.values()) / len(
            topic_rows
        )

    assert compute_purity("subject") > 0.9 and compute_purity("lang") < 0.65
    assert [row.text for row in topic_rows if row.topic is None] == [None, "a b"]
    assert_same_rows(collect_rows(with_topics(docs.coalesce(1))), topic_rows)


def test_preserves_existing_topic_column(spark):
    docs = spark.createDataFrame(
        [("two words", "law"), (None, None)], "text string, topic string"
    ).coalesce(1)
    assert collect_rows(with_topics(docs)) == [("two words", "law", 2), (None, None, 0)]
