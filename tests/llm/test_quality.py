"""Check text statistics against brute force and evaluate learned rules on held-out labels."""

from math import log2
from statistics import mean, pstdev

import numpy as np
import pytest

from tarmac.llm.corpus import read_table
from tarmac.llm.decision_lists import Rule, Threshold, learn_rules
from tarmac.llm.quality import evaluate_quality, learn_quality_rules, rule_features
from tarmac.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows


def test_text_statistics_and_baseline_checks(spark, corpus, texts):
    rows = collect_rows(quality_verdicts(spark, corpus))
    assert_same_rows(
        [row[:7] for row in rows],
        [(i, *brute_force.text_statistics(text)) for i, text in texts],
    )
    assert all(
        row.kept == (row.rejected_by is None) and not (row.kept and row.base_failed)
        for row in rows
    )


def test_rules_outperform_baseline_on_held_out_labels_without_python_udfs_or_shuffles(
    spark, folders, capsys
):
    docs, labels = (
        read_table(spark, folders["sample"], name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = collect_rows(
        evaluated_df.where("NOT base_failed").join(
            labels.where("doc_id % 2 = 1"), "doc_id"
        )
    )
    assert sum(row.kept != row.quality for row in held_out) <= 0.2 * sum(
        not row.quality for row in held_out
    )

    evaluated_df.where("kept").explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Exchange"))


def test_sequential_covering_recovers_two_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def make_examples():
        features = dict(zip("abcd", rng.random((4, 4000)), strict=True))
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    features, labels = make_examples()
    rules = learn_rules(features, labels ^ (rng.random(4000) < 0.03))
    assert sorted(
        sorted({threshold.feature for threshold in rule.thresholds}) for rule in rules
    ) == [["a", "b"], ["c"]]
    features, labels = make_examples()
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == labels
    ).mean() > 0.99
    assert not learn_rules(features, rng.random(4000) < 0.1)


def learn_reference_rules(rows: list[dict], features: str) -> list[Rule]:
    """Learn rules by sequential covering, evaluating every candidate threshold row by row."""

    def foil_gain(condition: Rule | Threshold, subset: list[dict]) -> float:
        covered = [row["poor"] for row in subset if condition.holds(row)]
        return sum(covered) and sum(covered) * (
            log2(mean(covered)) - log2(mean(row["poor"] for row in subset))
        )

    def find_splits(subset: list[dict]):
        for name in features:
            values, stddev = sorted({row[name] for row in subset}), pstdev(
                row[name] for row in subset
            )
            for above in (False, True):
                gaps = {
                    Threshold(name, above, (low + high) / 2): high - low
                    for low, high in zip(values, values[1:])
                }
                if best := max(
                    gaps, key=lambda split: foil_gain(split, subset), default=None
                ):
                    yield foil_gain(best, subset), gaps[best] / stddev, best

    rules = []
    while any(row["poor"] for row in rows):
        strata = [[row for row in rows if row["poor"] == label] for label in (0, 1)]
        prune_set = [row for stratum in strata for row in stratum[2::3]]
        grow_set, prefixes = [
            row for stratum in strata for row in stratum[0::3] + stratum[1::3]
        ], [Rule(())]
        while (
            best := max(
                find_splits(grow_set), key=lambda split: split[:2], default=(0,)
            )
        )[0] > 0:
            prefixes.append(Rule((*prefixes[-1].thresholds, best[2])))
            grow_set = list(filter(best[2].holds, grow_set))
        scores = {
            rule: sum(2 * row["poor"] - 1 for row in prune_set if rule.holds(row))
            for rule in prefixes[1:]
        }
        rule = max(scores, key=scores.get, default=None)
        if (
            not rule
            or scores[rule] < 0
            or foil_gain(rule, rows)
            <= len(rule.thresholds) * log2(len(features) * len(rows))
        ):
            break
        rules.append(rule)
        rows = [row for row in rows if not rule.holds(row)]
    return rules


@pytest.mark.parametrize("seed", range(5))
def test_sequential_covering_matches_reference_on_tied_values(seed):
    rng = np.random.default_rng(seed)
    features = dict(
        zip("abc", rng.integers(12, size=(3, 600)).astype(float), strict=True)
    )
    labels = ((features["a"] > 6) & (features["b"] < 5) | (features["c"] > 9)) ^ (
        rng.random(600) < 0.05
    )
    rows = [
        {name: float(features[name][i]) for name in features} | {"poor": int(labels[i])}
        for i in range(600)
    ]
    assert len(
        rules := learn_rules(features, labels)
    ) >= 2 and rules == learn_reference_rules(rows, "abc")


def test_rejected_by_reports_first_matching_rule(spark, folders):
    docs, labels = (
        read_table(spark, folders["sample"], name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels)
    rows = collect_rows(
        evaluate_quality(docs, rules)
        .where("NOT base_failed")
        .withColumns(rule_features())
        .drop("text")
    )
    expected = [
        next((str(rule) for rule in rules if rule.holds(row._asdict())), None)
        for row in rows
    ]
    assert any(expected) and [(row.rejected_by, row.kept) for row in rows] == [
        (rule, not rule) for rule in expected
    ]
