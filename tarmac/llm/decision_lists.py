"""Decision lists over numeric features, learned by sequential covering and applied as a single CASE expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping):
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that can be evaluated on either NumPy arrays or Spark columns."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Mapping):
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Return the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(features: Mapping[str, np.ndarray], labels: np.ndarray) -> list[Rule]:
    """Learn rules for the positive rows by sequential covering. Row order must be arbitrary but deterministic.

    Each rule is grown on two thirds of the uncovered rows and pruned on the held-out third. Learning stops at the first
    rule that fails on the holdout set, or whose information gain does not exceed its description length.
    """
    rules = []
    while labels.any():
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        thresholds = _grow_rule(
            _subset_features(features, ~is_holdout), labels[~is_holdout]
        )
        rule = _prune_rule(
            thresholds, _subset_features(features, is_holdout), labels[is_holdout]
        )
        if rule is None:
            break
        covered = rule.holds(features)
        description_length = len(rule.thresholds) * np.log2(len(features) * len(labels))
        if (
            _information_gain(labels[covered].sum(), covered.sum(), labels.mean())
            <= description_length
        ):
            break
        rules.append(rule)
        features = _subset_features(features, ~covered)
        labels = labels[~covered]
    return rules


def _subset_features(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _information_gain(n_positive, n_covered, prior: float):
    """Return the FOIL information gain, in bits, of covering ``n_covered`` rows with ``n_positive`` positives."""
    return n_positive * (
        np.log2(np.maximum(n_positive, 1) / n_covered) - np.log2(prior)
    )


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain threshold until only positive rows are covered or no split has positive gain."""
    thresholds = []
    while not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name], labels)
        ]
        gain, _, best_threshold = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        thresholds.append(best_threshold)
        covered = best_threshold.holds(features)
        features, labels = _subset_features(features, covered), labels[covered]
    return thresholds


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return a feature's best upper and lower bounds as ``(gain, margin, threshold)``. The margin breaks ties."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    sides = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(values) - rows_below),
    }
    splits = []
    for above, (n_positive, n_covered) in sides.items():
        gains = _information_gain(n_positive, n_covered, labels.mean())
        lower, upper = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (upper - lower) / values.std(),
                Threshold(name, above, float(lower + upper) / 2),
            )
        )
    return splits


def _prune_rule(
    thresholds: Sequence[Threshold],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
) -> Rule | None:
    """Return the shortest prefix of ``thresholds`` with the best holdout accuracy.

    Returns None if no prefix covers at least as many positive rows as negative ones.
    """
    prefixes = [
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    ]
    scores = [np.where(labels, 1, -1)[rule.holds(features)].sum() for rule in prefixes]
    return prefixes[np.argmax(scores)] if max(scores, default=-1) >= 0 else None
