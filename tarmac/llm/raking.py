"""Iterative proportional fitting (raking) of cell sampling probabilities, in memory or over a DataFrame of cells.

A cell's probability is the product of one factor per margin, capped at 1. Given the factors of the secondary margins,
each category of the primary (first) margin can be solved from its own cells alone. The primary margin can therefore
have any cardinality: its cells are grouped once, and each step only sends the secondary factors to the executors and
collects their totals.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import sizes_to_offsets

log = logging.getLogger(__name__)

TOLERANCE = 1e-9

# Margins are considered infeasible if PATIENCE sweeps fail to reduce the maximum error by the fraction LEAST_PROGRESS.
PATIENCE, LEAST_PROGRESS = 25, 0.1

# In the penalized fit, each secondary category's factor is (target tokens / actual tokens) raised to this power.
PENALTY_STRENGTH = 9

_MAX_FACTOR = 1 / TOLERANCE
_CONVERGENCE_THRESHOLD = 1e-7


@dataclass(frozen=True)
class Fit:
    """A mix of ``size`` tokens, with ``factors`` for the secondary margins and cell weights capped at ``ceiling``."""

    size: float
    factors: list[np.ndarray]
    ceiling: float = 1.0


@dataclass(frozen=True)
class Totals:
    """A fit's actual token count (``size``), tokens per secondary category (``reached``) and max weight (``top``)."""

    size: float
    reached: list[np.ndarray]
    top: float


@dataclass(frozen=True)
class Cells:
    """All cells for a subset of the primary margin's categories.

    Each cell has a token count (``tokens``), the zero-based index (``values``) and target ``share`` of its primary
    category, and a category index in each secondary margin (``places``).
    """

    tokens: np.ndarray
    values: np.ndarray
    share: np.ndarray
    places: Sequence[np.ndarray]

    @classmethod
    def from_groups(cls, groups: pa.ListArray) -> "Cells":
        """Build from one list per primary category of structs with ``tokens``, ``share`` and ``places`` fields."""
        cells = groups.flatten()
        tokens, share = (cells.field(name).to_numpy() for name in ("tokens", "share"))
        category_indices = (
            cells.field("places").flatten().to_numpy().reshape(len(cells), -1).T
        )
        return cls(
            tokens, groups.value_parent_indices().to_numpy(), share, category_indices
        )

    def per_value(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted token total of each cell's primary category."""
        return np.bincount(self.values, self.tokens * weights)[self.values]

    def weights(self, fit: Fit) -> np.ndarray:
        """Scale each primary category to its target share, redistributing the excess of capped cells to the rest."""
        base = np.ones(len(self.tokens))
        is_capped = np.zeros(len(self.tokens), bool)
        for factors, indices in zip(fit.factors, self.places, strict=True):
            base *= factors[indices]
        while True:
            scale = safe_ratio(
                np.maximum(fit.size * self.share - self.per_value(is_capped), 0),
                self.per_value(base * ~is_capped),
            )
            weights = np.where(is_capped, 1, base * scale)
            if not (exceeds_cap := weights > fit.ceiling).any():
                return weights
            is_capped |= exceeds_cap

    def totals(self, fit: Fit) -> Totals:
        weights = self.weights(fit)
        weighted_tokens = self.tokens * weights
        marginals = [
            np.bincount(indices, weighted_tokens, len(factors))
            for indices, factors in zip(self.places, fit.factors, strict=True)
        ]
        return Totals(
            weighted_tokens.sum(),
            marginals,
            weights.max(initial=0, where=self.tokens > 0),
        )


def table_totals(groups: DataFrame, fit: Fit) -> Totals:
    """Compute ``Cells.totals`` over a DataFrame with one ``cells`` list per primary category, shuffling only totals."""
    offsets = sizes_to_offsets(np.array([1, *map(len, fit.factors)]))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, max_weight = np.zeros(offsets[-1]), 0.0
        for batch in filter(len, batches):
            totals = Cells.from_groups(batch["cells"]).totals(fit)
            sums = sums + np.concatenate([[totals.size], *totals.reached])
            max_weight = max(max_weight, totals.top)
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "place": nonzero,
                "tokens": sums[nonzero],
                "top": np.full(len(nonzero), max_weight),
            }
        )

    partials = (
        groups.select("cells")
        .mapInArrow(aggregate_partition, "place bigint, tokens double, top double")
        .groupBy("place")
    )
    indices, tokens, max_weights = map(
        np.asarray, partials.agg(F.sum("tokens"), F.max("top")).toArrow().columns
    )
    (size,), *marginals = np.split(
        np.bincount(indices, tokens, offsets[-1]), offsets[1:-1]
    )
    return Totals(size, marginals, max_weights.max(initial=0))


def find_best_fit(
    compute_totals: Callable[[Fit], Totals],
    targets: Sequence[np.ndarray],
    available_tokens: Sequence[np.ndarray],
    budget: float,
    allow_shrink: bool,
) -> Fit:
    """Fit ``budget`` tokens to the secondary margins' ``targets``, or fewer if needed and ``allow_shrink`` is set.

    If the targets are infeasible, match the primary margin and approximate the others. This penalized fit minimizes
    the divergence from the corpus plus ``PENALTY_STRENGTH`` times the secondary margins' divergences from their
    targets. It is unique and, unlike continued raking towards infeasible targets, drives no cell's weight to zero.
    """
    initial_fit = Fit(budget, [np.ones(len(target)) for target in targets])
    # A category whose target requires all of its tokens would converge slowly, so start it at the maximum factor.
    saturated_masks = (
        budget * target >= available * (1 - TOLERANCE)
        for target, available in zip(targets, available_tokens, strict=True)
    )
    if fit := _rake(
        compute_totals,
        targets,
        Fit(budget, [np.where(mask, _MAX_FACTOR, 1) for mask in saturated_masks]),
    ):
        return fit
    if not (
        fit := allow_shrink
        and _rake(compute_totals, targets, replace(initial_fit, ceiling=np.inf))
    ):
        log.warning(
            "The target shares contradict each other on this corpus, so all but the first are only approached"
        )
        return _rake_damped(compute_totals, targets, initial_fit)
    # Scaled down so no weight exceeds 1, this fit is feasible. Binary search up to the budget for the largest such fit.
    fit = Fit(budget / max(compute_totals(fit).top, 1), fit.factors)
    while budget > 1.01 * fit.size:
        midpoint = (fit.size + budget) / 2
        candidate = _rake(compute_totals, targets, replace(fit, size=midpoint))
        fit, budget = (candidate, budget) if candidate else (fit, midpoint)
    return fit


def _rake(
    compute_totals: Callable[[Fit], Totals], targets: Sequence[np.ndarray], fit: Fit
) -> Fit | None:
    """Iterate until all margins match their targets. Return ``None`` only if convergence stalls."""
    totals, prev_error = compute_totals(fit), np.inf
    for sweep in count():
        expected = fit.size * np.concatenate([[1], *targets])
        actual = np.concatenate([[totals.size], *totals.reached])
        max_error = (
            1
            - safe_ratio(
                np.minimum(expected, actual), np.maximum(expected, actual)
            ).min()
        )
        if max_error < TOLERANCE:
            return fit
        if sweep % PATIENCE == 0:
            if max_error > (1 - LEAST_PROGRESS) * prev_error:
                return None
            prev_error = max_error
        prev_fit, (fit, totals) = fit, _sweep(compute_totals, targets, fit, totals, 1)
        if not _max_relative_change(prev_fit, fit):
            return None


def _rake_damped(
    compute_totals: Callable[[Fit], Totals], targets: Sequence[np.ndarray], fit: Fit
) -> Fit:
    """Iterate to convergence with damped factors. Each sweep cuts the distance to the solution by a fixed fraction."""
    totals = compute_totals(fit)
    while True:
        prev_fit, (fit, totals) = fit, _sweep(
            compute_totals,
            targets,
            fit,
            totals,
            PENALTY_STRENGTH / (PENALTY_STRENGTH + 1),
        )
        if _max_relative_change(prev_fit, fit) < _CONVERGENCE_THRESHOLD:
            return fit


def _sweep(
    compute_totals: Callable,
    targets: Sequence[np.ndarray],
    fit: Fit,
    totals: Totals,
    exponent: float,
) -> tuple:
    """Scale each secondary margin to its target in turn. ``compute_totals`` rescales the primary margin after each."""
    for i, target in enumerate(targets):
        scaled = (
            fit.factors[i] * safe_ratio(fit.size * target, totals.reached[i])
        ) ** exponent
        fit = replace(
            fit,
            factors=[
                *fit.factors[:i],
                np.minimum(scaled, _MAX_FACTOR),
                *fit.factors[i + 1 :],
            ],
        )
        totals = compute_totals(fit)
    return fit, totals


def _max_relative_change(before: Fit, after: Fit) -> float:
    return max(
        (
            np.abs(safe_ratio(new, old) - 1).max()
            for old, new in zip(before.factors, after.factors)
        ),
        default=0,
    )


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return ``numerator / denominator``, or 1 where the denominator is zero."""
    return np.divide(
        numerator, denominator, out=np.ones(len(numerator)), where=denominator > 0
    )
