"""A class tree for hierarchical softmax, with one leaf per symbol of an arbitrarily large vocabulary.

A symbol's path is encoded as an integer with one digit per level, and frequent symbols have shorter paths. Symbols are
grouped into runs of equal frequency, which fully determine paths and priors. Sorted by frequency, the vocabulary of an
n-token corpus has at most sqrt(2 n) runs, so the tree can be sent to executors even when the vocabulary is too large.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tarmac.llm.arrays import sizes_to_offsets, group_offsets

_DIGIT_BITS = 5
WIDTH = 1 << _DIGIT_BITS

# Size of the symbol-to-run lookup table. Symbols beyond it fall back to binary search.
_LISTED_SYMBOLS = 1 << 17


@dataclass(frozen=True)
class ClassTree:
    """Stores each run's first symbol, first path, depth and log prior, and the classes that span runs at each level.

    ``biases`` holds the branch log priors of those ``mixed`` classes, plus a final uniform row shared by all other
    classes. ``listed_runs`` is the symbol-to-run lookup table for the most frequent symbols.
    """

    firsts: np.ndarray
    paths: np.ndarray
    depths: np.ndarray
    log_priors: np.ndarray
    mixed: list[np.ndarray]
    biases: list[np.ndarray]
    listed_runs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, run_lengths: np.ndarray) -> "ClassTree":
        """Build the tree from run-length encoded symbol counts. All counts must be positive."""
        cum_mass = np.r_[0, np.cumsum(counts * run_lengths)]
        log_priors = np.log(counts / cum_mass[-1])
        depths = _compute_depths(log_priors, run_lengths)
        paths = sizes_to_offsets(run_lengths << _DIGIT_BITS * (depths[-1] - depths))
        mixed_classes, biases = [], []
        for shift in _DIGIT_BITS * np.arange(depths[-1])[::-1]:
            classes = np.unique(
                np.minimum(paths, WIDTH ** depths[-1] - 1) >> shift + _DIGIT_BITS
            )
            branch_mass = np.diff(
                np.interp(
                    classes[:, None] * WIDTH + np.arange(WIDTH + 1) << shift,
                    paths,
                    cum_mass,
                )
            )
            branch_mass = np.vstack([branch_mass, np.ones(WIDTH)])
            probs = branch_mass / np.maximum(
                branch_mass.sum(axis=1, keepdims=True), counts.min()
            )
            mixed_classes.append(np.append(classes, np.iinfo(np.int64).max))
            biases.append(
                np.log(
                    probs, out=np.full(probs.shape, -np.inf), where=probs > 0
                ).astype(np.float32)
            )
        run_starts = sizes_to_offsets(run_lengths)
        run_lookup = (
            np.searchsorted(
                run_starts, np.arange(min(run_starts[-1], _LISTED_SYMBOLS)), "right"
            )
            - 1
        )
        return cls(
            run_starts, paths, depths, log_priors, mixed_classes, biases, run_lookup
        )

    def runs_of(self, symbols: np.ndarray) -> np.ndarray:
        runs = self.listed_runs.take(symbols, mode="clip")
        misses = np.flatnonzero(symbols >= len(self.listed_runs))
        runs[misses] = np.searchsorted(self.firsts, symbols[misses], "right") - 1
        return runs

    def descend(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per level, the slice of symbols that reach it and their class ids, ``biases`` rows and branch indices.

        ``symbols`` must be sorted ascending. Their depths are then sorted too, so those reaching a level form a suffix.
        """
        runs = self.runs_of(symbols)
        depths = self.depths[runs]
        max_depth = self.depths[-1]
        paths = self.paths[runs] + (
            symbols - self.firsts[runs] << _DIGIT_BITS * (max_depth - depths)
        )
        for level in range(depths[-1]):
            active = slice(depths.searchsorted(level, "right"), None)
            prefixes = paths[active] >> _DIGIT_BITS * (max_depth - level - 1)
            classes = prefixes >> _DIGIT_BITS
            offsets = group_offsets(classes)
            distinct_classes = classes[offsets[:-1]]
            bias_rows = self.mixed[level].searchsorted(distinct_classes)
            bias_rows[self.mixed[level][bias_rows] != distinct_classes] = (
                len(self.mixed[level]) - 1
            )
            yield active, classes + WIDTH**level, bias_rows.repeat(
                offsets[1:] - offsets[:-1]
            ), prefixes & WIDTH - 1


def _compute_depths(log_priors: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Compute each run's depth from its information content in base-``WIDTH`` digits.

    Depths are rounded down as often as possible while still leaving a leaf for every symbol (Kraft's inequality).
    """
    for slack in np.linspace(1, -1, 129):
        depths = np.maximum.accumulate(
            np.ceil(-log_priors / np.log(WIDTH) - slack).clip(1).astype(np.int64)
        )
        if (
            run_lengths << _DIGIT_BITS * (depths[-1] - depths)
        ).sum() <= WIDTH ** depths[-1]:
            break
    return depths
