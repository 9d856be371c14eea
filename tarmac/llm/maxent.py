"""A maximum-entropy model for next-symbol prediction, using feature hashing and a hierarchical softmax.

Every symbol is a leaf of a class tree, and P(symbol | history) is the product of P(branch | class, history) along its
path. Each history feature is hashed together with the class to one row of a weight table, so a token accesses only a
few short rows regardless of vocabulary size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np

from tarmac.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64
from tarmac.llm.class_tree import WIDTH, ClassTree

# The lags of the symbols that each feature combines: the bigram, the trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

# Sentinel for an out-of-vocabulary word at scoring time. It has no leaf and no weights.
UNSEEN = -2

# By default, each template has 2**HASH_BITS weight rows.
HASH_BITS = 16

_HISTORY_LENGTH = max(map(max, TEMPLATES))
_PREFIXES = sorted(
    {template[: i + 1] for template in TEMPLATES for i in range(len(template))}
)
_BATCH_BITS = 12
_BATCH_TOKENS = 1 << _BATCH_BITS
_START_SYMBOL = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Batches are scored in blocks of this many tokens, so that their rows stay in the CPU cache.
_BLOCK_TOKENS = 2048

# Weights are stored and transferred as fixed-point integers, clipped so that a token's sum fits in 16 bits.
_WEIGHT_SCALE = np.float32(2**-10)
_LARGEST_WEIGHT = np.iinfo(np.int16).max // len(TEMPLATES)

# A row's step size decays with the square root of its update count. Damping keeps a step from greatly exceeding the
# row's mean gradient.
_LEARNING_RATE = 1.0
_WARM_UP = 16
_DAMPING = 0.5


@dataclass
class MaxEntModel:
    """A model whose ``weights`` adjust the priors of the ``tree``. ``seen`` is the update count of each weight row."""

    tree: ClassTree
    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        repeats: np.ndarray | int = 1,
        hash_bits: int = HASH_BITS,
    ) -> Self:
        """Initialize a unigram model from positive counts, each of which applies to ``repeats`` symbols."""
        tree = ClassTree.from_counts(counts, np.broadcast_to(repeats, counts.shape))
        num_rows = len(TEMPLATES) << hash_bits
        return cls(
            tree, np.zeros((num_rows, WIDTH), np.int16), np.zeros(num_rows, np.int64)
        )

    @classmethod
    def from_arrays(cls, arrays: dict) -> Self:
        return cls(**arrays | {"tree": ClassTree(**arrays["tree"])})

    def arrays(self) -> dict:
        """Return the model as plain arrays and lists, which a task can unpickle without this package installed."""
        return vars(self) | {"tree": vars(self.tree)}

    @property
    def hash_bits(self) -> int:
        return (len(self.seen) // len(TEMPLATES)).bit_length() - 1

    def log_probabilities(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol, for concatenated texts of the given sizes.

        ``UNSEEN`` scores 0. Features that contain it are masked, since they would hash to unrelated weights.
        """
        return self.scorer()(symbols, sizes)

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a reusable ``log_probabilities`` function bound to a snapshot of the current weights."""
        weights = _allocate_aligned(len(self.weights) + 1, np.int16)
        weights[:-1], weights[-1] = self.weights, 0
        return partial(self._score, weights)

    def learn(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run ``learn_portions`` on a single chunk of texts that fits in memory."""
        return self.learn_portions([(symbols, sizes)])

    def learn_portions(
        self, chunks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, ...]:
        """Train a copy of the model for one SGD epoch, shuffling each chunk deterministically.

        Returns the indices of the updated rows, their update counts, and their weight deltas.

        A token's gradient is its one-hot outcome minus the predicted distribution. Sampling one outcome from that
        distribution with the Gumbel-max trick gives an unbiased estimate, so a step writes only two weights per row.
        """
        weights = np.multiply(
            self.weights,
            _WEIGHT_SCALE,
            out=_allocate_aligned(len(self.weights), np.float32),
        )
        model = MaxEntModel(self.tree, weights, self.seen)
        for symbols, sizes in chunks:
            # Use 32-bit counters where possible to leave more CPU cache for the weights.
            max_count = model.seen.max() + len(symbols) * self.tree.depths[-1]
            model.seen = model.seen.astype(np.int32 if max_count < 2**31 else np.int64)
            model._pass_over(symbols, sizes)
        rows = np.flatnonzero(model.seen != self.seen)
        weights /= _WEIGHT_SCALE
        deltas = (
            np.rint(weights, out=weights)
            .clip(-_LARGEST_WEIGHT, _LARGEST_WEIGHT, out=weights)
            .astype(np.int16)
        )
        deltas -= self.weights
        return rows, (model.seen - self.seen)[rows], deltas.take(rows, axis=0)

    def update(self, rows: np.ndarray, counts: np.ndarray, deltas: np.ndarray) -> None:
        """Apply the result of ``learn``, or an average of such results across shards."""
        self.seen[rows] += counts
        self.weights[rows] += deltas

    def _score(
        self, weights: np.ndarray, symbols: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute log probabilities. ``weights`` must end in an extra row of zeros, which masked features point to."""
        sequence, positions = _pad_with_start_symbols(symbols, sizes)
        result = np.zeros(len(positions))
        weight_buffers = _ScratchBuffers(np.int16)
        score_buffers = _ScratchBuffers(np.float32)
        for batch in _iter_batches(np.flatnonzero(symbols != UNSEEN), symbols):
            history = _gather_history(sequence, positions[batch])
            log_probs = np.zeros(len(batch))
            is_unseen = history == UNSEEN
            is_masked = np.array(
                [is_unseen[list(template)].any(axis=0) for template in TEMPLATES]
            )
            masked_templates, masked_tokens = np.divmod(
                np.flatnonzero(is_masked), len(batch)
            )
            for tokens, features, biases, bias_rows, outcomes in self._factors(history):
                in_level = masked_tokens >= tokens.start
                features[
                    masked_templates[in_level], masked_tokens[in_level] - tokens.start
                ] = len(self.weights)
                target_scores, normalizers = np.empty((2, len(outcomes)), np.float32)
                for block in _blocks(len(outcomes)):
                    scores = score_buffers.copy(
                        weight_buffers.sum_rows(weights, features[:, block])
                    )
                    scores *= _WEIGHT_SCALE
                    scores += score_buffers.rows(biases, bias_rows[block])
                    target_scores[block] = scores.take(
                        np.arange(0, scores.size, WIDTH) + outcomes[block]
                    )
                    np.einsum(
                        "ij->i", np.exp(scores, out=scores), out=normalizers[block]
                    )
                log_probs[tokens] += target_scores - np.log(normalizers)
            result[batch] = log_probs
        return result

    def _pass_over(self, symbols: np.ndarray, sizes: np.ndarray) -> None:
        sequence, positions = _pad_with_start_symbols(symbols, sizes)
        rng = np.random.default_rng(len(positions))
        rng.shuffle(positions)
        noise = rng.gumbel(size=2 * _BATCH_TOKENS * WIDTH).astype(np.float32)
        buffers = _ScratchBuffers(np.float32)
        for batch in _iter_batches(positions, sequence):
            for _, features, biases, bias_rows, outcomes in self._factors(
                _gather_history(sequence, batch)
            ):
                level_noise = noise[rng.integers(len(noise) // 2) :][
                    : len(outcomes) * WIDTH
                ].reshape(-1, WIDTH)
                samples = np.empty_like(outcomes)
                for block in _blocks(len(outcomes)):
                    scores = buffers.sum_rows(self.weights, features[:, block])
                    scores += buffers.rows(biases, bias_rows[block])
                    scores += level_noise[block]
                    samples[block] = scores.argmax(axis=1)
                self._descend(features, outcomes, samples)

    def _factors(self, history: np.ndarray) -> Iterator[tuple]:
        """Yield the active tokens, feature rows, biases, bias rows and outcomes for each tree level."""
        prefix_hashes = {(): 1}
        for prefix in _PREFIXES:
            prefix_hashes[prefix] = splitmix64(
                prefix_hashes[prefix[:-1]] + history[prefix[-1]].view(np.uint64)
            )
        contexts = np.array([prefix_hashes[template] for template in TEMPLATES])
        bits = self.hash_bits
        contexts *= _HASH_MULTIPLIER
        row_offsets = np.arange(len(TEMPLATES), dtype=np.uint64) << bits
        for level, (tokens, classes, bias_rows, outcomes) in enumerate(
            self.tree.descend(history[0])
        ):
            class_hashes = classes.view(np.uint64) * _HASH_MULTIPLIER
            features = np.empty((len(TEMPLATES), len(class_hashes)), np.uint64)
            for rows, context, row_offset in zip(
                features, contexts[:, tokens], row_offsets, strict=True
            ):
                np.add(context, class_hashes, out=rows)
                rows >>= 64 - bits
                rows |= row_offset
            yield tokens, features.view(np.int64), self.tree.biases[
                level
            ], bias_rows, outcomes

    def _descend(
        self, features: np.ndarray, outcomes: np.ndarray, samples: np.ndarray
    ) -> None:
        weights = self.weights.ravel()
        ones = np.ones(len(outcomes), self.seen.dtype)
        for rows in features:
            previous_counts = self.seen.take(rows, mode="clip")
            np.add.at(self.seen, rows, ones)
            counts = self.seen.take(rows, mode="clip")
            steps = counts.astype(np.float64)
            steps += _WARM_UP
            np.sqrt(steps, out=steps)
            steps += _DAMPING * (counts - previous_counts).astype(np.float64)
            steps = np.divide(_LEARNING_RATE, steps, out=steps).astype(np.float32)
            offsets = rows * WIDTH
            np.add.at(weights, offsets + outcomes, steps)
            np.subtract.at(weights, np.add(offsets, samples, out=offsets), steps)


class _ScratchBuffers:
    """Two buffers reused across token blocks: an accumulator, and one for the gathered rows that are added to it."""

    def __init__(self, kind: type):
        self._sums = _allocate_aligned(_BLOCK_TOKENS, kind)
        self._rows = _allocate_aligned(_BLOCK_TOKENS, kind)

    def rows(self, table: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return table.take(indices, 0, self._rows[: len(indices)], "clip")

    def sum_rows(self, table: np.ndarray, features: np.ndarray) -> np.ndarray:
        sums = table.take(features[0], 0, self._sums[: features.shape[1]], "clip")
        for indices in features[1:]:
            sums += self.rows(table, indices)
        return sums

    def copy(self, values: np.ndarray) -> np.ndarray:
        sums = self._sums[: len(values)]
        sums[:] = values
        return sums


def _iter_batches(positions: np.ndarray, symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield consecutive batches of positions, each sorted by symbol so that adjacent tokens take similar tree paths."""
    for start in range(0, len(positions), _BATCH_TOKENS):
        batch = positions[start : start + _BATCH_TOKENS]
        sort_keys = symbols.take(batch) << _BATCH_BITS | np.arange(len(batch))
        sort_keys.sort()
        yield batch.take(sort_keys & _BATCH_TOKENS - 1)


def _blocks(num_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_TOKENS)
        for start in range(0, num_tokens, _BLOCK_TOKENS)
    )


def _allocate_aligned(num_rows: int, kind: type) -> np.ndarray:
    """Allocate an uninitialized table aligned to its row size, so that reading a row fetches no extra cache line."""
    buffer = np.empty((num_rows + 1) * WIDTH, kind)
    return buffer[-buffer.ctypes.data // buffer.itemsize % WIDTH :][
        : num_rows * WIDTH
    ].reshape(num_rows, WIDTH)


def _gather_history(sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a matrix with the symbols at ``positions`` in row 0, and the symbols at lag ``k`` in row ``k``."""
    history = np.empty((_HISTORY_LENGTH + 1, len(positions)), np.int64)
    window_starts = positions - _HISTORY_LENGTH
    for lag, row in enumerate(history):
        sequence[_HISTORY_LENGTH - lag :].take(window_starts, out=row, mode="clip")
    return history


def _pad_with_start_symbols(
    symbols: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text so that no history crosses a text boundary. Return the sequence and the symbols' positions."""
    offsets = sizes_to_offsets(sizes + _HISTORY_LENGTH)
    positions = concat_ranges(offsets[:-1] + _HISTORY_LENGTH, sizes)
    sequence = np.full(offsets[-1], _START_SYMBOL, np.int64)
    sequence[positions] = symbols
    return sequence, positions
