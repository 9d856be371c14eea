"""A small classifier that predicts which partitions are likely to contain a vector's nearest neighbours.

It is trained on a balanced partition of a sample's k-NN graph and generalizes to the whole vector space. See Dong,
Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from dataclasses import dataclass

import numpy as np

from tarmac.llm.distances import find_nearest_rows
from tarmac.llm.graph_partitions import balanced_partition

GRAPH_NEIGHBOURS = 20

_HIDDEN_UNITS = 128
_BATCH_SIZE = 256
_EPOCHS = 12
_MIN_STEPS = 200
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1.0

# Standardized inputs are clipped to this magnitude so that extreme outliers cannot cause overflow.
_CLIP_LIMIT = 100


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer over centred and scaled vectors. The last row of each weight matrix is its bias."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bisections: int) -> "Router":
        """Learn ``2 ** bisections`` partitions, with soft labels from each vector's own and neighbours' partitions."""
        row_ids = np.arange(len(sample))
        src, dst, _ = find_nearest_rows(
            sample, row_ids, sample, row_ids, GRAPH_NEIGHBOURS
        )
        partition_ids = balanced_partition(len(sample), src, dst, bisections)

        rng = np.random.default_rng(0)
        centre = np.median(sample, axis=0)
        shapes = (sample.shape[1] + 1, _HIDDEN_UNITS), (
            _HIDDEN_UNITS + 1,
            1 << bisections,
        )
        layers = (
            rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
            for shape in shapes
        )
        router = cls(
            centre,
            float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0,
            *layers
        )
        router._train(
            sample,
            np.column_stack(
                [partition_ids, partition_ids[dst].reshape(len(sample), -1)]
            ),
            rng,
        )
        return router

    @property
    def partitions(self) -> int:
        return self.output.shape[1]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partition logits (unnormalized log probabilities)."""
        return self._forward(self._inputs(vectors))[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return _add_bias_column(
            ((vectors - self.centre) / self.scale)
            .clip(-_CLIP_LIMIT, _CLIP_LIMIT)
            .astype(np.float32)
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = _add_bias_column(np.maximum(inputs @ self.hidden, 0))
        return activations, activations @ self.output

    def _train(
        self, sample: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize cross-entropy over each row's labels, using RMSprop with weight decay and learning rate decay."""
        inputs = self._inputs(sample)
        layers = (self.hidden, self.output)
        mean_squares = [np.zeros_like(layer) for layer in layers]
        steps = max(_EPOCHS * len(sample) // _BATCH_SIZE, _MIN_STEPS)
        for step in range(steps):
            batch = rng.integers(len(sample), size=_BATCH_SIZE)
            activations, logits = self._forward(inputs[batch])
            errors = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors /= errors.sum(axis=1, keepdims=True)
            np.subtract.at(
                errors,
                (np.arange(_BATCH_SIZE)[:, None], labels[batch]),
                np.float32(1 / labels.shape[1]),
            )
            gradients = (
                inputs[batch].T @ (errors @ self.output.T * (activations > 0))[:, :-1],
                activations.T @ errors,
            )
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            for layer, gradient, mean_square in zip(
                layers, gradients, mean_squares, strict=True
            ):
                mean_square += (gradient**2 - mean_square) / min(step + 1, 100)
                layer -= learning_rate * (
                    gradient / (np.sqrt(mean_square) + 1e-6) + _WEIGHT_DECAY * layer
                )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix), np.float32)])
