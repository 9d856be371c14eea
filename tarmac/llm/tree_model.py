"""A tree-structured conditional random field with exact sum-product inference and maximum likelihood training."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tarmac.llm.arrays import group_offsets


class Forest:
    """A collection of trees stored as flat arrays and traversed level by level. A root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        order = np.argsort(depths, kind="stable")
        self.levels = [
            order[start:end] for start, end in pairwise(group_offsets(depths[order]))
        ][1:]

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors."""
        max_values = values.copy()
        for nodes in self.levels:
            max_values[nodes] = np.maximum(
                max_values[nodes], max_values[self.parents[nodes]]
            )
        return max_values


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials, indexed as ``nodes[feature, state]`` and ``edges[child_type, parent_state, child_state]``."""

    nodes: np.ndarray
    edges: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, node_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities of each node's states and of each (parent, child) state pair.

        The upward pass sends each parent the log score of a child's subtree for every parent state. The downward
        pass combines the resulting conditionals with the parent's marginal to compute the child's.
        """
        subtree_scores = np.einsum("nf,fs->ns", features, self.nodes)
        edge_probs = np.zeros((len(subtree_scores), *self.edges.shape[1:]))
        for nodes in reversed(forest.levels):
            edge_probs[nodes], message = _softmax_with_log_norm(
                self.edges[node_types[nodes]] + subtree_scores[nodes, None, :]
            )
            np.add.at(subtree_scores, forest.parents[nodes], message)
        node_probs, _ = _softmax_with_log_norm(subtree_scores)
        for nodes in forest.levels:
            edge_probs[nodes] *= node_probs[forest.parents[nodes], :, None]
            node_probs[nodes] = np.einsum("nps->ns", edge_probs[nodes])
        return node_probs, edge_probs

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        node_types: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 1.0,
        tolerance: float = 1e-4,
    ) -> "TreeModel":
        """Return a model fitted to ``labels`` by MAP estimation, with a Gaussian prior centred on this model."""
        prior_weights = np.concatenate([self.nodes.ravel(), self.edges.ravel()])
        node_ids = np.arange(len(labels))
        parent_labels = labels[forest.parents]
        has_parent = forest.parents != node_ids
        type_one_hot = np.eye(len(self.edges))[node_types]

        def build_model(weights: np.ndarray) -> TreeModel:
            nodes, edges = np.split(weights, [self.nodes.size])
            return TreeModel(
                nodes.reshape(self.nodes.shape), edges.reshape(self.edges.shape)
            )

        def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            node_probs, edge_probs = build_model(weights).marginals(
                forest, features, node_types
            )
            # The joint probability factorises into P(root) times P(child | parent) for every child.
            log_marginals = np.log(node_probs[node_ids, labels] + 1e-300)
            log_conditionals = (
                np.log(edge_probs[node_ids, parent_labels, labels] + 1e-300)
                - log_marginals[forest.parents]
            )
            node_probs[node_ids, labels] -= 1
            edge_probs[node_ids, parent_labels, labels] -= has_parent
            grads = np.einsum("nf,ns->fs", features, node_probs), np.einsum(
                "nk,nps->kps", type_one_hot, edge_probs
            )
            delta = weights - prior_weights
            loss = (
                l2_penalty * delta @ delta / 2
                - np.where(has_parent, log_conditionals, log_marginals).sum()
            )
            return loss, l2_penalty * delta + np.concatenate(
                [grad.ravel() for grad in grads]
            )

        return build_model(_minimise_bfgs(loss_and_grad, prior_weights, tolerance))


def _softmax_with_log_norm(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax over the last axis and its log normaliser (log-sum-exp)."""
    max_score = np.maximum.reduce(
        [scores[..., state] for state in range(scores.shape[-1])]
    )
    exp_scores = np.exp(scores - max_score[..., None])
    total = np.einsum("...s->...", exp_scores)
    return exp_scores / total[..., None], max_score + np.log(total)


def _minimise_bfgs(loss_and_grad, weights: np.ndarray, tolerance: float) -> np.ndarray:
    """Minimise a strictly convex loss using BFGS with backtracking line search.

    Stops when the predicted relative decrease in the loss is at most ``tolerance``.
    """
    loss, grad = loss_and_grad(weights)
    inv_hessian = np.eye(len(weights))
    while True:
        step = -inv_hessian @ grad
        step /= max(np.abs(step).max(), 1)
        if -grad @ step <= tolerance * max(loss, 1):
            return weights
        while (trial := loss_and_grad(weights + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        grad_delta = trial[1] - grad
        if step @ grad_delta <= 0:
            return weights
        projection = np.eye(len(weights)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        weights, (loss, grad) = weights + step, trial
