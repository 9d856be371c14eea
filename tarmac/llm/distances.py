"""Exact k-nearest-neighbour search between two in-memory blocks of vectors."""

import numpy as np

from tarmac.llm.arrays import factorize_rows, iter_batch_slices, positions_in_group

# Maximum number of elements in a temporary matrix.
_MAX_MATRIX_CELLS = 1 << 20


def find_nearest_rows(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query rows, vector rows and distances of each query's ``k`` nearest neighbours, excluding its own id.

    A matrix product prunes vectors that exceed the k-th distance by more than its rounding error. The remaining
    distances are computed from element-wise differences so that identical vectors tie exactly. Ties are broken by
    the smaller id.
    """
    candidate_rows = _select_candidates(vectors, ids, k)
    centred = vectors[candidate_rows] - vectors[0]
    sq_norms = np.einsum("ij,ij->i", centred, centred)
    tolerance = 8 * (vectors.shape[1] + 2) * np.finfo(float).eps
    kth, results = min(k, len(candidate_rows)) - 1, []
    for batch in iter_batch_slices(
        np.full(len(queries), len(candidate_rows)), _MAX_MATRIX_CELLS
    ):
        centred_queries = queries[batch] - vectors[0]
        scores = -2 * centred_queries @ centred.T
        scores += sq_norms
        is_self = query_ids[batch, None] == ids[candidate_rows]
        scores[is_self] = np.inf
        bounds = np.partition(scores, kth, axis=1)[:, kth] + tolerance * (
            sq_norms.max() + (centred_queries**2).sum(axis=1)
        )
        query_rows, vector_rows = np.divmod(
            np.flatnonzero(~((scores > bounds[:, None]) | is_self)), len(candidate_rows)
        )
        query_rows = query_rows + batch.start
        vector_rows = candidate_rows[vector_rows]
        distances = np.empty(len(vector_rows))
        for pairs in iter_batch_slices(
            np.full(len(vector_rows), vectors.shape[1]), _MAX_MATRIX_CELLS
        ):
            distances[pairs] = np.sqrt(
                np.cumsum(
                    (queries[query_rows[pairs]] - vectors[vector_rows[pairs]]) ** 2,
                    axis=1,
                )[:, -1]
            )
        top_k = top_k_indices(query_rows, ids[vector_rows], distances, k)
        results.append((query_rows[top_k], vector_rows[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def top_k_indices(
    query_rows: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` matches, sorted by query, distance and id."""
    order = np.lexsort((ids, distances, query_rows))
    return order[positions_in_group(query_rows[order]) < k]


def _select_candidates(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the rows with the ``k + 1`` smallest ids per distinct vector, since one id may be the query's own."""
    vector_codes = factorize_rows(vectors)
    order = np.lexsort((ids, vector_codes))
    order = order[positions_in_group(vector_codes[order], ids[order]) == 0]
    return order[positions_in_group(vector_codes[order]) <= k]
