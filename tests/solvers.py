"""Single-machine textbook solvers used as reference implementations for the planning jobs."""

from collections import Counter, defaultdict

import numpy as np


def max_matching_size(adjacency: np.ndarray) -> int:
    """Return the maximum bipartite matching size for a boolean adjacency matrix, using augmenting paths."""
    matched_row = np.full(adjacency.shape[1], -1)
    matched_column = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        predecessors = np.full(adjacency.shape[1], -1)
        queue = [start]
        for row in queue:
            new_columns = np.flatnonzero(adjacency[row] & (predecessors < 0))
            predecessors[new_columns] = row
            if len(unmatched_columns := new_columns[matched_row[new_columns] < 0]):
                column = unmatched_columns[0]
                while column >= 0:
                    row = matched_row[column] = predecessors[column]
                    matched_column[row], column = column, matched_column[row]
                break
            queue += matched_row[new_columns].tolist()
    return int((matched_column >= 0).sum())


def min_assignment_cost(costs: np.ndarray) -> int:
    """Return the minimum cost of assigning each row to a distinct column, using the Hungarian algorithm."""
    costs, n_columns = costs.astype(float), costs.shape[1]
    row_potentials = np.zeros(len(costs))
    column_potentials = np.zeros(n_columns + 1)
    matched_row = np.full(n_columns + 1, -1)
    for start in range(len(costs)):
        matched_row[n_columns], column = start, n_columns
        slack = np.full(n_columns + 1, np.inf)
        predecessors = np.zeros(n_columns + 1, int)
        visited = np.zeros(n_columns + 1, bool)
        while (row := matched_row[column]) >= 0:
            visited[column] = True
            reduced_costs = (
                np.append(costs[row], np.inf) - row_potentials[row] - column_potentials
            )
            improved = ~visited & (reduced_costs < slack)
            slack[improved], predecessors[improved] = reduced_costs[improved], column
            column = np.where(visited, np.inf, slack).argmin()
            delta = slack[column]
            row_potentials[matched_row[visited]] += delta
            column_potentials[visited] -= delta
            slack[~visited] -= delta
        while column != n_columns:
            matched_row[column], column = (
                matched_row[predecessors[column]],
                predecessors[column],
            )
    return int(
        sum(
            costs[row, column]
            for column, row in enumerate(matched_row[:n_columns])
            if row >= 0
        )
    )


def max_flow(arcs: list[tuple], source, sink) -> tuple[int, dict]:
    """Return the maximum flow and residual graph for ``(tail, head, capacity)`` arcs, using Edmonds-Karp."""
    residual = defaultdict(Counter)
    for tail, head, capacity in arcs:
        residual[tail][head] += capacity
    total_flow = 0
    while sink in (predecessors := find_reachable_nodes(residual, source, sink)):
        path, node = [], sink
        while node != source:
            path.append((predecessors[node], node))
            node = predecessors[node]
        bottleneck = min(residual[tail][head] for tail, head in path)
        total_flow += bottleneck
        for tail, head in path:
            residual[tail][head] -= bottleneck
            residual[head][tail] += bottleneck
    return total_flow, residual


def find_reachable_nodes(residual: dict, start, target=None) -> dict:
    """Map each reachable node in the residual graph to its predecessor, using BFS until ``target`` is found."""
    predecessors, queue = {start: None}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in predecessors and target not in predecessors:
                predecessors[neighbor] = node
                queue.append(neighbor)
    return predecessors
