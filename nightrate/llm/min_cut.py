"""Minimum-cost binary labelling of a small graph via maximum flow (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


def min_cut_labels(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimise the sum of unary and pairwise costs, breaking ties by fewest `True` labels.

    A node costs the magnitude of its score if the score is positive and it is labelled `False`, or if the score is
    negative and it is labelled `True`. These are its source and sink capacities. An edge (u, v, capacity) costs its
    capacity if its endpoints have different labels. At maximum flow, the nodes still reachable from the source in the
    residual graph are labelled `True`.
    """
    terminal = list(scores)
    residual: list[dict[int, int]] = [{} for _ in terminal]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        predecessors, end_nodes = _find_augmenting_paths(terminal, residual)
        if not end_nodes:
            return [node in predecessors for node in range(len(terminal))]
        for end_node in end_nodes:
            _augment(end_node, predecessors, terminal, residual)


def _find_augmenting_paths(
    terminal: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int | None], list[int]]:
    """Run BFS from the source and return the predecessor map and the visited nodes with residual sink capacity."""
    predecessors: dict[int, int | None] = {
        node: None for node, capacity in enumerate(terminal) if capacity > 0
    }
    queue, end_nodes = deque(predecessors), []
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors:
                predecessors[neighbour] = node
                (end_nodes if terminal[neighbour] < 0 else queue).append(neighbour)
    return predecessors, end_nodes


def _augment(
    end_node: int,
    predecessors: dict[int, int | None],
    terminal: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push the bottleneck flow along the augmenting path that ends at `end_node`."""
    path = [end_node]
    while (predecessor := predecessors[path[-1]]) is not None:
        path.append(predecessor)
    flow = min(
        terminal[path[-1]],
        -terminal[end_node],
        *(residual[u][v] for v, u in pairwise(path)),
    )
    terminal[path[-1]] -= flow
    terminal[end_node] += flow
    for v, u in pairwise(path):
        residual[u][v] -= flow
        residual[v][u] += flow
