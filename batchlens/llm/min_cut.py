"""Binary node labelling for small graphs using a minimum s-t cut."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    source_caps: Sequence[int],
    sink_caps: Sequence[int],
    edges: Iterable[tuple[int, int, int]],
) -> list[bool]:
    """Return a mask of the source side of a minimum cut, choosing the smallest side on ties.

    ``source_caps`` and ``sink_caps`` are the terminal capacities, and ``edges`` are undirected. The
    maximum flow is computed with shortest augmenting paths. When a search cannot reach the sink,
    all visited nodes are assigned to the source side, so long chains take near-linear time.
    """
    # Saturate the direct source -> node -> sink paths first.
    excess = [supply - demand for supply, demand in zip(source_caps, sink_caps)]
    residual = [defaultdict(int) for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, end = _find_augmenting_path(
                start, residual, excess, is_source_side
            )
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the nearest node with residual sink capacity, or ``None``."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
