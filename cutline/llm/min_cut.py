"""Minimum-cost binary labelling of graph nodes via a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


class _FlowNetwork:
    """Residual graph. A node's `spare` is its residual capacity from the source (positive) or to the sink (negative)."""

    def __init__(self, terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]):
        self.spare = list(terminals)
        self.arcs = [[] for _ in terminals]
        self.head = []
        self.room = []
        for u, v, capacity in edges:
            # Arcs are stored in pairs, so `arc ^ 1` is the reverse of `arc`.
            self.arcs[u].append(len(self.head))
            self.arcs[v].append(len(self.head) + 1)
            self.head += (v, u)
            self.room += (capacity, capacity)

    def distances(self) -> dict[int, int]:
        """Return the BFS distance of every node reachable from the source in the residual graph."""
        queue = [node for node, residual in enumerate(self.spare) if residual > 0]
        distances = dict.fromkeys(queue, 0)
        for node in queue:
            for arc in self.arcs[node]:
                if self.room[arc] and self.head[arc] not in distances:
                    distances[self.head[arc]] = distances[node] + 1
                    queue.append(self.head[arc])
        return distances

    def _augment(self, start: int, path: Sequence[int], end: int) -> None:
        flow = min(
            self.spare[start], -self.spare[end], *(self.room[arc] for arc in path)
        )
        self.spare[start] -= flow
        self.spare[end] += flow
        for arc in path:
            self.room[arc] -= flow
            self.room[arc ^ 1] += flow

    def saturate(self, distances: dict[int, int]) -> None:
        """Push a blocking flow: augment along shortest paths until none has residual capacity."""
        remaining_arcs = {node: self.arcs[node].copy() for node in distances}
        for start in distances:
            node, path = start, []
            while self.spare[start] > 0 and remaining_arcs[start]:
                if self.spare[node] < 0:
                    self._augment(start, path, node)
                    node, path = start, []
                elif not remaining_arcs[node]:
                    node = self.head[path.pop() ^ 1]
                    remaining_arcs[node].pop()
                elif (
                    self.room[arc := remaining_arcs[node][-1]]
                    and distances.get(self.head[arc]) == distances[node] + 1
                ):
                    node = self.head[arc]
                    path.append(arc)
                else:
                    remaining_arcs[node].pop()


def source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut, computed by maximum flow (Dinitz, 1970).

    `terminals` holds each node's sink-side cost minus its source-side cost. Each edge is a pair of nodes and the cost
    of separating them. Ties between minimum cuts are broken in favour of the smallest source side.
    """
    network = _FlowNetwork(terminals, edges)
    while True:
        reachable = network.distances()
        if all(network.spare[node] >= 0 for node in reachable):
            return [node in reachable for node in range(len(terminals))]
        network.saturate(reachable)
