"""Plan byte transfers from old shards to new ones as a min-cost flow. The graph scales with shards, not rows."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

MOVE_COST = 1
ZONE_CROSSING_COST = 1


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    reverse: _Arc | None = None

    @property
    def flow(self) -> int:
        return self.reverse.room


class _FlowNetwork:
    """A flow network, solved by successive shortest paths."""

    def __init__(self) -> None:
        self.arcs: dict[Hashable, list[_Arc]] = defaultdict(list)
        self.forward: dict[Hashable, deque[_Arc]] = defaultdict(deque)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        self.arcs[tail].append(arc)
        self.arcs[head].append(arc.reverse)
        self.forward[tail].append(arc)

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute a min-cost maximum flow by augmenting along the cheapest paths with residual capacity."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: deque(
                    arc
                    for arc in self.arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            while path := _find_augmenting_path(admissible_arcs, source, sink):
                _push_flow(path, min(arc.room for arc in path))

    def take_path(self, source: Hashable, sink: Hashable) -> tuple[list[Hashable], int]:
        """Remove one source-to-sink path from the flow and return its nodes and flow amount."""
        path, node = [], source
        while node != sink:
            while not self.forward[node][0].flow:
                self.forward[node].popleft()
            path.append(self.forward[node][0])
            node = path[-1].head
        amount = min(arc.flow for arc in path)
        _push_flow(path, -amount)
        return [arc.head for arc in path], amount

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the cost and hop count of the shortest path to each reachable node, using Bellman-Ford."""
        distances = {source: (0, 0)}
        frontier = {source: None}
        while frontier:
            nodes, frontier = frontier, {}
            for node in nodes:
                cost, hops = distances[node]
                for arc in self.arcs[node]:
                    if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                        arc.head, (math.inf, 0)
                    ):
                        distances[arc.head], frontier[arc.head] = (
                            cost + arc.cost,
                            hops + 1,
                        ), None
        return distances


def _find_augmenting_path(
    admissible_arcs: Mapping[Hashable, deque[_Arc]], source: Hashable, sink: Hashable
) -> list[_Arc]:
    """Find a path with residual capacity in an acyclic graph, pruning saturated arcs and dead ends in place."""
    path, node = [], source
    while node != sink and (path or admissible_arcs[node]):
        if not admissible_arcs[node]:
            node = path.pop().reverse.head
            admissible_arcs[node].popleft()
        elif admissible_arcs[node][0].room:
            path.append(admissible_arcs[node][0])
            node = path[-1].head
        else:
            admissible_arcs[node].popleft()
    return path


def _push_flow(path: Sequence[_Arc], amount: int) -> None:
    for arc in path:
        arc.room -= amount
        arc.reverse.room += amount


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> dict[tuple[int, int], int]:
    """Return the bytes to transfer for each (old shard, new shard) pair, minimizing data movement.

    New shards are numbered from 0, and bytes that stay in place appear as a transfer from a shard to itself. ``zones``
    optionally maps shards to zones, in which case a cross-zone move costs more than a move within a zone.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    network = _FlowNetwork()
    if total_bytes > sum(capacities):
        raise ValueError(
            f"The new shards hold {sum(capacities)} bytes, but the table has {total_bytes}."
        )
    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size)
        network.add(("old", shard), ("new", shard), size)
        network.add(("old", shard), ("leaving", zones.get(shard)), size, MOVE_COST)
    # Route moves through one hub per zone to keep the number of arcs linear in the number of shards.
    for zone in dict.fromkeys([None, *zones.values()]):
        network.add(("leaving", zone), ("arriving", zone), total_bytes)
        network.add(("leaving", zone), "between zones", total_bytes, ZONE_CROSSING_COST)
        network.add("between zones", ("arriving", zone), total_bytes)
    for shard, capacity in enumerate(capacities):
        network.add(("arriving", zones.get(shard)), ("new", shard), capacity)
        network.add(("new", shard), "sink", capacity)
    network.saturate("source", "sink")

    transfers = defaultdict(int)
    while total_bytes:
        ((_, old_shard), *_, (_, new_shard), _), amount = network.take_path(
            "source", "sink"
        )
        transfers[old_shard, new_shard] += amount
        total_bytes -= amount
    return dict(transfers)
