"""Minimum-cost flow over a small network, such as one node per shard or source."""

from __future__ import annotations

from collections import deque


def min_cost_flow(arcs: list[tuple[str, str, int, int]], start: str, end: str) -> list[int]:
    """Flow on each arc ``(from, to, capacity, cost)`` that sends as much as possible at the least cost.

    Successive cheapest augmenting paths; costs must not be negative.
    """
    heads: list[str] = []
    room: list[int] = []
    costs: list[int] = []
    leaving: dict[str, list[int]] = {start: [], end: []}
    for a, b, capacity, cost in arcs:
        for tail, head, free, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving.setdefault(tail, []).append(len(heads))
            heads.append(head)
            room.append(free)
            costs.append(price)
    while True:
        best, via = {start: 0}, {}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for arc in leaving[node]:
                price = best[node] + costs[arc]
                if room[arc] > 0 and price < best.get(heads[arc], price + 1):
                    best[heads[arc]], via[heads[arc]] = price, arc
                    queue.append(heads[arc])
        if end not in via:
            return [room[2 * k + 1] for k in range(len(arcs))]
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = heads[via[node] ^ 1]
        amount = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= amount
            room[arc ^ 1] += amount
