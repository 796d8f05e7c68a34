"""Cutting stock by column generation: which lengths to combine in one sequence.

Works on a histogram of lengths, so its size is bounded by the number of
distinct lengths, whatever the number of pieces.
"""

from __future__ import annotations

import numpy as np

# Patterns are generated until the linear program is within this share of its optimum.
GAP = 0.001


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of highest total price that fits: an unbounded knapsack by dynamic programming."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room], last[room] = value[room - 1], -1
        fitting = int(np.searchsorted(sizes, room, side="right"))
        if fitting:
            gain = prices[:fitting] + value[room - sizes[:fitting]]
            best = int(gain.argmax())
            if gain[best] > value[room]:
                value[room], last[room] = gain[best], best
    counts, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], counts


def _first_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A largest-first plan in which each pattern uses up one size.

    Later patterns do without that size, so the patterns form a triangular basis.
    Returns the patterns as columns, their inverse, and how often each is used.
    """
    patterns, used = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    left, open_sizes, order = demand.copy(), list(range(len(sizes)))[::-1], []
    while open_sizes:
        pattern, room = np.zeros(len(sizes)), capacity
        for i in open_sizes:
            pattern[i], room = divmod(room, sizes[i])
        out = min((i for i in open_sizes if pattern[i]), key=lambda i: left[i] / pattern[i])
        patterns[:, out], used[out] = pattern, left[out] / pattern[out]
        left = np.maximum(left - used[out] * pattern, 0)
        open_sizes.remove(out)
        order.append(out)
    inverse = np.zeros_like(patterns)
    for k, i in enumerate(order):  # forward substitution
        inverse[i, i] = 1.0
        for j in order[:k]:
            if patterns[i, j]:
                inverse[i] -= patterns[i, j] * inverse[j]
        inverse[i] /= patterns[i, i]
    return patterns, inverse, used


def _linear_program(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, fractions allowed, with the fewest sequences.

    Column generation: the prices of the present basis go to the knapsack, whose
    pattern enters the basis if it is worth more than the one sequence it costs.
    """
    patterns, inverse, used = _first_plan(sizes, demand, capacity)
    least = (demand * sizes).sum() / capacity  # no plan takes fewer sequences
    while used.sum() > least * (1 + GAP):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(sizes, prices, capacity)
        least = max(least, used.sum() / value)
        if value <= 1 + 1e-7:
            break
        direction = (inverse * pattern).sum(axis=1)
        ratios = np.divide(used, direction, out=np.full(len(used), np.inf), where=direction > 1e-9)
        out = int(ratios.argmin())
        step = ratios[out]
        used = np.maximum(used - step * direction, 0)
        used[out] = step
        patterns[:, out] = pattern
        row = inverse[out] / direction[out]
        inverse -= direction[:, None] * row
        inverse[out] = row
    return patterns, used


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {size: pieces})`` that together hold exactly the demanded pieces.

    The linear program's patterns are used a whole number of times, rounded
    down; the few pieces left over are filled in largest first.
    """
    left = {s: n for s, n in demand.items() if n > 0}
    plan = [(left.pop(capacity), {capacity: 1})] if capacity in left else []
    if left:
        sizes = np.array(sorted(left))
        patterns, used = _linear_program(sizes, np.array([left[s] for s in sizes.tolist()], float), capacity)
        for column, times in zip(patterns.T.astype(int), np.floor(used + 1e-6).astype(int).tolist()):
            held = {int(s): int(n) for s, n in zip(sizes, column) if n}
            times = min([times, *(left[s] // n for s, n in held.items())])
            if times:
                plan.append((times, held))
                for s, n in held.items():
                    left[s] -= times * n
    while any(left.values()):
        room, held = capacity, {}
        for s in sorted((s for s, n in left.items() if n), reverse=True):
            if n := min(left[s], room // s):
                held[s] = n
                room -= n * s
        times = min(left[s] // n for s, n in held.items())
        plan.append((times, held))
        for s, n in held.items():
            left[s] -= times * n
    return plan
