"""A directed graph over vectors for greedy nearest-neighbour search, with robustly pruned edges.

Everything works on batches of points at a time.  Distances are squared
Euclidean; ``lifted`` turns the search for the largest inner product into one for
the least distance.
"""

from __future__ import annotations

import numpy as np

# A neighbour makes another needless if that one is this much nearer to it than to the point.
RELAX = 1.2
# Points that enter the graph together, and that are worked on at a time.
ENTER, BATCH = 2048, 512


def lifted(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that gives all the same length.

    Their distance to a query (whose own extra component is 0) then falls as the
    inner product grows.
    """
    squares = (vectors ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _distances(data: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """From each point to its own row of ids; endless for the filler -1."""
    apart = np.einsum("bmd,bmd->bm", *(2 * [data[ids] - points[:, None]]))
    return np.where(ids < 0, np.inf, apart)


def beam_search(data: np.ndarray, graph: np.ndarray, start: int, points: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest ids found for each point, nearest first, and the ids passed on the way.

    Each step looks at the neighbours of the nearest id not looked at yet, until
    the beam holds none; -1 fills up.
    """
    rows = np.arange(len(points))
    beam = np.full((len(points), width), -1)
    beam[:, 0] = start
    near = _distances(data, beam, points)
    done = beam < 0
    seen = np.zeros((len(points), len(data) + 1), bool)  # the last column is the filler's
    seen[:, start] = seen[:, -1] = True
    path = []
    while len(active := rows[~done.all(axis=1)]):
        place = (~done[active]).argmax(axis=1)
        current = beam[active, place]
        done[active, place] = True
        step = np.full(len(points), -1)
        step[active] = current
        path.append(step)
        following = graph[current]
        following = np.where(seen[active[:, None], following], -1, following)
        seen[active[:, None], following] = True
        ids = np.concatenate([beam[active], following], axis=1)
        apart = np.concatenate([near[active], _distances(data, following, points[active])], axis=1)
        flags = np.concatenate([done[active], following < 0], axis=1)
        best = np.argsort(apart, axis=1, kind="stable")[:, :width]
        beam[active], near[active], done[active] = (np.take_along_axis(x, best, 1) for x in (ids, apart, flags))
    return beam, np.array(path).T


def pruned(data: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` candidates for each point, nearest first, that no chosen one makes needless."""
    candidates = np.where(candidates == points[:, None], -1, candidates)
    ordered = np.sort(candidates, axis=1)  # drop repeated candidates
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    apart = _distances(data, ordered, data[points])
    best = np.argsort(apart, axis=1)[:, :3 * degree]
    ids, apart = np.take_along_axis(ordered, best, 1), np.take_along_axis(apart, best, 1)
    held = data[ids]
    squares = (held ** 2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None] - 2 * (held @ held.transpose(0, 2, 1))
    chosen, rows, open_ = np.full((len(points), degree), -1), np.arange(len(points)), ids >= 0
    for k in range(degree):
        if not open_.any():
            break
        place = open_.argmax(axis=1)
        pick = np.where(open_[rows, place], ids[rows, place], -1)
        chosen[:, k] = pick
        open_ &= (RELAX ** 2 * between[rows, place] > apart) & (ids != pick[:, None])
    return chosen


def build(data: np.ndarray, degree: int, width: int, seed: int = 4) -> tuple[np.ndarray, int]:
    """The graph (``degree`` neighbours a row, -1 fills up) and the id where searches start.

    Points enter in random order.  A greedy search over those already there
    proposes each point's neighbours; pruning keeps diverse ones, which get an
    edge back and are pruned in turn when they have too many.
    """
    graph = np.full((len(data), degree), -1)
    start = int(((data - data.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(seed).permutation(len(data))
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < len(data):
        batch = order[done:done + min(ENTER, done)]
        before = graph.copy()
        for part in np.split(batch, range(BATCH, len(batch), BATCH)):
            beam, path = beam_search(data, before, start, data[part], width)
            graph[part] = pruned(data, part, np.concatenate([beam, path], axis=1), degree)
        sources, places = np.nonzero(graph[batch] >= 0)
        targets, sources = graph[batch][sources, places], batch[sources]
        by_target = np.argsort(targets, kind="stable")
        targets, sources = targets[by_target], sources[by_target]
        changed, first, counts = np.unique(targets, return_index=True, return_counts=True)
        offered = np.full((len(changed), counts.max()), -1)
        offered[np.repeat(np.arange(len(changed)), counts), np.arange(len(targets)) - np.repeat(first, counts)] = sources
        for at in range(0, len(changed), BATCH):
            part = changed[at:at + BATCH]
            graph[part] = pruned(data, part, np.concatenate([graph[part], offered[at:at + BATCH]], axis=1), degree)
        done += len(batch)
    return graph, start
