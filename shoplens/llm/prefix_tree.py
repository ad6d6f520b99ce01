"""Which of a few hundred token sets are similar, found with a prefix tree."""

from __future__ import annotations

import numpy as np


def similar_sets(sets: list[np.ndarray], percent: int, probes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of sets with ``100 * |common| >= percent * |union|``, enough to connect all that are linked.

    A pair already connected through others is left out, so the result never
    has more pairs than sets.  With ``probes`` (booleans) only pairs with such
    a set are looked for.  Empty sets are similar to nothing.

    The sets' tokens are put in one order, the most widespread first, and the
    sets stored as paths of a tree, so that sets alike share the start of their
    paths.  Each set then walks the tree once: a stretch of tokens is compared
    once for all sets below it, and a subtree is left as soon as the overlap so
    far and the tokens that remain on both sides cannot reach the threshold, or
    all its sets are connected with the walking one already.
    """
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    if len(sets) < 2:
        return []
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    shared = int((counts > 1).sum())  # tokens of one set alone count in sizes only
    paths = []
    for end, size in zip(np.cumsum(sizes), sizes):
        path = np.sort(rank[token[end - size : end]])
        paths.append(path[: np.searchsorted(path, shared)])
    by_path = sorted((i for i in range(len(sets)) if sizes[i]), key=lambda i: paths[i].astype(">u4").tobytes())
    nodes = _tree([paths[i] for i in by_path], sizes[by_path])
    at = np.array(by_path, int)
    found: list[tuple[int, int]] = []
    holds = np.zeros(shared, bool)
    for place, x in enumerate(by_path):
        if probes is not None and not probes[x]:
            continue
        own, size = paths[x], int(sizes[x])
        holds[own] = True
        stack = [(0, 0)]
        while stack:
            node, overlap = stack.pop()
            first, last, stretch, rest, smallest, below = nodes[node]
            if probes is None and last <= place + 1 or (labels[at[first:last]] == labels[x]).all():
                continue
            if len(stretch):
                overlap += int(np.count_nonzero(holds[stretch]))
                left = len(own) - int(np.searchsorted(own, stretch[-1], "right"))
            else:
                left = len(own)
            if (overlap + min(left, rest)) * (100 + percent) < percent * (size + smallest):
                continue
            if last - first > 1:
                stack += [(child, overlap) for child in below]
                continue
            y = at[first]
            if 100 * overlap >= percent * (size + int(sizes[y]) - overlap) and labels[x] != labels[y]:
                found.append((x, int(y)))
                labels[labels == labels[y]] = labels[x]
        holds[own] = False
    return found


def _tree(paths: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int, np.ndarray, int, int, list[int]]]:
    """Nodes of the prefix tree of sorted ``paths``; the first is the root.

    A node has the range of paths below it, its stretch of tokens, the most
    tokens that any of them has after it, their smallest set, and its children.
    """
    common = np.zeros(len(paths), int)  # tokens that a path shares with the one before
    for i in range(1, len(paths)):
        a, b = paths[i - 1], paths[i]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        common[i] = differ[0] if len(differ) else n
    lengths = np.array([len(p) for p in paths])
    nodes: list = []
    todo = [(0, len(paths), 0, None)] if paths else []
    while todo:
        first, last, depth, parent = todo.pop()
        end = int(common[first + 1 : last].min()) if last - first > 1 else int(lengths[first])
        if parent is not None:
            nodes[parent][5].append(len(nodes))
        cuts = [first, *(first + 1 + np.flatnonzero(common[first + 1 : last] == end)), last] if last - first > 1 else []
        todo += [(a, b, end, len(nodes)) for a, b in zip(cuts, cuts[1:])]
        nodes.append((first, last, paths[first][depth:end], int(lengths[first:last].max()) - end, int(sizes[first:last].min()), []))
    return nodes or [(0, 0, np.zeros(0, int), 0, 0, [])]
