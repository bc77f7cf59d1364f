"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links of a node in the upper layers; the bottom layer has twice as many.
LINKS = 16
BUILD_BEAM = 48
#: From this likeness on, vectors count as copies when links are chosen.
COPY = 0.9
#: Nodes linked with all others at first, and at most added at a time.
FIRST, BATCH = 1_024, 4_096
#: Queries that walk through the graph together.
TOGETHER = 512


@dataclass(frozen=True)
class Graph:
    """Vectors, those of the upper layers first, and each layer's links from the bottom up (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _top(ids: np.ndarray, likeness: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most alike of each row, best first."""
    if ids.shape[1] > width:
        best = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        ids, likeness = np.take_along_axis(ids, best, 1), np.take_along_axis(likeness, best, 1)
    order = np.argsort(-likeness, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search in one layer: the nodes found for each query (-1: none) and their likeness."""
    count = len(queries)
    seen = np.zeros((count, len(links)), dtype=bool)
    ids = entry
    likeness = np.einsum("qd,qnd->qn", queries, vectors[ids])
    np.put_along_axis(seen, ids, True, axis=1)
    done = np.zeros(ids.shape, dtype=bool)
    active = np.arange(count)
    while len(active):
        rank = np.where(done[active] | (ids[active] < 0), -np.inf, likeness[active])
        width = min(4, rank.shape[1])
        pick = np.argpartition(-rank, width - 1, axis=1)[:, :width]
        usable = np.take_along_axis(rank, pick, 1) > -np.inf
        going = usable.any(axis=1)
        active, pick, usable = active[going], pick[going], usable[going]
        if not len(active):
            break
        done[active[:, None], pick] = True
        near = np.where(usable[:, :, None], links[np.take_along_axis(ids[active], pick, 1)], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        fresh = near >= 0
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        fresh &= ~seen[active[:, None], near]
        row, at = np.nonzero(fresh)
        node = near[row, at]
        seen[active[row], node] = True
        found = np.full(near.shape, -np.inf, dtype=vectors.dtype)
        found[row, at] = np.einsum("nd,nd->n", queries[active[row]], vectors[node])
        room = min(beam, ids.shape[1] + near.shape[1])
        if room > ids.shape[1]:
            more = ((0, 0), (0, room - ids.shape[1]))
            ids, done = np.pad(ids, more, constant_values=-1), np.pad(done, more, constant_values=True)
            likeness = np.pad(likeness, more, constant_values=-np.inf)
        all_ids = np.concatenate([ids[active], np.where(fresh, near, -1)], axis=1)
        all_likeness = np.concatenate([likeness[active], found], axis=1)
        all_done = np.concatenate([done[active], ~fresh], axis=1)
        best = np.argpartition(-all_likeness, room - 1, axis=1)[:, :room]
        ids[active] = np.take_along_axis(all_ids, best, 1)
        likeness[active] = np.take_along_axis(all_likeness, best, 1)
        done[active] = np.take_along_axis(all_done, best, 1)
    return ids, likeness


def _diverse(vectors: np.ndarray, ids: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
    """Links of nodes chosen from candidates, best first: those nearer to the node than to a chosen one, then the rest."""
    ids, likeness = _top(ids, likeness, ids.shape[1])
    found = vectors[ids]
    between = np.einsum("ncd,nkd->nck", found, found)
    chosen = np.zeros(ids.shape, dtype=bool)
    for at in range(ids.shape[1]):
        closest = np.where(chosen[:, :at], between[:, at, :at], -np.inf).max(axis=1, initial=-np.inf)
        chosen[:, at] = (ids[:, at] >= 0) & (likeness[:, at] > closest) & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
    picked = np.take_along_axis(ids, order, 1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def _link(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, ids: np.ndarray, likeness: np.ndarray) -> None:
    """Link new nodes with the best of their candidates, in both directions."""
    most = links.shape[1]
    for at in range(0, len(new), TOGETHER):
        part = slice(at, at + TOGETHER)
        links[new[part]] = _diverse(vectors, ids[part], likeness[part], most)
    source, place = np.nonzero(links[new] >= 0)
    target, source = links[new][source, place], new[source]
    touched = np.unique(target)
    old, place = np.nonzero(links[touched] >= 0)
    pairs = np.unique(np.concatenate([np.stack([target, source], 1), np.stack([touched[old], links[touched][old, place]], 1)]), axis=0)
    alike = np.einsum("nd,nd->n", vectors[pairs[:, 0]], vectors[pairs[:, 1]])
    order = np.lexsort((-alike, pairs[:, 0]))
    pairs, alike = pairs[order], alike[order]
    first = np.searchsorted(pairs[:, 0], touched)
    place = np.arange(len(pairs)) - np.repeat(first, np.diff(np.append(first, len(pairs))))
    row, kept = np.searchsorted(touched, pairs[:, 0]), place < most + LINKS
    ids = np.full((len(touched), most + LINKS), -1)
    likeness = np.full(ids.shape, -np.inf, dtype=vectors.dtype)
    ids[row[kept], place[kept]], likeness[row[kept], place[kept]] = pairs[kept, 1], alike[kept]
    for at in range(0, len(touched), TOGETHER):
        part = slice(at, at + TOGETHER)
        links[touched[part]] = _diverse(vectors, ids[part], likeness[part], most)


def build(vectors: np.ndarray, seed: int = 7) -> tuple[Graph, np.ndarray]:
    """The graph of unit vectors and the order in which it keeps them."""
    level = np.floor(-np.log(1.0 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
    order = np.argsort(-level, kind="stable")
    vectors, level = np.ascontiguousarray(vectors[order]), level[order]
    layers: list[np.ndarray] = []
    for height in range(level[0] if len(level) else 0, -1, -1):
        size = int((level >= height).sum())
        if size < 2 and height:
            continue
        links = np.full((size, LINKS * (1 if height else 2)), -1)
        added = 0
        while added < size:
            new = np.arange(added, min(size, added + (BATCH if added >= BATCH else max(FIRST, added))))
            among = vectors[new] @ vectors[new].T
            np.fill_diagonal(among, -np.inf)
            ids, likeness = _top(np.broadcast_to(new, among.shape), among, BUILD_BEAM // 2)
            # Copies would fill a list; some links must lead out of their group, or searches never get in.
            apart = _top(np.broadcast_to(new, among.shape), np.where(among < COPY, among, -np.inf), BUILD_BEAM // 2)
            apart[1][apart[1] >= likeness[:, -1:]] = -np.inf
            ids, likeness = np.concatenate([ids, apart[0]], axis=1), np.concatenate([likeness, apart[1]], axis=1)
            ids = np.where(likeness > -np.inf, ids, -1)
            if added:
                graph = Graph(vectors, [links[:added], *layers])
                parts = [_nearest(graph, vectors[new[at:at + TOGETHER]], BUILD_BEAM) for at in range(0, len(new), TOGETHER)]
                width = max(p[0].shape[1] for p in parts)
                fill = lambda a, v: np.pad(a, ((0, 0), (0, width - a.shape[1])), constant_values=v)
                ids = np.concatenate([ids, np.concatenate([fill(p[0], -1) for p in parts])], axis=1)
                likeness = np.concatenate([likeness, np.concatenate([fill(p[1], -np.inf) for p in parts])], axis=1)
            _link(vectors, links, new, ids, likeness)
            added = len(links) if new[-1] + 1 == size else int(new[-1]) + 1
        layers.insert(0, links)
    return Graph(vectors, layers), order


def _nearest(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search from the top layer down; upper layers only lead to the best entry."""
    entry = np.zeros((len(queries), 1), dtype=np.int64)
    for links in reversed(graph.layers[1:]):
        if len(links) <= len(graph.layers[0]):
            ids, likeness = _walk(graph.vectors, links, queries, entry, 4)
            entry = np.take_along_axis(ids, np.argmax(likeness, axis=1)[:, None], 1)
    return _walk(graph.vectors, graph.layers[0], queries, entry, beam)


def within(graph: Graph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a node at least so alike.

    A beam search finds the neighbourhood of each query; from the nodes alike
    enough the search goes on along their links until it finds no more.
    """
    results = []
    links = graph.layers[0]
    for start in range(0, len(queries), TOGETHER):
        own = queries[start:start + TOGETHER]
        ids, likeness = _nearest(graph, own, beam)
        query, place = np.nonzero((likeness >= least) & (ids >= 0))
        node = ids[query, place]
        seen = np.zeros((len(own), len(links)), dtype=bool)
        seen[query, node] = True
        while len(query):
            results.append((query + start, node))
            near = links[node]
            query = np.repeat(query, near.shape[1])
            node = near.ravel()
            usable = node >= 0
            query, node = query[usable], node[usable]
            fresh = ~seen[query, node]
            pairs = np.unique(query[fresh] * len(links) + node[fresh])
            query, node = pairs // len(links), pairs % len(links)
            seen[query, node] = True
            close = np.einsum("nd,nd->n", own[query], graph.vectors[node]) >= least
            query, node = query[close], node[close]
    if not results:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([r[0] for r in results]), np.concatenate([r[1] for r in results])
