"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

Nodes join from the highest layer down, so each layer is a prefix of the node
order. Searches walk many queries at once: every step expands the best open
node of each query's beam.
"""

from __future__ import annotations

import numpy as np

Layer = np.ndarray  # [nodes, degree] neighbours, -1 where there is none
OPENED_TOGETHER = 4
# Rows whose candidates are compared at once, few enough for the processor's cache.
ROWS_TOGETHER = 64


def varied(candidates: np.ndarray, scores: np.ndarray, vectors: np.ndarray, degree: int) -> np.ndarray:
    """Per row up to ``degree`` candidates, best first, none closer to a chosen one than to its node."""
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates, scores = np.take_along_axis(candidates, order, 1), np.take_along_axis(scores, order, 1)
    own = vectors[candidates]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for at in range(candidates.shape[1]):
        blocked = (np.where(chosen, between[:, at], -2) > scores[:, at, None]).any(axis=1)
        chosen[:, at] = ~blocked & (scores[:, at] > -2) & (chosen.sum(axis=1) < degree)
    # Places left over go to the nearest ones that were passed by.
    rank = np.where(chosen, 0, 1) + np.where(scores > -2, 0, 2)
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    kept = np.take_along_axis(scores, order, 1) > -2
    out = np.full((len(candidates), degree), -1, np.int32)
    out[:, : order.shape[1]] = np.where(kept, np.take_along_axis(candidates, order, 1), -1)
    return out


def beam_search(queries: np.ndarray, entry: np.ndarray, links: Layer, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query and their scores, -1 and -3 where there are fewer."""
    size, width = len(queries), max(beam, entry.shape[1])
    nodes, scores = np.full((size, width), -1, np.int64), np.full((size, width), -3, np.float32)
    opened, seen = np.zeros((size, width), bool), np.zeros((size, len(links)), np.int16)
    nodes[:, : entry.shape[1]] = entry
    scores[:, : entry.shape[1]] = np.einsum("qed,qd->qe", vectors[entry], queries)
    seen[np.arange(size)[:, None], entry] = 1
    live, together = np.arange(size), min(width, OPENED_TOGETHER)
    while len(live):
        waiting = np.where(opened[live], -3, scores[live])
        best = np.argpartition(-waiting, together - 1, axis=1)[:, :together]
        going = np.take_along_axis(waiting, best, 1) > -3
        some = going.any(axis=1)
        live, best, going = live[some], best[some], going[some]
        if not len(live):
            break
        opened[live[:, None], best] = True
        near = np.where(going[:, :, None], links[nodes[live[:, None], best]], -1).reshape(len(live), -1)
        # A node that several opened nodes link to keeps the mark of one column only.
        row, column = np.nonzero((near >= 0) & (seen[live[:, None], near] == 0))
        seen[live[row], near[row, column]] = column + 1
        once = seen[live[row], near[row, column]] == column + 1
        row, column = row[once], column[once]
        found = np.full(near.shape, -3, np.float32)
        found[row, column] = np.einsum("nd,nd->n", vectors[near[row, column]], queries[live[row]])
        every = np.concatenate([scores[live], found], axis=1)
        top = np.argpartition(-every, width - 1, axis=1)[:, :width]
        scores[live] = np.take_along_axis(every, top, 1)
        nodes[live] = np.take_along_axis(np.concatenate([nodes[live], near], axis=1), top, 1)
        opened[live] = np.take_along_axis(np.concatenate([opened[live], np.zeros(near.shape, bool)], axis=1), top, 1)
    return np.where(scores > -3, nodes, -1), scores


class SmallWorld:
    """``vectors`` are unit rows; node numbers are their places."""

    def __init__(self, vectors: np.ndarray, degree: int = 16, beam: int = 48, block: int = 512, seed: int = 3):
        draws = np.random.default_rng(seed).random(len(vectors))
        heights = np.floor(-np.log(1 - draws) / np.log(degree)).astype(int)
        self.order = np.argsort(-heights, kind="stable")
        self.vectors = vectors[self.order].astype(np.float32)
        self.layers: list[Layer] = []
        for height in range(heights.max(initial=0), -1, -1):
            self._add_layer(int((heights >= height).sum()), 2 * degree if height == 0 else degree, beam, block)

    def _entry(self, queries: np.ndarray) -> np.ndarray:
        """Where to start in the lowest layer, by greedy descent."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            entry = beam_search(queries, entry, links, self.vectors, 1)[0]
        return entry

    def _add_layer(self, size: int, degree: int, beam: int, block: int) -> None:
        links, vectors = np.full((size, degree), -1, np.int32), self.vectors
        at = 0
        while at < size:
            # The first blocks are small, so that every node finds a graph to join.
            new = np.arange(at, min(size, at + max(16, min(block, at))))
            own = vectors[new]
            inside = own @ own.T
            inside[np.arange(len(new)), np.arange(len(new))] = -3
            near, scores = np.broadcast_to(new, inside.shape), inside
            if at:
                entry = self._entry(own) if self.layers else np.zeros((len(new), 1), np.int64)
                old, old_scores = beam_search(own, np.where(entry < at, entry, 0), links[:at], vectors, beam)
                near, scores = np.concatenate([near, old], axis=1), np.concatenate([scores, old_scores], axis=1)
            top = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
            near, scores = np.take_along_axis(near, top, 1), np.take_along_axis(scores, top, 1)
            for part in range(0, len(new), ROWS_TOGETHER):
                rows = slice(part, part + ROWS_TOGETHER)
                links[new[rows]] = varied(near[rows], scores[rows], vectors, degree)
            self._link_back(links, new)
            at += len(new)
        self.layers.append(links)

    def _link_back(self, links: Layer, new: np.ndarray) -> None:
        """Offer each new node to the nodes it chose, which keep a varied selection."""
        source, target = np.repeat(new, links.shape[1]), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(source):
            return
        score = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        offered = np.full((len(touched), links.shape[1]), -1, np.int64)
        fits = place < links.shape[1]
        offered[np.repeat(np.arange(len(touched)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(touched), ROWS_TOGETHER):
            own, more = touched[at: at + ROWS_TOGETHER], offered[at: at + ROWS_TOGETHER]
            more[(more[:, :, None] == links[own][:, None, :]).any(axis=2)] = -1
            every = np.concatenate([links[own], more], axis=1)
            scores = np.where(every >= 0, np.einsum("qed,qd->qe", self.vectors[every], self.vectors[own]), -3)
            links[own] = varied(every, scores, self.vectors, links.shape[1])

    def within(self, queries: np.ndarray, least: float, beam: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
        """``(query, node)`` pairs found with a score of at least ``least``.

        The beam finds the surroundings of a query. From there the search goes
        on along links between nodes above the threshold, so a large group is
        found whole however narrow the beam.
        """
        links, pairs = self.layers[-1], [np.empty((0, 2), np.int64)]
        for at in range(0, len(queries) if len(self.vectors) else 0, block):
            own = queries[at: at + block].astype(np.float32)
            nodes, scores = beam_search(own, self._entry(own), links, self.vectors, beam)
            seen = np.zeros((len(own), len(links)), bool)
            row, column = np.nonzero(scores > -3)
            seen[row, nodes[row, column]] = True
            row, column = np.nonzero(scores >= least)
            row, node = row, nodes[row, column]
            while len(row):
                pairs.append(np.stack([row + at, self.order[node]], axis=1))
                fresh = np.zeros_like(seen)
                for part in range(0, len(row), 65_536):
                    near, source = links[node[part: part + 65_536]], row[part: part + 65_536]
                    fresh[np.repeat(source, links.shape[1])[near.ravel() >= 0], near[near >= 0]] = True
                row, node = np.nonzero(fresh & ~seen)
                seen |= fresh
                score = np.concatenate([np.einsum("nd,nd->n", self.vectors[node[part: part + 65_536]], own[row[part: part + 65_536]])
                                        for part in range(0, max(1, len(row)), 65_536)])
                row, node = row[score >= least], node[score >= least]
        found = np.concatenate(pairs)
        return found[:, 0], found[:, 1]
