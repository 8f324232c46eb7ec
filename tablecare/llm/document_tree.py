"""The best documents for each item, found in trees of documents that share their most frequent terms.

A document is its list of terms that any item holds, the most frequent first,
with their counts.  Documents whose lists begin alike share the path to a node
of the tree.  A node knows the highest count of every term and the least length
norm below it, which bounds every score there.  An item's search goes down the
most promising branch first and leaves out what cannot beat the documents it
already has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 64


@dataclass(frozen=True)
class Query:
    """An item's terms (as ranks, most frequent first) and their weights."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray


def saturated(tf, norm):
    """What a term's count is worth in a document of that length norm, in millionths."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * norm)


class DocumentTree:
    """A tree over documents given as ids, length norms, and terms and counts that lie one document after another."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(starts, starts[1:])]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        lengths = np.diff(starts)[order]
        self.ids, self.norms = ids[order], norms[order]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(self.starts[-1]) + np.repeat(starts[:-1][order] - self.starts[:-1], lengths)
        self.terms, self.counts = terms[places], counts[places]
        self.worth = saturated(self.counts, np.repeat(self.norms, lengths))
        self.runs: list[tuple[int, int]] = []  # a node's documents stand side by side
        self.children: list[list[int]] = []
        self._grow()
        self.highest = np.zeros((len(self.runs), n_terms), np.int64)
        self.lowest = np.zeros(len(self.runs), np.int64)
        for node in reversed(range(len(self.runs))):
            (a, b), below = self.runs[node], self.children[node]
            self.lowest[node] = self.norms[a:b].min()
            if below:
                self.highest[node] = self.highest[below].max(axis=0)
            else:
                np.maximum.at(self.highest[node], self.terms[self.starts[a]:self.starts[b]], self.counts[self.starts[a]:self.starts[b]])

    def _grow(self) -> None:
        """Make a node of each shared path; branches with few documents stand together in one leaf."""
        lengths = np.diff(self.starts)
        todo = [(0, len(self.ids), 0, None)]
        while todo:
            a, b, depth, parent = todo.pop()
            if parent is not None:
                self.children[parent].append(len(self.runs))
            node = len(self.runs)
            self.runs.append((a, b))
            self.children.append([])
            if depth is None or b - a <= LEAF:
                continue
            branches = [0]
            while len(branches) == 1 and lengths[b - 1] > depth:
                longer = lengths[a:b] > depth
                following = np.where(longer, self.terms[np.where(longer, self.starts[a:b] + depth, 0)], -1)
                branches = np.concatenate([[0], np.flatnonzero(np.diff(following)) + 1]).tolist()
                depth += 1
            if len(branches) == 1:
                continue
            begun = None  # where the leaf of small branches began
            for first, end in zip(branches, [*branches[1:], b - a]):
                small = end - first <= LEAF
                if begun is not None and (not small or end - begun > LEAF):
                    todo.append((a + begun, a + first, None, node))
                    begun = None
                if not small:
                    todo.append((a + first, a + end, depth, node))
                elif begun is None:
                    begun = first
            if begun is not None:
                todo.append((a + begun, b, None, node))

    def best(self, query: Query, n: int, ids: np.ndarray, scores: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` best of this tree and of the ``ids`` and ``scores`` given, none under ``floor``, equal scores by id."""
        held = self.highest[:, query.terms]
        bounds = (query.weights * saturated(held, self.lowest[:, None])).sum(axis=1)
        wanted = np.zeros(self.highest.shape[1], np.int64)
        wanted[query.terms] = query.weights
        todo = [0]
        while todo:
            node = todo.pop()
            if bounds[node] < floor:
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            a, b = self.runs[node]
            s, e = self.starts[a], self.starts[b]
            total = np.concatenate([[0], np.cumsum(wanted[self.terms[s:e]] * self.worth[s:e])])
            found = total[self.starts[a + 1:b + 1] - s] - total[self.starts[a:b] - s]
            good = np.flatnonzero(found >= floor)
            if len(good):
                ids, scores = np.concatenate([ids, self.ids[a:b][good]]), np.concatenate([scores, found[good]])
                if len(ids) > n:
                    top = np.lexsort((ids, -scores))[:n]
                    ids, scores = ids[top], scores[top]
                    floor = max(floor, int(scores[-1]))
        return ids, scores
