"""Exact top-k inner product search within one shard, using MaxScore (Turtle and Flood, 1995).

A *term* is a vector dimension, and its postings are the rows that are nonzero in it. Weights may be
negative: a term's *upper bound* is its maximum contribution to any row's score, floored at 0.
"""

from itertools import accumulate

import numpy as np

# Rows that rank highest on the top terms are fully scored first to get an initial threshold.
SEED_TERMS = 12
SEEDS_PER_RESULT = 8


class ShardIndex:
    """An inverted index over a matrix of integer vectors with unique row ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.by_term = np.ascontiguousarray(vectors.T)
        self.highest = self.by_term.max(axis=1, initial=0)
        self.lowest = self.by_term.min(axis=1, initial=0)
        self.postings = [self._posting_list(weights) for weights in self.by_term]

    @staticmethod
    def _posting_list(weights: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
        """Return a term's row indices and weights, in dense form if most rows are nonzero."""
        rows = np.flatnonzero(weights)
        return (
            (slice(None), weights)
            if 2 * len(rows) > len(weights)
            else (rows, weights[rows])
        )

    def _traverse(
        self, scores: np.ndarray, query: np.ndarray, terms: np.ndarray
    ) -> None:
        for term, query_weight in zip(terms.tolist(), query[terms].tolist()):
            rows, weights = self.postings[term]
            scores[rows] += query_weight * weights

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the top-k ids and scores, omitting `exclude_id`. Ties go to the smaller id."""
        upper_bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms], kind="stable")]
        # Suffix sums of the upper bounds, as Python ints because they may overflow 64 bits.
        suffix_bounds = [*accumulate(upper_bounds[terms[::-1]].tolist(), initial=0)][
            ::-1
        ]

        scores = np.zeros(len(self.ids), np.int64)
        rows = np.flatnonzero(self.ids != exclude_id)
        if len(rows) <= k:
            self._traverse(scores, query, terms)
            return self._best(rows, scores[rows], k)

        num_seed_terms = min(SEED_TERMS, len(terms) // 4 + 1, len(terms))
        self._traverse(scores, query, terms[:num_seed_terms])
        num_seeds = min(len(rows), k * SEEDS_PER_RESULT)
        seed_rows = rows[np.argpartition(scores[rows], -num_seeds)[-num_seeds:]]
        threshold = int(np.sort(query @ self.by_term[:, seed_rows])[-k])

        # Trailing terms whose combined upper bound is below the threshold are non-essential.
        # They are only probed for rows that can still reach the threshold.
        num_essential = max(
            num_seed_terms, sum(bound >= threshold for bound in suffix_bounds[:-1])
        )
        self._traverse(scores, query, terms[num_seed_terms:num_essential])
        scores = scores[rows]
        for i in range(num_essential, len(terms)):
            candidates = np.flatnonzero(scores >= threshold - suffix_bounds[i])
            rows, term = rows[candidates], terms[i]
            scores = scores[candidates] + query[term] * self.by_term[term].take(rows)
        return self._best(rows[scores >= threshold], scores[scores >= threshold], k)

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        top_k = np.lexsort([self.ids[rows], -scores])[:k]
        return self.ids[rows[top_k]], scores[top_k]
