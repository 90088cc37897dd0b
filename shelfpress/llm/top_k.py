"""Top-k retrieval for one query in one index segment, using the hybrid algorithm of Fontoura et al. (2011).

Short postings lists are scored term-at-a-time. Their partial scores then act as one more list, with its own upper
bound, in a document-at-a-time MaxScore search (Turtle and Flood, 1995) that skips through the long lists.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cached_property
from heapq import heappush, heappushpop
from itertools import accumulate
from operator import attrgetter

import numpy as np

_END_OF_POSTINGS = 1 << 62


class Postings:
    """A postings list: ascending document ids and their impacts, the score contributions at a term weight of 1."""

    def __init__(self, documents: np.ndarray, impacts: np.ndarray):
        self.documents, self.impacts = documents, impacts

    @cached_property
    def for_cursors(self) -> tuple[memoryview, memoryview, int]:
        """The document ids with an end sentinel, the impacts and the maximum impact, cached across queries."""
        documents = np.append(self.documents.astype(np.int64), _END_OF_POSTINGS)
        return (
            memoryview(documents),
            memoryview(self.impacts),
            int(self.impacts.max(initial=0)),
        )

    def impacts_on(self, documents: np.ndarray) -> np.ndarray:
        indices = np.minimum(
            self.documents.searchsorted(documents), len(self.documents) - 1
        )
        return self.impacts[indices] * (self.documents[indices] == documents)


WeightedPostings = Sequence[tuple[int, Postings]]


class PostingsCursor:
    """A forward-only cursor over a postings list. ``bound`` is the upper bound on its contribution to any score."""

    __slots__ = ("_documents", "_impacts", "_place", "_weight", "bound", "document")

    def __init__(self, weight: int, postings: Postings):
        self._documents, self._impacts, max_impact = postings.for_cursors
        self._place, self._weight, self.bound, self.document = (
            0,
            weight,
            weight * max_impact,
            self._documents[0],
        )

    def take(self, doc_id: int) -> int:
        """Advance past ``doc_id`` and return this list's contribution to its score, or 0 if it is absent."""
        index = self._place
        if self.document < doc_id:
            index = bisect_left(self._documents, doc_id, index)
        found = self._documents[index] == doc_id
        self._place = index + found
        self.document = self._documents[self._place]
        return self._weight * self._impacts[index] if found else 0


def _max_score_top_k(
    cursors: list[PostingsCursor], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` documents that score above ``threshold``, using MaxScore.

    Lists whose upper bounds sum to at most the threshold are non-essential and generate no candidates. They are probed
    only for candidates from the essential lists, and only while the candidate can still exceed the threshold, which
    rises as better documents are found.
    """
    cursors.sort(key=attrgetter("bound"))
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    heap = []
    while (n_non_essential := bisect_right(cumulative_bounds, threshold)) < len(
        cursors
    ):
        essential = cursors[n_non_essential:]
        if (
            doc_id := min([cursor.document for cursor in essential])
        ) == _END_OF_POSTINGS:
            break
        score = sum(
            [cursor.take(doc_id) for cursor in essential if cursor.document == doc_id]
        )
        while (
            n_non_essential
            and score + cumulative_bounds[n_non_essential - 1] > threshold
        ):
            n_non_essential -= 1
            score += cursors[n_non_essential].take(doc_id)
        if score > threshold:
            (heappush if len(heap) < k else heappushpop)(heap, (score, -doc_id))
            if len(heap) == k:
                threshold = heap[0][0]
    return [(-negated_id, score) for score, negated_id in sorted(heap, reverse=True)]


def top_k_documents(
    short_lists: WeightedPostings,
    long_lists: WeightedPostings,
    n_documents: int,
    k: int,
) -> list[tuple[int, int]]:
    """Return the id and exact score of the top ``k`` documents with a positive score. Ties go to the lower id."""
    partial_scores = np.zeros(n_documents, np.int64)
    for weight, postings in short_lists:
        partial_scores[postings.documents] += weight * postings.impacts
    matched_ids = np.flatnonzero(partial_scores)
    threshold = 0
    if len(matched_ids) >= k:
        # The minimum full score of any k documents is a lower bound for the top k. Use those with the highest
        # partial scores to get a tight bound.
        seed_ids = matched_ids[np.argpartition(partial_scores[matched_ids], -k)[-k:]]
        threshold = (
            int(
                sum(
                    (
                        weight * postings.impacts_on(seed_ids)
                        for weight, postings in long_lists
                    ),
                    partial_scores[seed_ids],
                ).min()
            )
            - 1
        )
    cursors = [PostingsCursor(weight, postings) for weight, postings in long_lists]
    candidate_ids = matched_ids[
        partial_scores[matched_ids]
        > threshold - sum(cursor.bound for cursor in cursors)
    ]
    return _max_score_top_k(
        [
            *cursors,
            PostingsCursor(1, Postings(candidate_ids, partial_scores[candidate_ids])),
        ],
        k,
        threshold,
    )
