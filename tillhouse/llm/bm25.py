"""BM25 inverted index with exact threshold search using block-max WAND (Ding and Suel, 2011).

A posting's *impact* is its BM25 weight divided by the total weight of its entry (indexed document). An entry scores
1 for a query that contains all its terms, so the same threshold works for entries of any length.

Frequent terms have the longest posting lists and the lowest impacts, so each entry's most frequent terms are
*deferred*: the initial upper bound assumes the query contains them all, and their postings are read only for blocks
whose bound reaches the threshold.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillhouse.llm.words import (
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_bounds,
)

K1, B = 1.2, 0.75
# All posting lists are split at the same entry ids, so their blocks are aligned.
BLOCK_SIZE = 8
_BOUNDS_AT_ONCE = 1 << 20
_TOLERANCE = 1e-9


class CollectionStatistics(NamedTuple):
    """Collection-wide entry count, word count and document frequency per term hash (``holders``)."""

    entries: int
    words: int
    holders: pd.Series


class InvertedIndex:
    """Index of entries, each a sequence of 64-bit term hashes, numbered from 0.

    A *cell* is one block of one term's posting list.

    ``deferred`` caps the total deferred impact per entry. It does not affect results, and pruning works best when it
    is about half the search threshold. When indexing one shard of a collection, pass the global ``stats`` so that
    scores match those of a single index over the full collection.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        lengths: np.ndarray,
        deferred: float = 0.25,
        stats: CollectionStatistics | None = None,
    ) -> None:
        n_entries = len(lengths)
        # Sort terms so an entry's weights are summed in the same order, with the same rounding, in any index.
        terms, self._vocabulary = pd.Index(hashes).factorize(sort=True)
        postings, term_freqs = np.unique(
            terms * n_entries + np.repeat(np.arange(n_entries), lengths),
            return_counts=True,
        )
        terms, self._entries = np.divmod(postings, max(n_entries, 1))

        stats = stats or CollectionStatistics(
            n_entries, len(hashes), pd.Series(np.bincount(terms), self._vocabulary)
        )
        doc_freqs = stats.holders.loc[self._vocabulary].to_numpy()[terms]
        length_norm = K1 * (
            1 - B + B * lengths[self._entries] * stats.entries / max(stats.words, 1)
        )
        idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        self._impacts = weights / np.bincount(self._entries, weights)[self._entries]

        self._blocks = n_entries // BLOCK_SIZE + 1
        self._cell_bounds = run_bounds(terms, self._entries // BLOCK_SIZE)
        cell_starts = self._cell_bounds[:-1]
        self._cell_keys = (
            terms[cell_starts] * self._blocks + self._entries[cell_starts] // BLOCK_SIZE
        )
        self._cell_max = np.maximum.reduceat(self._impacts, cell_starts)

        is_deferred = (
            _cumulative_impacts_by_doc_freq(self._entries, doc_freqs, self._impacts)
            <= deferred
        )
        deferred_totals = np.bincount(
            self._entries[is_deferred],
            self._impacts[is_deferred],
            self._blocks * BLOCK_SIZE,
        )
        self._block_deferred = deferred_totals.reshape(-1, BLOCK_SIZE).max(axis=1)
        # A *lead* is a cell restricted to its non-deferred postings.
        lead_max = np.maximum.reduceat(
            np.where(is_deferred, 0, self._impacts), cell_starts
        )
        lead_terms, self._lead_block = np.divmod(
            self._cell_keys[lead_max > 0], self._blocks
        )
        self._lead_max = lead_max[lead_max > 0]
        self._lead_bounds = np.searchsorted(
            lead_terms, np.arange(len(self._vocabulary) + 1)
        )

    def search(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[int, int, float]]:
        """Run each range of ``hashes`` as a query and yield ``(query, entry, score)`` for scores >= ``threshold``.

        The threshold is fixed, so the block-max check can be vectorised across queries. Cursors are opened only
        for blocks that pass it.
        """
        threshold -= _TOLERANCE
        queries, terms = self._query_terms(hashes, starts, stops)
        query_bounds = np.searchsorted(queries, np.arange(len(starts) + 1))
        for query_ids, blocks in self._visits(queries, terms, query_bounds, threshold):
            n_terms = query_bounds[query_ids + 1] - query_bounds[query_ids]
            for batch in slice_by_size(n_terms, _BOUNDS_AT_ONCE):
                pair_ids = np.repeat(np.arange(batch.start, batch.stop), n_terms[batch])
                keys = (
                    terms[concat_ranges(query_bounds[query_ids[batch]], n_terms[batch])]
                    * self._blocks
                    + blocks[pair_ids]
                )
                cells = np.searchsorted(self._cell_keys, keys, side="right") - 1
                exists = self._cell_keys[cells] == keys
                pair_ids, cells = pair_ids[exists], cells[exists]
                is_candidate = (
                    np.bincount(pair_ids, self._cell_max[cells]) >= threshold
                )[pair_ids]
                for pair_id, entry, score in self._walk(
                    pair_ids[is_candidate], cells[is_candidate], threshold
                ):
                    yield int(query_ids[pair_id]), entry, score

    def best(self, hashes: np.ndarray, entries: range) -> float:
        """Return a single query's maximum score over ``entries``, without applying a threshold."""
        _, terms = self._query_terms(hashes, np.array([0]), np.array([len(hashes)]))
        keys = terms * self._blocks
        lo = self._cell_bounds[
            np.searchsorted(self._cell_keys, keys + entries[0] // BLOCK_SIZE)
        ]
        hi = self._cell_bounds[
            np.searchsorted(self._cell_keys, keys + entries[-1] // BLOCK_SIZE, "right")
        ]
        postings = concat_ranges(lo, hi - lo)
        postings = postings[
            (self._entries[postings] >= entries.start)
            & (self._entries[postings] < entries.stop)
        ]
        return float(
            np.bincount(
                self._entries[postings] - entries.start, self._impacts[postings], 1
            ).max()
        )

    def _visits(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        query_bounds: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, block) pairs whose lead maxima plus deferred impact reach the threshold."""
        n_leads = self._lead_bounds[terms + 1] - self._lead_bounds[terms]
        query_costs = np.diff(lengths_to_offsets(n_leads)[query_bounds]) + self._blocks
        for batch in slice_by_size(query_costs, _BOUNDS_AT_ONCE):
            term_slice = slice(query_bounds[batch.start], query_bounds[batch.stop])
            leads = concat_ranges(
                self._lead_bounds[terms[term_slice]], n_leads[term_slice]
            )
            pairs = (
                np.repeat(
                    (queries[term_slice] - batch.start) * self._blocks,
                    n_leads[term_slice],
                )
                + self._lead_block[leads]
            )
            upper_bounds = np.bincount(
                pairs, self._lead_max[leads], (batch.stop - batch.start) * self._blocks
            )
            candidates = np.flatnonzero(
                upper_bounds.reshape(-1, self._blocks)
                >= threshold - self._block_deferred
            )
            yield batch.start + candidates // self._blocks, candidates % self._blocks

    def _query_terms(
        self, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (query, term) pairs sorted by query, skipping out-of-vocabulary terms."""
        terms = self._vocabulary.get_indexer(hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        lo, hi = np.searchsorted(in_vocab, [starts, stops])
        pairs = (
            np.repeat(np.arange(len(starts)) << 32, hi - lo)
            + terms[in_vocab][concat_ranges(lo, hi - lo)]
        )
        pairs.sort()
        pairs = pairs[run_bounds(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _walk(
        self, pair_ids: np.ndarray, cells: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND over the cells of each candidate (query, block) pair."""
        sizes = self._cell_bounds[cells + 1] - self._cell_bounds[cells]
        postings = concat_ranges(self._cell_bounds[cells], sizes)
        offsets = lengths_to_offsets(sizes).tolist()
        entries = self._entries[postings].tolist()
        impacts = self._impacts[postings].tolist()
        max_impacts = self._cell_max[cells].tolist()
        for lo, hi in pairwise(run_bounds(pair_ids).tolist()):
            cursors = [
                (entries[offsets[i]], offsets[i], offsets[i + 1], max_impacts[i])
                for i in range(lo, hi)
            ]
            for entry, score in _block_max_wand(cursors, entries, impacts, threshold):
                yield int(pair_ids[lo]), entry, score


def _cumulative_impacts_by_doc_freq(
    entries: np.ndarray, doc_freqs: np.ndarray, impacts: np.ndarray
) -> np.ndarray:
    """Return each posting's cumulative impact within its entry, summed in descending document frequency order."""
    order = np.lexsort((-doc_freqs, entries))
    totals = np.empty_like(impacts)
    totals[order] = pd.Series(impacts[order]).groupby(entries[order]).cumsum()
    return totals


def _block_max_wand(
    cursors: list[tuple[int, int, int, float]],
    entries: list[int],
    impacts: list[float],
    threshold: float,
) -> Iterator[tuple[int, float]]:
    """Yield ``(entry, score)`` for the entries in one block that reach the threshold.

    Each cursor is (current entry, posting offset, cell end offset, cell max impact). With the cursors sorted, the
    *pivot* is the first entry at which their cumulative max impact reaches the threshold. No earlier entry can
    qualify, so lagging cursors advance to the pivot, which is scored once no cursor precedes it.
    """
    while True:
        cursors.sort()
        upper_bound = 0.0
        for pivot, _, _, max_impact in cursors:
            if (upper_bound := upper_bound + max_impact) >= threshold:
                break
        else:
            return
        if cursors[0][0] == pivot:
            score = sum(
                impacts[offset] for entry, offset, _, _ in cursors if entry == pivot
            )
            if score >= threshold:
                yield pivot, score
            pivot += 1
        next_cursors = []
        for _, offset, end, max_impact in cursors:
            while offset < end and entries[offset] < pivot:
                offset += 1
            if offset < end:
                next_cursors.append((entries[offset], offset, end, max_impact))
        cursors = next_cursors
