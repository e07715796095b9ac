"""Task-local shingle set operations: one-permutation MinHash sketches and exact Jaccard matching in bounded blocks."""

from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    count_per_segment,
    to_list_array,
    mix64,
    concat_ranges,
    run_bounds,
    to_struct_array,
    window_hashes,
)

SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"
_MAX_BAND_SIZE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how they are searched for.

    A text's set holds its distinct runs of ``shingle_words`` words, with A-Z in lower case; a shorter text is one
    shingle. Two sets are linked if their intersection is at least ``percent`` of their union. The sketch has
    ``bands`` bands, as long as they can be while a pair at exactly that similarity shares none of them with a
    chance of at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not self.band_length
        ):
            raise ValueError(
                "shingles need a word, and the similarity must be a percentage that the bands can find"
            )

    @property
    def band_length(self) -> int:
        lengths = range(1, _MAX_BAND_SIZE + 1)
        return sum(
            (1 - (self.percent / 100) ** length) ** self.bands <= self.miss_rate
            for length in lengths
        )

    def reached(self, overlap, size, other_size):
        """Check the Jaccard threshold for sets of these sizes sharing ``overlap`` shingles. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < self.shingle_words:
                shingle_sets.append(
                    window_hashes(hashes[start:stop], stop - start)[:1] + (stop - start)
                )
            else:
                text_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
                shingle_sets.append(
                    text_shingles[
                        np.concatenate(
                            [[True], text_shingles[1:] != text_shingles[:-1]]
                        )
                    ]
                )
        return shingle_sets

    @cached_property
    def _probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Each bin's densification probe order, starting with itself, and each bin's rank in every probe order."""
        num_bins = self.bands * self.band_length
        sort_keys = mix64(np.arange(num_bins * num_bins)).reshape(num_bins, num_bins)
        np.fill_diagonal(sort_keys, 0)
        probe_order = np.argsort(sort_keys, axis=1)
        return probe_order, np.ascontiguousarray(
            np.argsort(probe_order, axis=1).T, np.min_scalar_type(num_bins)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the one-permutation MinHash of a non-empty set, with optimal densification (Shrivastava, 2017).

        The hash range is split into bins, and each keeps its minimum hash. An empty bin copies the first non-empty
        bin in its own pseudorandom probe order, which is the same for all sets.
        """
        probe_order, probe_ranks = self._probes
        bins = ((shingles >> 32) * len(probe_order) >> 32).view(np.int64)
        min_indices = run_bounds(bins)[:-1]
        min_hashes = np.empty(len(probe_order), np.uint64)
        min_hashes[bins[min_indices]] = shingles[min_indices]
        return min_hashes[
            probe_order[
                np.arange(len(probe_order)), probe_ranks[bins[min_indices]].min(axis=0)
            ]
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket for each band."""
        shingle_sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets if len(shingles)],
            np.uint64,
        )
        salts = mix64(np.arange(self.bands * self.band_length)).reshape(self.bands, -1)
        buckets = (
            mix64(signatures.reshape(-1, *salts.shape) ^ salts)
            .sum(axis=2)
            .view(np.int64)
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=[
                blake2b(shingles.tobytes(), digest_size=16).digest()
                for shingles in shingle_sets
            ],
            buckets=to_list_array(
                lengths_to_offsets(self.bands * (sizes > 0)), buckets.ravel()
            ),
        )

    def occurrences(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Explode rows of ``owner`` and ``text`` into shingle occurrences for :mod:`~tillhouse.llm.repeats`."""
        shingle_sets = self.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        owners = np.repeat(batch["owner"].to_numpy(), sizes)
        starts = concat_ranges(0 * sizes, sizes).astype(np.int32)
        return pa.record_batch(
            {"key": np.concatenate(shingle_sets), "owner": owners, "start": starts}
        )

    def links(self, block: pa.Table) -> pa.Table:
        """Return edges ``(a, b)`` that connect all near duplicates among rows of ``node``, ``label`` and ``text``.

        Rows with the same label are already connected. Each row in turn is the pivot, and its full shingle set is
        compared with those of later rows outside its component. A shingle unique to one row cannot be shared, which
        prunes most non-matching pairs before comparison. The output has fewer edges than the input has rows.
        """
        block = block.sort_by("node")
        shingle_sets = self.sets(block["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        labels = block["label"].to_numpy().copy()
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        shared_counts = count_per_segment(doc_freqs[shingle_ids] > 1, offsets)
        candidates = np.flatnonzero(self.reached(shared_counts, sizes, shared_counts))

        edges = []
        pivot_by_shingle = np.full(len(doc_freqs), -1)
        for index, pivot in enumerate(candidates[:-1]):
            others = candidates[index + 1 :]
            others = others[labels[others] != labels[pivot]]
            max_overlap = np.minimum(shared_counts[others], shared_counts[pivot])
            if not len(
                others := others[self.reached(max_overlap, sizes[others], sizes[pivot])]
            ):
                continue
            pivot_by_shingle[shingle_ids[offsets[pivot] : offsets[pivot + 1]]] = pivot
            matches = (
                pivot_by_shingle[
                    shingle_ids[concat_ranges(offsets[others], sizes[others])]
                ]
                == pivot
            )
            overlap = np.add.reduceat(
                matches, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            matched_labels = np.unique(
                labels[others[self.reached(overlap, sizes[others], sizes[pivot])]]
            )
            edges += [(labels[pivot], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[pivot]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
