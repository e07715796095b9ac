"""Find duplicate hashes across a corpus, at a scale of roughly one hash per word.

An *occurrence* is a 64-bit ``key`` at position ``start`` of the document ``owner``. Occurrences are partitioned into
buckets by key and compared there. Duplicates are then regrouped by owner and merged into runs of consecutive positions.

* Each shuffled row packs a task's occurrences for one bucket into arrays. A key is reduced to its bucket plus 32 bits.
* Tasks deduplicate map-side and shuffle one occurrence per key, so hot keys do not skew the buckets.
* The bucket count scales with the corpus, which keeps the bucket size and the false positive rate constant.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import (
    to_list_array,
    mix64,
    run_bounds,
    to_struct_array,
    slice_texts_by_bytes,
)

# The number of occurrences a task compares per batch, and the target bucket size.
LOT = 1 << 19
RUNS_SCHEMA = "owner bigint, runs array<struct<tag: int, start: int, stop: int>>"

OccurrenceExtractor = Callable[[pa.RecordBatch], pa.RecordBatch]


def find_candidate_runs(
    texts: DataFrame, extractor: OccurrenceExtractor, estimated_count: int
) -> DataFrame:
    """Return, per ``owner``, the ``runs`` of positions with a duplicated key. The false positive rate is about 1 in 10,000.

    ``extractor`` maps rows of ``owner`` and ``text`` to rows of ``key``, ``owner`` and ``start``.
    ``estimated_count`` is the approximate total number of occurrences it produces.
    """
    return _DuplicateSearch(texts, estimated_count, later_only=False).runs(
        texts, extractor
    )


def find_duplicate_runs(
    texts: DataFrame, extractor: OccurrenceExtractor, estimated_count: int
) -> DataFrame:
    """Like :func:`find_candidate_runs`, but exclude false positives and the first occurrence of each key.

    Occurrences also have ``check``, a second 64-bit hash, and ``tag``, which distinguishes texts with the same owner.
    They are ordered by owner, tag and start. The collision probability is about 1 in 10^23.
    """
    return _DuplicateSearch(texts, estimated_count, later_only=True).runs(
        texts, extractor
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= size:
            combined = pa.concat_batches(buffer)
            buffer = []
            row_count = 0
            yield combined
    if row_count:
        yield pa.concat_batches(buffer)


def _apply_per_bucket(packed_df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each bucket. The wrapper's type hints make Spark stream batches rather than load it whole."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(len, func(batches))

    return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)


class _DuplicateSearch:
    def __init__(
        self, texts: DataFrame, estimated_count: int, later_only: bool
    ) -> None:
        # The second shuffle is all-to-all, so more buckets than the corpus and cores need only fragments the packed rows.
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        self.lot = LOT
        self.buckets = max(2 * parallelism, estimated_count // LOT)
        self.later_only = later_only
        self.place = {"owner": "bigint", "start": "int"} | (
            {"tag": "int"} if later_only else {}
        )
        self.content = {"key": "int"} | ({"check": "bigint"} if later_only else {})

    def runs(self, texts: DataFrame, extractor: OccurrenceExtractor) -> DataFrame:
        array_fields = ", ".join(
            f"{name} array<{dtype}>"
            for name, dtype in (self.content | self.place).items()
        )
        packed_schema = f"bucket bigint, settled boolean, {array_fields}"
        # Each key's representative depends on row order, so sort to keep task retries deterministic.
        sorted_df = texts.sortWithinPartitions("owner", F.hash("text"))
        packed_df = sorted_df.mapInArrow(
            lambda batches: self._send(batches, extractor), packed_schema
        )
        return _apply_per_bucket(
            _apply_per_bucket(packed_df, self._compare, packed_schema),
            self._gather,
            RUNS_SCHEMA,
        )

    def _send(
        self, batches: Iterator[pa.RecordBatch], extractor: OccurrenceExtractor
    ) -> Iterator[pa.RecordBatch]:
        extracted = (
            extractor(batch[chunk])
            for batch in batches
            for chunk in slice_texts_by_bytes(batch["text"])
        )
        for occurrences in _coalesce_batches(extracted, self.lot):
            keys = occurrences["key"].to_numpy()
            buckets = (keys >> 32) % self.buckets
            low_bits = keys.astype(np.uint32)
            is_first, is_duplicate = self._classify(
                buckets << 32 | low_bits, occurrences
            )
            occurrences = occurrences.drop_columns("key").append_column(
                "key", pa.array(low_bits.view(np.int32))
            )
            yield self._packets(
                occurrences, np.flatnonzero(is_first), buckets[is_first], settled=False
            )
            yield self._replies(occurrences, is_duplicate)

    def _compare(
        self, packed_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find a bucket's duplicates, periodically compacting the buffer to one occurrence per key to bound memory."""
        buffer: list[pa.RecordBatch] = []
        pending_count = 0
        for batch in packed_batches:
            yield batch.filter(batch["settled"])
            buffer.append(
                self._opened(
                    batch.filter(~np.asarray(batch["settled"])),
                    self.content | self.place,
                )
            )
            if (pending_count := pending_count + len(buffer[-1])) >= 2 * self.lot:
                duplicates, representatives = self._settle(buffer)
                buffer, pending_count = [representatives], 0
                yield duplicates
        if pending_count:
            yield self._settle(buffer)[0]

    def _settle(
        self, batches: list[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        occurrences = pa.concat_batches(batches)
        is_first, is_duplicate = self._classify(
            occurrences["key"].to_numpy(), occurrences
        )
        return self._replies(occurrences, is_duplicate), occurrences.filter(is_first)

    def _classify(
        self, keys: np.ndarray, occurrences: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: each key's representative occurrence, and the occurrences to report as duplicates."""
        order = np.argsort(keys)
        offsets = run_bounds(keys[order])
        is_first, is_duplicate = np.zeros((2, len(keys)), bool)
        if not self.later_only:
            is_first[order[offsets[:-1]]] = True
            is_duplicate[order] = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
            return is_first, is_duplicate

        check_hashes = occurrences["check"].to_numpy()
        if len(run_bounds(keys[order], check_hashes[order])) > len(offsets):
            order = np.lexsort((check_hashes, keys))
            offsets = run_bounds(keys[order], check_hashes[order])
        is_earliest = np.ones(len(keys), bool)
        for name in ("owner", "tag", "start"):
            values = occurrences[name].to_numpy()[order]
            group_min = np.minimum.reduceat(
                np.where(is_earliest, values, np.iinfo(values.dtype).max), offsets[:-1]
            )
            is_earliest &= values == np.repeat(group_min, np.diff(offsets))
        earliest_indices = np.flatnonzero(is_earliest)
        is_first[
            order[earliest_indices[np.searchsorted(earliest_indices, offsets[:-1])]]
        ] = True
        is_duplicate[order] = ~is_earliest
        return is_first, is_duplicate

    def _replies(
        self, occurrences: pa.RecordBatch, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        rows = np.flatnonzero(is_duplicate)
        return self._packets(
            occurrences,
            rows,
            mix64(occurrences["owner"].to_numpy()[rows]) % self.buckets,
            settled=True,
        )

    def _packets(
        self,
        occurrences: pa.RecordBatch,
        rows: np.ndarray,
        buckets: np.ndarray,
        settled: bool,
    ) -> pa.RecordBatch:
        """Pack the selected occurrences into one row per bucket. Known duplicates (``settled``) omit their hashes."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        rows = rows[order]
        offsets = run_bounds(buckets[order])
        columns = {
            "bucket": buckets[order[offsets[:-1]]].view(np.int64),
            "settled": np.full(len(offsets) - 1, settled),
        }
        for name in self.content | self.place:
            omit = settled and name in self.content
            columns[name] = (
                to_list_array(0 * offsets, occurrences[name][:0])
                if omit
                else to_list_array(offsets, occurrences[name].take(rows))
            )
        return pa.record_batch(columns)

    @staticmethod
    def _opened(packed_batch: pa.RecordBatch, columns: Iterable[str]) -> pa.RecordBatch:
        return pa.record_batch({name: packed_batch[name].flatten() for name in columns})

    def _gather(
        self, packed_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge the positions of each owner in the bucket into runs, one batch at a time."""
        owners = starts = stops = np.empty(0, np.int64)
        for occurrences in _coalesce_batches(
            (self._opened(batch, self.place) for batch in packed_batches), 2 * self.lot
        ):
            positions = occurrences["start"].to_numpy().astype(np.int64)
            if self.later_only:
                positions += occurrences["tag"].to_numpy().astype(np.int64) << 32
            owners, starts, stops = _merge_intervals(
                np.append(owners, occurrences["owner"]),
                np.append(starts, positions),
                np.append(stops, positions + 1),
            )
        offsets = run_bounds(owners)
        runs = to_struct_array(
            tag=(starts >> 32).astype(np.int32),
            start=starts.astype(np.int32),
            stop=stops.astype(np.int32),
        )
        yield pa.record_batch(
            {"owner": owners[offsets[:-1]], "runs": to_list_array(offsets, runs)}
        )


def _merge_intervals(
    owners: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort each owner's intervals and merge those that are adjacent or overlapping."""
    order = np.lexsort((starts, owners))
    owners = owners[order]
    starts = starts[order]
    stops = stops[order]
    text_offsets = run_bounds(owners, starts >> 32)
    # Shift each text into its own range so that one cumulative maximum tracks the furthest interval end for all texts.
    shift = np.repeat(np.arange(len(text_offsets) - 1) << 32, np.diff(text_offsets)) - (
        starts >> 32 << 32
    )
    max_stops = np.maximum.accumulate(stops + shift)
    first_indices = np.flatnonzero(
        np.append(True, (starts + shift)[1:] > max_stops[:-1])
    )
    return (
        owners[first_indices],
        starts[first_indices],
        np.maximum.reduceat(stops, first_indices),
    )
