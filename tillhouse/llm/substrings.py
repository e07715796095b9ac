"""Exact substring deduplication across a corpus, using level-wise window doubling.

A window of words can be a duplicate only if all of its sub-windows are. Short windows are therefore compared first,
and the window length is doubled only at duplicated positions, until no candidates remain or the target length is
reached. Only runs of consecutive positions are stored between levels.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    apply_text_udf,
    materialize_result,
    unpack_columns,
    with_struct_fields,
    pack_columns,
)
from tillhouse.llm.repeats import RUNS_SCHEMA, find_duplicate_runs, find_candidate_runs
from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    count_per_segment,
    coverage_mask,
    to_list_array,
    concat_ranges,
    run_bounds,
    to_struct_array,
    window_hashes,
)
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.sources.scratch import materialize

# Almost every shorter window has a duplicate somewhere, so comparing them would not prune any candidates.
MIN_WINDOW = 5
# Used only to choose the number of buckets for the first level.
_BYTES_PER_WORD = 6
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Duplicates are detected on the original
    input. Words are split on ASCII whitespace and compared without normalization. Each word is removed with its
    trailing whitespace; all other text is preserved. Every row is returned, with ``n_words`` (before removal),
    ``n_removed`` and ``removed``, the zero-based ranges of removed word positions.

    A null text stays null and has no words. A row with a null ``doc_id`` cannot be ordered, so it is left unchanged
    and does not affect other rows. Rows with the same id and text count as one document and get the same result;
    different texts that share an id are ordered by hash. Long texts are not truncated.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    duplicate_runs = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_windows(_texts(docs), window)
    )
    joined = pack_columns(docs, F.col("doc_id").cast("bigint").alias("owner")).join(
        duplicate_runs, "owner", "left"
    )
    text = F.col("row.text").cast("string")
    deduplicated = with_struct_fields(
        joined,
        apply_text_udf(
            partial(_remove_runs, window=window),
            _REMOVAL_SCHEMA,
            text,
            F.hash(text),
            F.col("runs"),
        ),
    )
    return unpack_columns(deduplicated, "text", "n_words", "n_removed", "removed")


def find_longest_repeats(docs: DataFrame) -> DataFrame:
    """Return the longest repeated ``window`` (5, 10, 20, ... words) for each ``doc_id`` that has a repeat.

    The length doubles until no candidates remain, which helps when choosing a window size for deduplication. Input
    is handled as in :func:`remove_repeated_passages`, except that duplicate rows count as repeats of each other.
    Short hashes cause false positives: about one window in 10,000 is reported when only its sub-windows repeat.
    """

    def compute_max_windows() -> DataFrame:
        levels = _WindowDoubling(_texts(docs)).levels(
            MIN_WINDOW << level for level in count()
        )
        repeats = union_all(
            runs.selectExpr("owner AS doc_id", f"{length} AS window")
            for length, runs in levels
        )
        return repeats.groupBy("doc_id").agg(F.max("window").alias("window"))

    return materialize_result(docs.sparkSession, compute_max_windows)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS owner", "string(text) AS text").dropna()


class _WindowDoubling:
    """Tracks the next level's ``candidates`` (texts with ``runs`` of window starts) and estimated window count."""

    def __init__(self, texts: DataFrame) -> None:
        self._texts = self.candidates = texts
        self.windows = (
            texts.selectExpr("sum(octet_length(text))").first()[0] or 0
        ) // _BYTES_PER_WORD + 1

    def levels(self, lengths: Iterable[int]) -> Iterator[tuple[int, DataFrame]]:
        """Yield each length except the last with its runs of repeated windows, until no run can be extended."""
        for length, next_length in pairwise(lengths):
            repeated = materialize(
                find_candidate_runs(
                    self.candidates,
                    partial(_extract_windows, length=length),
                    self.windows,
                )
            )
            yield length, repeated
            trimmed_runs_expr = f"transform(runs, run -> struct(run.start AS start, run.stop - {next_length - length} AS stop))"
            next_runs = repeated.selectExpr(
                "owner",
                f"filter({trimmed_runs_expr}, run -> run.start < run.stop) AS runs",
            )
            self.candidates = self._texts.join(
                next_runs.filter("size(runs) > 0"), "owner"
            )
            self.windows = (
                next_runs.selectExpr("inline(runs)")
                .selectExpr("sum(stop - start)")
                .first()[0]
                or 0
            )
            if not self.windows:
                return


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= MIN_WINDOW:
        lengths.insert(0, half)
    doubling = _WindowDoubling(texts)
    list(doubling.levels(lengths))
    if not doubling.windows:
        return create_literal_df(texts.sparkSession, [], RUNS_SCHEMA)
    tagged = doubling.candidates.withColumn("tag", F.hash("text"))
    return find_duplicate_runs(
        tagged, partial(_extract_windows, length=window), doubling.windows
    )


def _runs(runs: pa.Array) -> tuple[np.ndarray, pa.StructArray, np.ndarray, np.ndarray]:
    """Flatten per-row lists of runs into row indices, run structs, starts and stops."""
    flat_runs = runs.flatten()
    row_indices = np.repeat(
        np.arange(len(runs)), pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    return (
        row_indices,
        flat_runs,
        flat_runs.field("start").to_numpy(),
        flat_runs.field("stop").to_numpy(),
    )


def _extract_windows(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return an occurrence record for each window starting in ``runs``, or every window if that column is absent."""
    words = Words(rows["text"])
    if "runs" in rows.column_names:
        row_indices, _, starts, stops = _runs(rows["runs"])
        window_starts = concat_ranges(
            words.bounds[row_indices] + starts, stops - starts
        )
        # Runs are keyed by id, so they may come from a longer text with the same id and be out of bounds here.
        window_starts = window_starts[
            window_starts + length
            <= np.repeat(words.bounds[row_indices + 1], stops - starts)
        ]
    else:
        window_starts = words.window_starts(length)
    row_indices = words.owners[window_starts]
    occurrences = {
        "key": window_hashes(words.hashes(), length)[window_starts],
        "owner": rows["owner"].to_numpy()[row_indices],
        "start": (window_starts - words.bounds[row_indices]).astype(np.int32),
    }
    if "tag" in rows.column_names:
        occurrences["check"] = window_hashes(words.hashes(seed=1), length)[
            window_starts
        ].view(np.int64)
        occurrences["tag"] = rows["tag"].to_numpy()[row_indices]
    return pa.record_batch(occurrences)


def _remove_runs(
    texts: pa.Array, tags: pa.Array, runs: pa.Array, window: int
) -> pa.Array:
    words = Words(texts)
    row_indices, flat_runs, starts, stops = _runs(runs)
    tag_matches = flat_runs.field("tag").to_numpy() == tags.to_numpy()[row_indices]
    word_offsets = words.bounds[row_indices[tag_matches]]
    removal_mask = coverage_mask(
        word_offsets + starts[tag_matches],
        word_offsets + stops[tag_matches] + window - 1,
        len(words),
    )

    segment_bounds = run_bounds(removal_mask, words.owners)
    is_removed = removal_mask[segment_bounds[:-1]]
    span_starts = segment_bounds[:-1][is_removed]
    span_stops = segment_bounds[1:][is_removed]
    row_indices = words.owners[span_starts]
    line_feeds = words.byte_bounds[1:] - 1
    byte_starts = words.starts[span_starts]
    removed_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[span_stops],
            line_feeds[row_indices],
        )
        - byte_starts
    )

    keep_mask = np.ones(words.byte_bounds[-1], bool)
    keep_mask[line_feeds] = keep_mask[concat_ranges(byte_starts, removed_bytes)] = False
    lengths = (
        np.diff(words.byte_bounds)
        - 1
        - np.bincount(row_indices, removed_bytes, len(texts)).astype(np.int64)
    )
    buffers = (
        lengths_to_offsets(lengths),
        words.data[: len(keep_mask)][keep_mask],
        texts.is_valid().buffers()[1],
    )
    removed = to_struct_array(
        start=span_starts - words.bounds[row_indices],
        stop=span_stops - words.bounds[row_indices],
    )
    return to_struct_array(
        text=pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers)),
        n_words=words.counts,
        n_removed=count_per_segment(removal_mask, words.bounds),
        removed=to_list_array(np.searchsorted(span_starts, words.bounds), removed),
    )
