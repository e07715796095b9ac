"""Detect benchmark contamination: documents that contain benchmark items.

Questions and answers are indexed separately (:mod:`~tillhouse.llm.bm25`), and every document passage is a query.
An excerpt can score too low for any threshold, so a passage also retrieves the items with which it shares an exact
word n-gram. Each candidate is then verified by measuring the n-gram overlap of its question and its answer with the
text around the passages that retrieved it. Matching ignores case and punctuation.
"""

import warnings
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bm25 import InvertedIndex, CollectionStatistics
from tillhouse.llm.frames import (
    apply_text_udf,
    to_valid_utf8,
    materialize_result,
    unpack_columns,
    pack_columns,
)
from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Maximum words per index entry. Passages are sliding windows of 2 * STRIDE words, starting every STRIDE words,
# so an entry at any position in a document is fully contained in some passage.
STRIDE = 64
# Size limit for the item text in one broadcast index. Larger benchmarks are searched in multiple passes.
INDEX_BYTES = 16 << 20

_MATCH_ARROW_TYPES = {
    "item_id": pa.int64(),
    "score": pa.float64(),
    "question": pa.float64(),
    "answer": pa.float64(),
}
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, score: double, question: double, answer: double>>"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Any ``verbatim_words`` consecutive words of the item's concatenated question and answer count as a match.

    Otherwise, a passage must reach ``min_score``, relative to the question's or answer's own score, or contain
    ``min_words`` consecutive words of the item. The *overlap* of a question or answer is the fraction of its words
    covered by n-grams of length ``run_words`` found near such a passage; a shorter one must match in full. The question
    or the answer must reach ``min_overlap``, and the parts that do must total ``min_words`` overlapping words.

    An item shorter than ``min_words`` must match in full, with its answer directly after its question. Items with
    fewer than two words have no n-gram to search for, so they are skipped and listed in a warning.
    """

    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    verbatim_words: int = 13


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split the ``text`` of each ``item_id`` after the last question mark that is followed by more words.

    An item without one is treated as a completion task, whose answer is the last third of its words.
    """
    words = F.regexp_extract_all(
        F.coalesce(to_valid_utf8("text"), F.lit("")), F.lit(r"\S+"), 0
    ).alias("words")
    split_positions_sql = "transform(words, (word, i) -> IF(endswith(word, '?') AND i + 1 < size(words), i + 1, NULL))"
    question_length = F.expr(
        f"coalesce(array_max({split_positions_sql}), size(words) - size(words) div 3)"
    ).cast("int")
    return (
        items.select("item_id", words)
        .withColumn("asked", question_length)
        .selectExpr(
            "item_id",
            "array_join(slice(words, 1, asked), ' ') AS question",
            "array_join(slice(words, asked + 1, size(words)), ' ') AS answer",
        )
    )


def with_benchmark_matches(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Add the benchmark ``matches`` in each row's full ``text``, and a ``contaminated`` flag set if there are any.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. Each match has the ``item_id``, the best
    passage ``score``, and the overlap of the ``question`` and of the ``answer`` (0 if there is none). All matches are
    listed, including ties, sorted by id. Null texts, questions and answers are treated as empty; an item with a null
    id is matched like any other; items are deduplicated; and identical texts get the same matches.
    If the items fit in ``INDEX_BYTES``, the documents are scanned once with no shuffle. Larger benchmarks take
    multiple passes, which give the same matches and scores.
    """
    text_columns = (to_valid_utf8(name).alias(name) for name in ("question", "answer"))
    items = (
        items.select(F.col("item_id").cast("bigint"), *text_columns)
        .fillna("")
        .distinct()
    )
    total_bytes = (
        items.selectExpr(
            "sum(octet_length(question) + octet_length(answer) + 8)"
        ).first()[0]
        or 0
    )
    df = pack_columns(docs, to_valid_utf8("text").alias("text"))
    if total_bytes <= INDEX_BYTES:
        df = df.withColumn("matches", _build_matches_column(items, criteria))
    else:
        hashed_docs = df.withColumn("digest", F.md5("text"))
        matches_by_digest = materialize_result(
            docs.sparkSession,
            lambda: _match_in_passes(
                hashed_docs, items, ceil(total_bytes / INDEX_BYTES), criteria
            ),
        )
        df = lookup_join(hashed_docs.drop("text"), matches_by_digest, "digest", "left")
    df = df.withColumn("matches", F.expr("sort_array(coalesce(matches, array()))"))
    return unpack_columns(
        df.withColumn("contaminated", F.size("matches") > 0), "contaminated", "matches"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows flagged by :func:`with_benchmark_matches` and return the rest unchanged."""
    return unpack_columns(
        with_benchmark_matches(pack_columns(docs, "text"), items, criteria).where(
            "NOT contaminated"
        )
    )


def _build_matches_column(
    items: DataFrame,
    criteria: MatchCriteria,
    global_stats: CollectionStatistics | None = None,
) -> Column:
    sorted_items = items.toArrow().sort_by(
        [(name, "ascending") for name in items.columns]
    )
    return apply_text_udf(
        _Matcher(sorted_items, criteria, global_stats), _MATCHES_SCHEMA, F.col("text")
    )


def _match_in_passes(
    hashed_docs: DataFrame, items: DataFrame, n_passes: int, criteria: MatchCriteria
) -> DataFrame:
    """Return ``digest`` and ``matches`` for each matching text, holding one shard of the items in memory at a time."""
    shard = F.expr(f"pmod(xxhash64(item_id, question, answer), {n_passes})")
    get_shard_stats = _compute_collection_statistics(
        items.withColumn("share", shard), criteria
    )

    def match_shard(shard_id: int) -> DataFrame:
        matches = _build_matches_column(
            items.where(shard == shard_id), criteria, get_shard_stats(shard_id)
        )
        shard_matches = hashed_docs.select("digest", matches.alias("matches"))
        return materialize(
            shard_matches.where("size(matches) > 0").dropDuplicates(["digest"])
        )

    all_matches = union_all(match_shard(shard_id) for shard_id in range(n_passes))
    return all_matches.groupBy("digest").agg(
        F.flatten(F.collect_list("matches")).alias("matches")
    )


def _compute_collection_statistics(
    items: DataFrame, criteria: MatchCriteria
) -> Callable[[int], CollectionStatistics]:
    """Compute global BM25 statistics once; return a function filtering them to the terms of one shard (``share``)."""

    def build_entries(questions: pa.Array, answers: pa.Array) -> pa.Array:
        item_indices, hashes, lengths = _TokenizedItems(questions, answers).entries(
            criteria.min_words
        )
        offsets = item_indices.searchsorted(np.arange(len(questions) + 1))
        return to_list_array(
            offsets, to_list_array(lengths_to_offsets(lengths), hashes.view(np.int64))
        )

    entries_column = apply_text_udf(
        build_entries, "array<array<bigint>>", F.col("question"), F.col("answer")
    )
    entries = materialize(
        items.withColumn("entries", entries_column).selectExpr(
            "share", "explode(entries) AS terms"
        )
    )
    totals = entries.selectExpr("count(*)", "coalesce(sum(size(terms)), 0)").first()
    doc_freqs = materialize(
        entries.selectExpr("share", "explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .agg(F.expr("count(*) AS holders"), F.expr("collect_set(share) AS shares"))
    )

    def get_shard_stats(shard_id: int) -> CollectionStatistics:
        shard_freqs = (
            doc_freqs.where(F.array_contains("shares", shard_id))
            .select("term", "holders")
            .toArrow()
        )
        return CollectionStatistics(
            *totals,
            pd.Series(
                shard_freqs["holders"].to_numpy(),
                shard_freqs["term"].to_numpy().view(np.uint64),
            ),
        )

    return get_shard_stats


class _TokenizedItems:
    """Word ``hashes`` of each item's question then answer, with item offsets ``bounds`` and answer offsets ``middles``."""

    def __init__(self, questions: pa.Array, answers: pa.Array) -> None:
        questions = questions.cast(pa.string())
        answers = answers.cast(pa.string())
        words = Words.terms(pc.binary_join_element_wise(questions, answers, " "))
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.counts = words.counts
        self.middles = words.bounds[:-1] + Words.terms(questions).counts

    def entries(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index entries as item indices (ascending), concatenated word hashes and entry lengths.

        A question or answer that is too short to match on its own is indexed as part of the whole item.
        """
        part_starts = np.column_stack(
            [self.bounds[:-1], self.middles, self.bounds[:-1]]
        )
        part_lengths = (
            np.column_stack([self.middles, self.bounds[1:], self.bounds[1:]])
            - part_starts
        )
        is_indexed = part_lengths >= min_words
        min_lengths = part_lengths.min(axis=1)
        is_indexed[:, 2] &= (min_lengths > 0) & (min_lengths < min_words)
        item_indices, part_starts, part_lengths = (
            np.nonzero(is_indexed)[0],
            part_starts[is_indexed],
            part_lengths[is_indexed],
        )

        n_entries = -(-part_lengths // STRIDE)
        part_indices = np.repeat(np.arange(len(part_lengths)), n_entries)
        positions = concat_ranges(0 * n_entries, n_entries)
        starts, stops = (
            part_starts[part_indices]
            + part_lengths[part_indices] * boundary // n_entries[part_indices]
            for boundary in (positions, positions + 1)
        )
        return (
            item_indices[part_indices],
            self.hashes[concat_ranges(starts, stops - starts)],
            stops - starts,
        )


class _NgramIndex:
    """An inverted index of the ``length``-word n-grams in the selected items, which must be at least that long."""

    def __init__(
        self, items: _TokenizedItems, item_indices: np.ndarray, length: int
    ) -> None:
        n_ngrams = items.counts[item_indices] - length + 1
        ngrams = window_hashes(items.hashes, length)[
            concat_ranges(items.bounds[item_indices], n_ngrams)
        ]
        order = np.argsort(ngrams, kind="stable")
        ngrams = ngrams[order]
        postings = np.repeat(item_indices, n_ngrams)[order]
        unique_indices = run_bounds(ngrams, postings)[:-1]
        self._length = length
        self._holders = postings[unique_indices]
        self._bounds = run_bounds(ngrams[unique_indices])
        self._runs = pd.Index(ngrams[unique_indices][self._bounds[:-1]])

    def search(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (start word index, item index) for each n-gram match that does not cross a text boundary."""
        ngram_ids = self._runs.get_indexer(window_hashes(hashes, self._length))
        match_starts = np.flatnonzero(ngram_ids >= 0)
        for start in match_starts[
            match_starts + self._length <= words.bounds[words.owners[match_starts] + 1]
        ]:
            for item in self._holders[
                self._bounds[ngram_ids[start]] : self._bounds[ngram_ids[start] + 1]
            ]:
                yield start, item


class _Matcher:
    """Retrieves candidate items from BM25 and n-gram indexes, then verifies them by word overlap."""

    def __init__(
        self,
        items: pa.Table,
        criteria: MatchCriteria,
        global_stats: CollectionStatistics | None = None,
    ) -> None:
        self._criteria = criteria
        self._ids = items["item_id"].to_pylist()
        self._items = _TokenizedItems(
            items["question"].combine_chunks(), items["answer"].combine_chunks()
        )
        self._item_of_entry, hashes, lengths = self._items.entries(criteria.min_words)
        self._index = InvertedIndex(
            hashes, lengths, criteria.min_score / 2, global_stats
        )
        ngram_lengths = np.minimum(
            self._items.counts, min(criteria.min_words, criteria.verbatim_words)
        )
        is_searchable = self._items.counts >= min(criteria.min_words, 2)
        self._runs = [
            _NgramIndex(
                self._items, np.flatnonzero(is_searchable & (ngram_lengths == n)), n
            )
            for n in np.unique(ngram_lengths[is_searchable])
        ]
        if skipped_ids := [self._ids[item] for item in np.flatnonzero(~is_searchable)]:
            warnings.warn(
                f"items of fewer than two words are not searched: {skipped_ids}",
                stacklevel=2,
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.terms(texts)
        hashes = words.hashes()
        n_passages = np.maximum(-(-words.counts // STRIDE) - 1, 1)
        text_indices = np.repeat(np.arange(len(texts)), n_passages)
        starts = words.bounds[text_indices] + STRIDE * concat_ranges(
            0 * n_passages, n_passages
        )
        stops = np.minimum(starts + 2 * STRIDE, words.bounds[text_indices + 1])

        candidates = defaultdict(set)
        scores = defaultdict(list)
        for passage, entry, score in self._index.search(
            hashes, starts, stops, self._criteria.min_score
        ):
            pair = text_indices[passage], self._item_of_entry[entry]
            candidates[pair].add(passage)
            scores[pair].append(score)
        for ngram_index in self._runs:
            for word_index, item in ngram_index.search(words, hashes):
                candidates[words.owners[word_index], item].add(
                    starts.searchsorted(word_index, "right") - 1
                )

        matches = [[] for _ in range(len(texts))]
        for (text_index, item), passages in candidates.items():
            context_indices = np.unique(
                starts[list(passages), None] + np.arange(-STRIDE, 3 * STRIDE)
            )
            context_indices = context_indices[
                (context_indices >= words.bounds[text_index])
                & (context_indices < words.bounds[text_index + 1])
            ]
            spans = [
                span.tolist()
                for span in np.split(
                    hashes[context_indices],
                    np.flatnonzero(np.diff(context_indices) > 1) + 1,
                )
            ]
            if overlaps := self._verified(item, spans):
                if self._items.counts[item] < self._criteria.min_words:
                    # Short items have no BM25 entry and only match in full.
                    scores[text_index, item] = [1.0]
                elif (text_index, item) not in scores:
                    entries = range(*self._item_of_entry.searchsorted([item, item + 1]))
                    context_passages = np.unique(
                        starts.searchsorted(context_indices, "right") - 1
                    )
                    scores[text_index, item] = [
                        self._index.best(hashes[starts[i] : stops[i]], entries)
                        for i in context_passages
                    ]
                matches[text_index].append(
                    (
                        self._ids[item],
                        round(max(scores[text_index, item]), 9),
                        *overlaps,
                    )
                )
        return pa.array(matches, pa.list_(pa.struct(_MATCH_ARROW_TYPES)))

    def _verified(self, item: int, spans: list[list[int]]) -> list[float] | None:
        """Return the item's question and answer overlaps with ``spans``, or None if the match criteria are not met."""
        item_hashes = self._items.hashes[
            self._items.bounds[item] : self._items.bounds[item + 1]
        ].tolist()
        question_length = self._items.middles[item] - self._items.bounds[item]
        overlaps, n_qualifying = [], 0
        for part in (item_hashes[:question_length], item_hashes[question_length:]):
            n_overlapping = _count_overlapping_words(
                part, self._criteria.run_words, spans
            )
            overlaps.append(n_overlapping / max(len(part), 1))
            n_qualifying += (
                n_overlapping if overlaps[-1] >= self._criteria.min_overlap else 0
            )
        if n_qualifying >= self._criteria.min_words or _count_overlapping_words(
            item_hashes, self._criteria.verbatim_words, spans
        ):
            return overlaps
        return None


def _count_overlapping_words(
    part: list[int], ngram_length: int, spans: list[list[int]]
) -> int:
    """Count the words of ``part`` covered by n-grams found in any span. A part shorter than n must match in full."""
    ngram_length = min(ngram_length, len(part))

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:] for offset in range(ngram_length)), strict=False)

    part_ngrams = set(iter_ngrams(part))
    matched_ngrams = {
        ngram for span in spans for ngram in part_ngrams.intersection(iter_ngrams(span))
    }
    return len(
        {
            start + offset
            for start, ngram in enumerate(iter_ngrams(part))
            if ngram in matched_ngrams
            for offset in range(ngram_length)
        }
    )
