"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF (:mod:`~tillhouse.llm.crf`) is trained on word-level tags, taken from annotated spans where available.
With only document-level labels, tags are inferred: a word in a toxic document is tagged if it has a *cue*, a feature
that occurs predominantly in toxic documents and too often to be explained by chance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crf import NUM_WEIGHTS, Chain, Field
from tillhouse.llm.frames import apply_text_udf, to_valid_utf8, with_struct_fields
from tillhouse.llm.sampling import collect_training_sample
from tillhouse.llm.words import (
    Words,
    coverage_mask,
    to_list_array,
    run_bounds,
    to_struct_array,
    slice_texts_by_bytes,
    window_hashes,
)

_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"
_PREDICTION_SCHEMA = "score double, spans array<struct<start: bigint, stop: bigint, probability: double>>"
_BATCH_BYTES = 1 << 18
# Cue thresholds: the minimum number of toxic documents, and the minimum fraction of occurrences in toxic documents.
_MIN_CUE_DOCUMENTS = 2
_MIN_CUE_PRECISION = 0.7


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and the logistic regression weights that map its marginals to a document score."""

    field: Field
    calibration: np.ndarray


def fit_tagger(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 24 << 20,
) -> Tagger:
    """Train on the full ``text`` of up to ``max_documents`` labelled documents, limited to ``max_bytes`` in total.

    ``labels`` has ``doc_id``, ``toxic`` (0 or 1) and optionally ``spans``: the ``start`` and ``stop`` of each toxic
    passage as zero-based code point offsets. Labels with a null ``doc_id`` or ``toxic`` are dropped, identical labels
    are deduplicated, and conflicting labels are all kept. Null text is treated as empty. Without any toxic examples,
    every score is close to 0.
    """
    spans_col = F.col("spans") if "spans" in labels.columns else F.lit(None)
    valid_labels = labels.select(
        "doc_id",
        F.col("toxic").cast("boolean"),
        spans_col.cast(_SPANS_SCHEMA).alias("spans"),
    )
    valid_labels = valid_labels.dropna(subset=["doc_id", "toxic"]).distinct()
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64(*valid_labels.columns)).limit(max_documents)
    )
    labelled = (
        docs.select("doc_id", to_valid_utf8("text").alias("text"))
        .fillna({"text": ""})
        .join(sampled_labels, "doc_id")
    )
    return _fit_on_sample(
        collect_training_sample(
            labelled.drop("doc_id"), "octet_length(text)", max_documents, max_bytes
        )
    )


def with_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the toxic ``spans`` for each row's full ``text``.

    A span is a run of words that each have a toxic probability above 0.5. It has ``start`` and ``stop`` as zero-based
    code point offsets, and the maximum word ``probability``. Null or empty text gets no spans and the baseline score.
    The result depends only on the text, so identical texts get identical scores. No shuffle is required.
    """

    def predict(texts: pa.Array) -> pa.Array:
        words = Words.terms(texts)
        chain = Chain.of(words)
        marginals = tagger.field.marginals(chain)[0]
        segment_bounds = run_bounds(marginals > 0.5, words.owners)
        is_toxic = marginals[segment_bounds[:-1]] > 0.5
        first_words = segment_bounds[:-1][is_toxic]
        last_words = segment_bounds[1:][is_toxic] - 1
        spans = to_struct_array(
            start=_to_code_point_offsets(
                words, words.starts[first_words], words.owners[first_words]
            ),
            stop=_to_code_point_offsets(
                words, words.stops[last_words], words.owners[last_words]
            ),
            probability=np.maximum.reduceat(marginals, segment_bounds[:-1])[is_toxic],
        )
        score = _sigmoid(
            _summarize_marginals(marginals, chain) @ tagger.calibration
        ).round(9)
        return to_struct_array(
            score=score,
            spans=to_list_array(np.searchsorted(first_words, words.bounds), spans),
        )

    return with_struct_fields(
        docs, apply_text_udf(predict, _PREDICTION_SCHEMA, to_valid_utf8("text"))
    )


def _fit_on_sample(sample: pa.Table) -> Tagger:
    batches = [
        _TrainingBatch(sample[batch_slice])
        for batch_slice in slice_texts_by_bytes(sample["text"], _BATCH_BYTES)
    ]
    cues = _select_cue_features(batches)
    crf = Field.fit([(batch.chain, batch.tags(cues)) for batch in batches])
    summaries = [
        _summarize_marginals(crf.marginals(batch.chain)[0], batch.chain)
        for batch in batches
    ]
    return Tagger(
        crf,
        _fit_calibration(
            np.vstack([np.empty((0, 4)), *summaries]), np.array(sample["toxic"], float)
        ),
    )


class _TrainingBatch:
    """Features and labels for a batch of training documents."""

    def __init__(self, rows: pa.Table) -> None:
        words = Words.terms(rows["text"].combine_chunks())
        self.chain = Chain.of(words)
        self.toxic = np.array(rows["toxic"], bool)
        self._annotated = np.array(rows["spans"].is_valid(), bool)
        self._marked = _mask_words_in_spans(words, rows["spans"].combine_chunks())
        # Near-duplicates usually share a word-trigram MinHash and should not count as independent evidence.
        self.families = np.full(
            len(rows), np.iinfo(np.uint64).max, np.uint64
        ) - np.arange(len(rows), dtype=np.uint64)
        starts = words.window_starts(3)
        np.minimum.at(
            self.families,
            words.owners[starts],
            window_hashes(words.hashes(), 3)[starts],
        )

    def tags(self, cues: np.ndarray) -> np.ndarray:
        doc_indices = self.chain.owners
        inferred = (
            cues[self.chain.features].any(axis=0)[self.chain.forms]
            & self.toxic[doc_indices]
        )
        return np.where(self._annotated[doc_indices], self._marked, inferred)


def _to_code_point_offsets(
    words: Words, byte_offsets: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Convert byte offsets into ``words.data`` to code point offsets within each document."""
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    doc_starts = words.byte_bounds[doc_indices]
    return (
        byte_offsets
        - doc_starts
        - np.searchsorted(continuations, byte_offsets)
        + np.searchsorted(continuations, doc_starts)
    )


def _mask_words_in_spans(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that start inside one of their document's spans."""
    word_keys = (words.owners << 32) + _to_code_point_offsets(
        words, words.starts, words.owners
    )
    doc_keys = (
        np.repeat(
            np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        << 32
    )
    starts, stops = (
        np.clip(offsets.fill_null(0).to_numpy(), 0, 1 << 31)
        for offsets in spans.flatten().flatten()
    )
    start_indices, stop_indices = np.searchsorted(
        word_keys, [doc_keys + starts, doc_keys + np.maximum(starts, stops)]
    )
    return coverage_mask(start_indices, stop_indices, len(words))


def _select_cue_features(batches: list[_TrainingBatch]) -> np.ndarray:
    """Return a boolean mask of cue features. Occurrences are counted once per distinct word in each document."""
    occurrences = np.zeros((2, NUM_WEIGHTS), np.int32)
    toxic_doc_counts = np.zeros(NUM_WEIGHTS, np.int32)
    seen = set()
    for batch in batches:
        chain = batch.chain
        for doc_index, (minhash, is_toxic) in enumerate(
            zip(batch.families.tolist(), batch.toxic.tolist(), strict=True)
        ):
            if (minhash, is_toxic) not in seen:
                seen.add((minhash, is_toxic))
                features = chain.features[
                    :,
                    np.unique(
                        chain.forms[
                            chain.bounds[doc_index] : chain.bounds[doc_index + 1]
                        ]
                    ),
                ]
                np.add.at(occurrences[int(is_toxic)], features.ravel(), np.int32(1))
                toxic_doc_counts[features] += is_toxic

    candidates = np.flatnonzero(toxic_doc_counts >= _MIN_CUE_DOCUMENTS)
    counts = occurrences[:, candidates]
    priors = (occurrences.sum(axis=1, keepdims=True) + 1) / (occurrences.sum() + 2)
    proportions = counts / counts.sum(axis=0)
    log_likelihood_ratio = (
        counts * np.log(np.maximum(proportions, 1e-9) / priors)
    ).sum(axis=0)
    threshold = np.log(
        np.count_nonzero(occurrences.sum(axis=0, dtype=np.int32) >= _MIN_CUE_DOCUMENTS)
        + 1
    )
    cues = np.zeros(NUM_WEIGHTS, bool)
    cues[candidates] = (proportions[1] >= max(_MIN_CUE_PRECISION, priors[1, 0])) & (
        log_likelihood_ratio >= threshold
    )
    return cues


def _summarize_marginals(marginals: np.ndarray, chain: Chain) -> np.ndarray:
    """Return document features: intercept, approximate P(any toxic word), and log toxic word count and density."""
    doc_indices = chain.owners
    lengths = np.diff(chain.bounds)
    expected_count = np.bincount(doc_indices, marginals, len(lengths))
    prob_non_toxic = np.exp(
        np.bincount(
            doc_indices, np.log1p(-np.minimum(marginals, 1 - 1e-9)), len(lengths)
        )
    )
    density = np.log1p(100 * expected_count / np.maximum(lengths, 1))
    return np.column_stack(
        [np.ones(len(lengths)), 1 - prob_non_toxic, np.log1p(expected_count), density]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularized towards a prior where one clearly toxic word makes a document toxic.

    Each step is scaled by the inverse of an upper bound on the Hessian, so it cannot overshoot.
    """
    weights = prior_weights = np.array([-4.0, 4.0, 1.0, 1.0])
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + np.eye(len(prior_weights))
    )
    while True:
        step = inv_hessian_bound @ (
            features.T @ (labels - _sigmoid(features @ weights))
            + prior_weights
            - weights
        )
        weights = weights + step
        if np.abs(step).max() < 1e-5:
            return weights
