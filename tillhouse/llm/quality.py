"""Score and filter documents by quality using weak supervision.

Each rule is a labelling function that votes *good* or *bad*, or abstains. Rule accuracies are estimated without labels
from their agreement across the corpus, and a document is kept if it is more likely good than bad. Unlike a filter that
requires every rule to pass, this stops one unreliable rule from rejecting a document that the others vote good.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    apply_text_udf,
    unpack_columns,
    with_struct_fields,
    pack_columns,
)
from tillhouse.llm.words import (
    Words,
    count_per_segment,
    coverage_mask,
    mix64,
    to_struct_array,
    window_hashes,
)

# The columns added by :func:`with_signals`, and what each one counts.
SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_plain_words": "words that end in a small or non-ASCII letter, or in one and a punctuation mark",
    "n_short_words": "plain words of up to three bytes, which most languages use for grammar",
    "n_sentences": "plain words that end in a full stop, question mark or exclamation mark",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_marks": "ASCII punctuation characters",
}
BASE_FAILED_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# There are at most 3 ** MAX_RULES vote patterns, which bounds the rows collected to the driver during fitting.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling function: votes bad if the SQL condition ``bad`` holds, else good if ``good`` does, else abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule(
        "plain_words",
        bad="n_plain_words - n_stutters < 0.6 * n_words",
        good="n_plain_words - n_stutters - n_repeat_words > 0.7 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.9)",
    ),
    Rule(
        "sentences",
        bad="n_words > 100 * (n_sentences + 1)",
        good="n_words BETWEEN 4 * n_sentences AND 40 * n_sentences AND n_symbols + n_stutters < 0.1 * n_words",
    ),
    Rule("grammar_words", "n_words >= 50 AND n_short_words < 0.05 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("punctuation", "n_marks > 0.12 * word_chars"),
    Rule("capitals", "n_capitals > 0.3 * word_chars"),
    Rule("digits", "n_digits > 0.3 * word_chars"),
    Rule("repeated_lines", "n_dup_lines > 0.4 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.2 * n_words"),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and per-rule accuracies. Assumes rules are independent given quality."""

    prior: float
    accuracies: dict[Rule, float]

    def posterior(self) -> Column:
        """Return the posterior probability that a row is good, given its signal columns."""
        weighted_votes = (
            f"{_log_odds(accuracy)}D * {rule.vote}"
            for rule, accuracy in self.accuracies.items()
        )
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{_log_odds(self.prior)}D', *weighted_votes])})))"
        )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns for each full ``text``, without a shuffle. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return with_struct_fields(
        docs, apply_text_udf(_compute_signals, schema, F.col("text").cast("string"))
    )


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model to the votes on all rows, including duplicates, by expectation-maximisation.

    Rows are aggregated into a count per vote pattern. Each rule starts from a prior accuracy of 0.8, which
    dominates on small inputs, and its estimate is clipped to [0.5, 0.99].
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_df = signals.selectExpr(
        *(f"tinyint({rule.vote}) AS vote_{index}" for index, rule in enumerate(rules))
    )
    *columns, counts = (
        np.array(column)
        for column in votes_df.groupBy(*votes_df.columns).count().toArrow().columns
    )
    order = np.lexsort(columns)
    prior, accuracies = _run_expectation_maximisation(
        np.column_stack(columns)[order].astype(float), counts[order]
    )
    return LabelModel(prior, dict(zip(rules, accuracies.tolist(), strict=True)))


def with_quality_verdicts(
    signals: DataFrame, model: LabelModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the probability that the document is good), ``base_failed`` and ``kept``.

    A text fails regardless of the votes if it has fewer than ten words (including null and empty text) or over 20%
    of its words are in repeated phrases. Any other text is kept if ``quality >= threshold``. If no model is given,
    one is fitted to these rows, which costs an extra pass. Only the signal columns affect the result.
    """
    model = model or fit_label_model(signals)
    scored_df = signals.withColumns(
        {"base_failed": F.expr(BASE_FAILED_SQL), "quality": model.posterior()}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def drop_low_quality(docs: DataFrame, model: LabelModel | None = None) -> DataFrame:
    """Return the rows that :func:`with_quality_verdicts` keeps, unchanged. The text is never shuffled."""
    return unpack_columns(
        with_quality_verdicts(with_signals(pack_columns(docs, "text")), model).where(
            "kept"
        )
    )


def _log_odds(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))


def _run_expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the class prior and rule accuracies. The prior is the accuracy of an extra rule that always votes good."""
    votes = np.column_stack([np.ones(len(votes)), votes])
    prior_accuracy, pseudocount = 0.8, 10
    accuracies = np.full(votes.shape[1], prior_accuracy)
    vote_counts = counts @ np.abs(votes)
    while True:
        expected_labels = np.tanh(votes @ _log_odds(accuracies) / 2)
        expected_correct = (vote_counts + (counts * expected_labels) @ votes) / 2
        updated = np.clip(
            (expected_correct + prior_accuracy * pseudocount)
            / (vote_counts + pseudocount),
            0.01,
            0.99,
        )
        updated[1:] = np.maximum(updated[1:], 0.5)
        if np.abs(updated - accuracies).max() < 1e-7:
            return float(updated[0]), updated[1:]
        accuracies = updated


def _build_byte_mask(characters: str) -> bytes:
    return bytes(chr(byte) in characters for byte in range(256))


_LOWERCASE_MASK = np.array([byte > 127 or chr(byte).islower() for byte in range(256)])
_SPACE_OR_CONTINUATION_MASK = bytes(
    byte in b" \t\n\v\f\r" or 0x80 <= byte < 0xC0 for byte in range(256)
)
_SENTENCE_END_MASK = np.frombuffer(_build_byte_mask(".?!"), bool)
_CHARACTER_SIGNAL_MASKS = {
    "n_symbols": _build_byte_mask("#*$%&|<>"),
    "n_capitals": _build_byte_mask(string.ascii_uppercase),
    "n_digits": _build_byte_mask(string.digits),
    "n_marks": _build_byte_mask(string.punctuation),
}


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    signals = {
        name: count_per_segment(words.flags(mask), words.byte_bounds)
        for name, mask in _CHARACTER_SIGNAL_MASKS.items()
    }
    signals["n_words"] = words.counts
    signals["word_chars"] = np.diff(words.byte_bounds) - count_per_segment(
        words.flags(_SPACE_OR_CONTINUATION_MASK), words.byte_bounds
    )

    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    has_words = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_starts = line_starts[has_words]
    line_ends = line_ends[has_words]
    line_offsets = np.searchsorted(line_starts, words.byte_bounds)
    signals["n_lines"] = np.diff(line_offsets)
    # Salt the hashes per text so that one duplicate search covers the batch without matching across texts.
    salts = mix64(mix64(np.arange(len(texts))))
    line_hashes = words.hash_spans(line_starts, line_ends) + np.repeat(
        salts, signals["n_lines"]
    )
    signals["n_dup_lines"] = count_per_segment(
        pd.Series(line_hashes).duplicated().to_numpy(), line_offsets
    )

    hashes = words.hashes() + salts[words.owners]
    window_starts = words.window_starts(5)
    duplicate_starts = window_starts[
        pd.Series(window_hashes(hashes, 5)[window_starts])
        .duplicated(keep=False)
        .to_numpy()
    ]
    last_bytes = words.data[words.stops - 1]
    punctuation_mask = np.frombuffer(_CHARACTER_SIGNAL_MASKS["n_marks"], bool)
    is_plain = (
        _LOWERCASE_MASK[last_bytes]
        | punctuation_mask[last_bytes] & _LOWERCASE_MASK[words.data[words.stops - 2]]
    )
    word_masks = {
        "n_repeat_words": coverage_mask(
            duplicate_starts, duplicate_starts + 5, len(words)
        ),
        "n_distinct_words": ~pd.Series(hashes).duplicated().to_numpy(),
        "n_stutters": np.append(False, hashes[1:] == hashes[:-1]),
        "n_plain_words": is_plain,
        "n_short_words": is_plain & (words.stops - words.starts <= 3),
        "n_sentences": is_plain & _SENTENCE_END_MASK[last_bytes],
    }
    signals |= {
        name: count_per_segment(mask, words.bounds) for name, mask in word_masks.items()
    }
    return to_struct_array(**{name: signals[name] for name in SIGNALS})
